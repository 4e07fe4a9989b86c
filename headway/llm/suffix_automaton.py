"""A suffix automaton over the words of many items, for streaming longest matches.

Reading a text word by word, the automaton always knows the longest run of
words ending there that occurs in any item, and which items hold it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

# lower-case A-Z and turn ASCII characters other than digits and letters into spaces
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, ASCII letters (A-Z in lower case) and characters beyond ASCII."""
    return (text or "").encode().translate(WORD_BYTES).split()


class SuffixAutomaton:
    """Finds every occurrence of ``window`` consecutive item words, and of whole items that are shorter."""

    def __init__(self, items: Iterable[tuple[str | None, Sequence[bytes]]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for name, words in items]
        for _, ids in items:
            last = 0
            for word in ids:
                last = self._extend(last, word)
        self._name_states(items)

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, p: int, q: int, word: int) -> int:
        """The state of the longest run that reaches ``q`` from ``p`` by ``word``."""
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return self._split(last, known, word)
        state = self._state(self.length[last] + 1, 0, {})
        p = last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = state
            p = self.link[p]
        if p >= 0:
            self.link[state] = self._split(p, self.next[p][word], word)
        return state

    def _name_states(self, items: list[tuple[str | None, list[int]]]) -> None:
        n = len(self.link)
        self.items: list[list] = [[] for _ in range(n)]  # items that hold the runs of a state
        self.whole: dict[int, list[tuple[int, str | None]]] = {}  # short items that are a run of a state
        marked = [-1] * n
        for number, (name, ids) in enumerate(items):
            state = 0
            for word in ids:
                state = self.next[state][word]
                up = state
                while up > 0 and marked[up] != number:
                    marked[up] = number
                    self.items[up].append(name)
                    up = self.link[up]
            if 0 < len(ids) < self.window:
                self.whole.setdefault(state, []).append((len(ids), name))
        # on the way up: the state whose runs include the last ``window`` words, and the nearest short item
        self.at_window, self.short = [0] * n, [0] * n
        for state in sorted(range(1, n), key=self.length.__getitem__):
            up = self.link[state]
            self.at_window[state] = self.at_window[up] if self.length[up] >= self.window else state
            self.short[state] = state if state in self.whole else self.short[up]

    def matches(self, words: Sequence[bytes]) -> tuple[list[tuple[int, int]], set]:
        """The word spans (start, end) covered by occurrences, merged and ascending, and the items that occur."""
        window, link, length, moves = self.window, self.link, self.length, self.next
        short, found, items, state, run = self.short, [], set(), 0, 0
        seen: set[int] = set()
        for end, word in enumerate(map(self.vocabulary.get, words), 1):
            if word is None:
                state = run = 0
                continue
            while word not in moves[state]:
                state = link[state]
                run = length[state]
            state = moves[state][word]
            run += 1
            size = 0
            if run >= window:
                size, at = window, self.at_window[state]
                if at not in seen:
                    seen.add(at)
                    items.update(self.items[at])
            at = short[state]
            while at:
                for n_words, item in self.whole[at]:
                    if n_words <= run:
                        size = max(size, n_words)
                        items.add(item)
                at = short[link[at]]
            if size:
                start = end - size
                while found and found[-1][1] >= start:
                    start = min(start, found.pop()[0])
                found.append((start, end))
        return found, items
