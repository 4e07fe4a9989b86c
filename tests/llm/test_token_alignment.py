"""Token alignment against a plain program over whole texts, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from headway.llm.token_alignment import align_texts, align_tokenizers, link_counts, score_links
from headway.llm.shared_tables import written

TEXTS = [None, "", " ", "a", "The cat sat.", "The cat sat.", "  two  spaces ", "naïve café — déjà vu", "é combining", "x▁y",
         "tab\tand\nline\r\n", "<|endoftext|> <s> </s> <0x41>", "日本語 のテキスト 🙂👩‍👩‍👧", "wörter über straßen " * 40, " no break 　x", "a\x00b",
         "y" * 3000, "internationalisation unbelievably mis-tokenised 12345,678.90", "ﬁ ½ Å ①"]


def files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_alignment(texts: list) -> list[tuple]:
    """Encodes whole texts and walks over every byte."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = files()
    a, b = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    chars = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in printable)}
    results, holders = [], defaultdict(set)
    for row, text in enumerate(texts):
        want = (" " + (text or "")).encode()
        ids = a.encode(want.decode(), add_special_tokens=False).ids if text else []
        parts_a = [(i, bytes(chars[c] for c in a.id_to_token(i))) for i in ids]
        parts_b = []
        for i in b.encode(text) if text else []:
            piece = b.id_to_piece(i)
            parts_b.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
        if b"".join(p for _, p in parts_a) != want or b"".join(p for _, p in parts_b) != want:
            results.append(None)
            continue
        owner_a = [n for n, (_, p) in enumerate(parts_a) for _ in p]
        owner_b = [n for n, (_, p) in enumerate(parts_b) for _ in p]
        links = sorted(set(zip(owner_a, owner_b)))
        groups, at, last = [], (0, 0), len(want) - 1
        for i in range(len(want)):
            if i == last or owner_a[i] != owner_a[i + 1] and owner_b[i] != owner_b[i + 1]:
                groups.append([[str(x[0]) for x in parts[s : o[i] + 1]] for parts, s, o in ((parts_a, at[0], owner_a), (parts_b, at[1], owner_b))])
                at = owner_a[i] + 1, owner_b[i] + 1
        pairs = Counter((parts_a[x][0], parts_b[y][0]) for x, y in links)
        for pair in pairs:
            holders[pair].add(row)
        text = ";".join("|".join(map(",".join, g)) for g in groups)
        results.append((len(parts_a), len(parts_b), len(groups), len(links), pairs, hashlib.sha256(text.encode()).hexdigest()))
    most = Counter()
    for (x, _), rows in holders.items():
        most[x] = max(most[x], len(rows))
    return [(0,) * 6 + ("",) if r is None else (*r[:4], sum(n for p, n in r[4].items() if len(holders[p]) == most[p[0]]),
                                                 sum(n * len(holders[p]) for p, n in r[4].items()), r[5]) for r in results]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with extra columns named like the results."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, digest string, n_a int").repartition(3)


def test_alignment_equals_a_plain_program(docs):
    found = {r[0]: tuple(r)[1:] for r in align_tokenizers(docs, *files()).collect()}
    want = plain_alignment(TEXTS)
    assert sum(w[0] > 0 for w in want) > 10
    for i, text in enumerate(TEXTS):
        assert found[i] == want[i], text


def test_blocks_of_counts_change_nothing(docs):
    aligned = written(align_texts(docs, *files()), "aligned")
    counts = written(link_counts(aligned), "links")
    whole, parts = ({bytes(r["digest"]): tuple(r)[1:] for r in score_links(aligned, counts, n).collect()} for n in (10**6, 40))
    assert whole == parts and len(whole) == len({t for t in TEXTS if t})


def test_no_documents(docs):
    assert align_tokenizers(docs.limit(0), *files()).count() == 0
    only_empty = align_tokenizers(docs.where("doc_id < 2"), *files()).collect()
    assert sorted(tuple(r) for r in only_empty) == [(0, 0, 0, 0, 0, 0, 0, ""), (1, 0, 0, 0, 0, 0, 0, "")]
