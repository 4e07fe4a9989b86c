"""Corpus operators against brute-force versions, round trips and held-out rows, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from headway.llm import (decontamination, exact_dedup, language, lm_scoring, mixing, quality, simhash, token_store,
                         tokens, url_rules)
from headway.llm.bk_tree import Forest, linked
from headway.llm.components import connected_components
from headway.llm.grams import gram_buckets
from headway.llm.id_coder import decode_block, encode_block
from headway.llm.shared_tables import new_path

ODD_TEXTS = [None, "", " ", "a  b ", " lead", "x　 y é à b", "<|endoftext|> hi <|endoftext|>there", "it's  \n\n ok \t x",
             "word " * 3000, "y" * 4000, "word, word! it's. 'll. Ok...no?! e.g. a:b", "a  b "]
SCHEMA = "doc_id long, text string, lang string, n_tokens int, score string, print string, key string"


@pytest.fixture(scope="module")
def odd(spark):
    """Empty, NULL, very long and repeated texts, with extra columns named like the results."""
    rows = [(i, t, None, 1, "s", "p", "k") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + [rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(name: str, texts: list) -> list[list[int]]:
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(tokenizer(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_equal_whole_text_encoding(odd, empty, name):
    want = {i: len(ids) for i, ids in enumerate(encoded(name, ODD_TEXTS))}
    rows = tokens.count_tokens(odd, tokenizer(name), limit=100).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for r in rows:
        assert r["n_tokens"] == want[r["doc_id"]] and r["over_limit"] == (r["n_tokens"] > 100)
        assert r["n_bytes"] == len((ODD_TEXTS[r["doc_id"]] or "").encode())
    assert tokens.count_tokens(empty, tokenizer(name)).count() == 0


@pytest.mark.parametrize("ids", [[0], [65535] * 70, list(range(3000)), list(np.random.default_rng(0).zipf(1.3, 40000) % 49000)])
def test_id_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    block = encode_block(ids)
    back, size = decode_block(memoryview(block + b"next"))
    assert size == len(block) and np.array_equal(back, ids)
    damaged = bytearray(block)
    damaged[-5] ^= 1
    if len(ids) > 100:
        with pytest.raises(ValueError):
            decode_block(memoryview(bytes(damaged)))


def test_predictable_ids_take_few_bits():
    ids = np.tile(np.arange(500, dtype=np.uint32), 200)
    assert len(encode_block(ids)) < len(ids)  # two bytes each without compression


def test_token_store_round_trip(spark, odd, empty):
    path = new_path(spark, "store")
    token_store.write_tokens(odd, tokenizer("word_bpe_49k.json"), path, end_id=2)
    docs = sorted([*range(len(ODD_TEXTS)), 3])
    want, start = [], 0
    for doc, ids in zip(docs, encoded("word_bpe_49k.json", [ODD_TEXTS[d] for d in docs])):
        ids = np.array([*ids, 2], "<u4")
        want.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_store.token_index(spark, path).collect())) == want
    path = new_path(spark, "store")
    token_store.write_tokens(empty, tokenizer("word_bpe_49k.json"), path)
    assert token_store.token_index(spark, path).count() == 0


def made_up_words(rng: random.Random, letters: str, n: int) -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


def test_quality_finds_bad_passages(spark, odd, empty):
    rng, rows, labels = random.Random(1), [], []
    for i in range(400):
        good = made_up_words(rng, "abcdefgh", rng.randint(5, 400))
        noise = " ".join(w + "$$$" for w in made_up_words(rng, "abcdefgh", 80).split())
        rows.append((i, good if i % 3 else f"{good}\n{noise}"))
        labels.append((i, int(i % 3 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([x for x in labels if x[0] % 5], "doc_id long, quality int")
    model = quality.train_quality(docs, labelled)
    found = {r["doc_id"]: r["predicted"] for r in quality.score_quality(docs, model).collect()}
    held_out = [x for x in labels if x[0] % 5 == 0]
    assert sum(found[i] == good for i, good in held_out) >= 0.95 * len(held_out)
    scored = quality.score_quality(odd, model).collect()
    assert len(scored) == odd.count() and all(0 <= r["score"] <= 1 for r in scored)
    assert quality.train_quality(docs, labelled.limit(0)) is None
    assert quality.drop_low_quality(odd, None).columns == odd.columns
    assert quality.drop_low_quality(odd, None).count() == odd.count()
    assert quality.score_quality(empty, model).count() == 0


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 20])
def test_contamination_equals_brute_force(spark, automaton_bytes):
    rng = random.Random(2)
    items = [(str(i), " ".join(rng.choices("abc", k=rng.randint(0, 7)))) for i in range(8)] + [("none", None)]
    docs = [(i, " ".join(rng.choices("ABcd", k=rng.randint(0, 30)))) for i in range(120)] + [(500, None), (501, "a-b")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark, window=3,
                                          automaton_bytes=automaton_bytes)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == len(docs)
    for doc, text in docs:
        words, hit, names = decontamination.words_of(text), set(), set()
        for name, item in items:
            own = decontamination.words_of(item)
            size = min(3, len(own))
            for a in range(len(own) - size + 1 if own else 0):
                for b in range(len(words) - size + 1):
                    if words[b : b + size] == own[a : a + size]:
                        hit |= set(range(b, b + size))
                        names.add(name)
        r = rows[doc]
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(names))


def test_contaminated_documents_go_and_passages_are_cut(spark, odd):
    passage = " ".join(f"w{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    clean = " ".join(f"c{i}" for i in range(500))
    docs = spark.createDataFrame([(1, f"Start. {passage}! End"), (2, f"{clean} {passage}"), (3, clean), (4, None)], "doc_id long, text string")
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4]
    cut = {r["doc_id"]: r["text"] for r in decontamination.cut_passages(docs, benchmark).collect()}
    assert cut == {1: "Start. ! End", 2: f"{clean} {passage}", 3: clean, 4: None}
    assert decontamination.drop_contaminated(odd, benchmark.limit(0)).count() == odd.count()


def brute_print(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(n: int, pairs: list[tuple[int, int]]) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def close_prints(rng: random.Random, n: int) -> list[int]:
    base = [rng.getrandbits(64) for _ in range(8)]
    found = {rng.choice(base) ^ sum(1 << b for b in set(rng.choices(range(64), k=rng.randint(0, 4)))) for _ in range(n)}
    return sorted(found)


def test_bk_trees_find_all_near_pairs():
    prints = close_prints(random.Random(3), 300)
    near = {(a, b) for a in range(len(prints)) for b in range(a + 1, len(prints)) if (prints[a] ^ prints[b]).bit_count() <= 2}
    forest = Forest(np.zeros(len(prints), np.int64), np.array(prints, np.uint64))
    assert {(a, b) for x, y in forest.near(2) for a, b in zip(x.tolist(), y.tolist())} == near
    assert linked(np.zeros(len(prints), np.int64), np.array(prints, np.uint64), 2).tolist() == groups_of(len(prints), sorted(near))


@pytest.mark.parametrize(("max_bits", "shard_prints"), [(2, 1 << 15), (2, 4), (3, 1)])
def test_links_survive_sharding(spark, max_bits, shard_prints):
    prints = close_prints(random.Random(4), 200)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.print_links(spark.createDataFrame([(p,) for p in signed], "print long"), max_bits, shard_prints)
    at = {p: i for i, p in enumerate(signed)}
    near = [(a, b) for a in range(len(prints)) for b in range(a + 1, len(prints)) if (prints[a] ^ prints[b]).bit_count() <= max_bits]
    got = groups_of(len(prints), [(at[r["a"]], at[r["b"]]) for r in links.collect()])
    assert got == groups_of(len(prints), near)


def test_near_duplicate_groups(spark, odd, empty):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [base, base.upper(), base + " more", "other words entirely here", None, "", "\t"]
    docs = spark.createDataFrame([(10 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = [brute_print(t) for t in texts]
    assert [rows[10 - i]["print"] % (1 << 64) for i in range(len(texts))] == prints
    near = [(a, b) for a in range(7) for b in range(7) if (prints[a] ^ prints[b]).bit_count() <= 2]
    root = groups_of(7, near)
    for i in range(7):
        assert rows[10 - i]["component_id"] == min(10 - j for j in range(7) if root[j] == root[i])
    assert simhash.drop_near_duplicates(docs).count() == len(set(root))
    assert simhash.near_duplicate_groups(odd).count() == odd.count()
    assert simhash.drop_near_duplicates(empty).columns == empty.columns


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_duplicates_equal_grouping(odd, empty):
    rows = exact_dedup.exact_duplicates(odd.withColumn("sha", F.sha2(F.coalesce("text", F.lit("")), 256)), carry=("sha",)).collect()
    texts = [*ODD_TEXTS, ODD_TEXTS[3]]
    ids = [*range(len(ODD_TEXTS)), 3]
    assert len(rows) == len(texts)
    for r in rows:
        text = ODD_TEXTS[r["doc_id"]] or ""
        same = [i for i, t in zip(ids, texts) if (t or "") == text]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["doc_id"] == max(same))
        assert r["sha"] == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.drop_exact_duplicates(odd).count() == len({t or "" for t in texts})
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_trigrams_of_a_text_do_not_depend_on_the_next_text():
    texts = [None, "", "a", "ab", "the end", "é"]
    alone = [gram_buckets(pa.array([t], pa.string()))[0].tolist() for t in texts]
    assert [len(g) for g in alone] == [len((t or "").encode()) for t in texts]
    for order in (texts, texts[::-1]):
        buckets, bounds = gram_buckets(pa.array(order, pa.string()))
        found = [buckets[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        assert found == (alone if order is texts else alone[::-1])


def test_language_of_held_out_texts(spark, odd, empty):
    rng, letters = random.Random(5), {"aa": "abcde", "bb": "fghij", "cc": "klmno"}
    rows = [(i, made_up_words(rng, letters[lang], 30), lang) for i, lang in enumerate(list(letters) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_languages(docs.where("doc_id % 4 <> 2"))
    found = {r["doc_id"]: r for r in language.identify_language(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang and not found[i]["ambiguous"] for i, _, lang in rows if i % 4 == 2)
    mixed = spark.createDataFrame([(1, made_up_words(rng, "abcde", 200) + " " + made_up_words(rng, "fghij", 200)), (2, "12 3!")], "doc_id long, text string")
    one, two = language.identify_language(mixed, model).orderBy("doc_id").collect()
    assert one["score"] < 1 and (two["lang_pred"], two["score"]) == ("und", 0)
    assert language.identify_language(odd, language.train_languages(empty)).where("lang_pred = 'und'").count() == odd.count()


RULES = (("block", "net/"), ("allow", "example.net/en/"))


def test_page_rules_and_aliases(spark):
    html = '<html><head><LINK href="{}" rel="canonical"></head>'
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    pages = spark.createDataFrame([
        (1, "http://A.Bad.net/x?q", None), (2, "http://example.net/en/1", ""), (3, "http://ok.org/copy#a", html.format("http://bad.net/")),
        (4, "http://ok.org/two", refresh.format("/copy")), (5, "http://ok.org/three", html.format("http://example.net/en/1")),
        (6, "http://ok.org/three", refresh.format("http://worse.net/")), (7, None, None), (8, "no address", "x"), (9, "http://netnet", None),
    ], "page_id long, url string, html string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_pages(pages, url_rules.page_links(pages), RULES).collect()}
    assert found == {
        1: ("a.bad.net", "/x", "net/", "block"), 2: ("example.net", "/en/1", "example.net/en/", "allow"),
        3: ("ok.org", "/copy", None, "block"), 4: ("ok.org", "/two", None, "block"),
        5: ("ok.org", "/three", None, "allow"), 6: ("ok.org", "/three", None, "allow"),  # an allowed alias comes first
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("netnet", "", None, "allow")}


def test_rates_meet_domain_targets(spark, odd, empty):
    rng = random.Random(6)
    rows = [(i, made_up_words(rng, "abcde" if i % 4 else "fghij", 20 + i % 50), "x" if i % 4 else "y") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for least, targets in ((0.0, {"x": 0.5, "y": 0.5}), (1.0, {"x": 0.5, "y": 0.5}), (0.0, {"y": 1.0})):
        rates = mixing.mix(docs, docs, "lang", targets, tokenizer("byte_bpe_50k.json"), least)
        got = rates.selectExpr("sum(n_tokens * rate * membership['x']) x", "sum(n_tokens * rate * membership['y']) y", "min(rate) least").first()
        assert got["x"] / (got["x"] + got["y"]) == pytest.approx(targets.get("x", 0), abs=0.01) and got["least"] >= least
    copies = mixing.apply_rates(docs, mixing.mix(docs, docs, "lang", {"x": 0.5, "y": 0.5}, tokenizer("byte_bpe_50k.json"), 1.0))
    assert copies.columns == docs.columns and copies.select("doc_id").distinct().count() == 400 < copies.count()
    plain = mixing.mix(odd, empty, "lang", {"x": 1.0}, tokenizer("byte_bpe_50k.json"))
    assert plain.where("rate = 1").count() == odd.count()
    assert mixing.apply_rates(odd, plain).count() == odd.count()


def test_target_documents_score_closer(spark, odd, empty):
    rng = random.Random(7)
    rows = [(i, made_up_words(rng, "abcde" if i % 2 else "edxyz", 60)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = lm_scoring.score_documents(docs, docs.where("doc_id % 2 = 1 and doc_id < 100"))
    held_out = {r["doc_id"]: r["difference"] for r in scores.where("doc_id >= 100").collect()}
    assert max(v for i, v in held_out.items() if i % 2) < min(v for i, v in held_out.items() if i % 2 == 0)
    rows = lm_scoring.score_documents(odd, empty).collect()
    assert len(rows) == odd.count() and all((r["difference"] is None) == (not ODD_TEXTS[r["doc_id"]]) for r in rows)
    assert lm_scoring.score_documents(empty, empty).count() == 0


def test_trigram_counts_equal_a_loop(spark):
    texts = ["ab", None, "", "abab c", "é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    everywhere, chosen = lm_scoring.count_trigrams(docs, docs.where("doc_id = 3"), "doc_id", "text")
    want = np.zeros((2, lm_scoring.TRIGRAMS))
    for i, text in enumerate(texts):
        symbols = [int(lm_scoring.SYMBOL[b]) for b in b"\n\n" + (text or "").encode()]
        for a, b, c in zip(symbols, symbols[1:], symbols[2:]):
            want[:, (a * 128 + b) * 128 + c] += 1, i == 3
    assert np.array_equal(everywhere, want[0]) and np.array_equal(chosen, want[1])


def test_words_equal_a_loop():
    texts = ["One two, one two.", None, "", "é 3!", " ", "one two", "x"]
    tables = [np.arange(lm_scoring.TRIGRAMS) % 7.0, np.ones(lm_scoring.TRIGRAMS)]
    word, spelt, sizes = lm_scoring.text_words(pa.array(texts), tables)
    want = [["One", " two", ", one", " two", "."], [], [], ["é", " 3", "!"], [" "], ["one", " two"], ["x"]]
    flat = [w for words in want for w in words]
    assert sizes.tolist() == [len(w) for w in want] and spelt[1].tolist() == [len(w.encode()) for w in flat]
    names = dict(zip(word.tolist(), flat))
    assert len(names) == len(set(flat)) and [names[w] for w in word.tolist()] == flat


def test_losses_equal_a_loop_over_all_word_pairs(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["red", "green", "blue", "grey"]) for _ in range(rng.randrange(9))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r for r in lm_scoring.score_documents(docs, docs.where("doc_id < 20")).collect()}

    everywhere, chosen = lm_scoring.count_trigrams(docs, docs.where("doc_id < 20"), "doc_id", "text")
    tables = [lm_scoring.losses(chosen), lm_scoring.losses(everywhere * chosen.sum() / everywhere.sum())]
    found = [lm_scoring.text_words(pa.array([t]), tables)[:2] for t in texts]
    pairs = [list(zip([None, *w.tolist()], w.tolist())) for w, _ in found]

    def counted(rows):
        flat = [p for ps in rows for p in ps]
        return Counter(flat), Counter(a for a, _ in flat), Counter(b for _, b in flat)

    target, background = counted(pairs[:20]), counted(pairs)
    total = target[2].total()
    scale = total / background[2].total()
    spelt = [Counter(), Counter()]
    for w, costs in found:
        for sums, row in zip(spelt, costs):
            for word, cost in zip(w.tolist(), row):
                sums[word] += cost / background[2][word]

    def loss(pair, counts, side, less, by=1.0):
        both, before, word = (max(c[x] - less, 0) * by for c, x in zip(counts, (pair, *pair)))
        alone = (word + 10 * 2.0 ** -spelt[side][pair[1]]) / (total + 10)
        return -np.log2((both + 10 * alone) / (before + 10))

    for i, ps in enumerate(pairs):
        want = [np.mean([loss(p, target, 0, i < 20) for p in ps]), np.mean([loss(p, background, 1, 1, scale) for p in ps])] if ps else [None, None]
        assert [got[i]["target_loss"], got[i]["background_loss"]] == (pytest.approx(want) if ps else want)


def test_word_order_counts(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(12)]
    texts = []
    for i in range(120):
        start = rng.randrange(12)
        run = [words[(start + k) % 12] for k in range(24)]
        texts.append(" ".join(run if i % 2 else run[::-1]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = lm_scoring.score_documents(docs, docs.where("doc_id % 2 = 1 and doc_id < 60")).where("doc_id >= 60").collect()
    assert max(r["difference"] for r in scores if r["doc_id"] % 2) + 0.5 < min(r["difference"] for r in scores if r["doc_id"] % 2 == 0)


def test_documents_without_keys_stay_once_a_group(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [(None, base), (None, base), (None, base + " more"), (None, "a text of its own"), (None, "named elsewhere"), (3, "named elsewhere"), (4, "x y")]
    docs = spark.createDataFrame([(k, t, "s") for k, t in texts], "doc_id long, text string, print string")
    assert (brute_print(base) ^ brute_print(base + " more")).bit_count() <= 2
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    rows = [(r["doc_id"], r["text"].removesuffix(" more"), r["print"]) for r in kept.collect()]
    assert sorted(rows, key=str) == sorted([(None, base, "s"), (None, "a text of its own", "s"), (3, "named elsewhere", "s"), (4, "x y", "s")], key=str)


def test_cuts_do_not_depend_on_the_size_of_benchmark_blocks(spark):
    items = [" ".join(f"{name}{i}" for i in range(15)) for name in "pqrstu"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    clean = " ".join(f"c{i}" for i in range(470))
    half = " ".join(f"h{i}" for i in range(235))
    docs = spark.createDataFrame([
        (1, f"{items[0]} {clean} {items[1]} {half} {items[2]}"),  # each item alone covers less than a twentieth
        (2, f"{clean} {clean} {clean} {clean} {' '.join(items)}"),  # one passage of 90 words
        (3, f"{clean} {items[0]}"), (4, None)], "doc_id long, text string")
    want = {1: f"{clean} {half}", 2: f"{clean} {clean} {clean} {clean}", 3: f"{clean} {items[0]}", 4: None}
    for automaton_bytes in (1 << 20, 60):
        cut = decontamination.cut_passages(docs, benchmark, automaton_bytes=automaton_bytes)
        assert cut.columns == docs.columns and {r["doc_id"]: r["text"] for r in cut.collect()} == want


def test_link_targets_are_decoded_and_resolved(spark):
    page = "http://Ok.org/a/b/page.html?id=1"
    targets = {
        "page2.html": "http://ok.org/a/b/page2.html", "../x": "http://ok.org/a/x", "?id=3": "http://ok.org/a/b/page.html?id=3",
        "./c/../d?u=http://bad.net/": "http://ok.org/a/b/d?u=http://bad.net/", "/e?x=1&amp;y=2": "http://ok.org/e?x=1&y=2",
        "//Other.org": "http://other.org/", "https://other.org/?a=1&#38;copy=2&copy=3": "https://other.org/?a=1&copy=2&copy=3",
        "#top": None, "mailto:a@ok.org": None, "//[open": None}
    for form in ('<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'):
        pages = spark.createDataFrame([(page + f"&n={i}" if t[0] != "?" else page, form.format(t)) for i, t in enumerate(targets)], "url string, html string")
        assert sorted(r["b"] for r in url_rules.page_links(pages).collect()) == sorted(t for t in targets.values() if t)
    pages = spark.createDataFrame([(1, "http://ok.org/a/1", '<link rel="canonical" href="2?x=1&amp;y=2">'),
                                   (2, "http://ok.org/a/2?x=1&y=2", '<link rel="canonical" href="http://bad.net/">')], "page_id long, url string, html string")
    found = url_rules.judge_pages(pages, url_rules.page_links(pages), RULES).collect()
    assert [r["verdict"] for r in found] == ["block", "block"]


def test_training_sample_is_bounded_when_keys_repeat(spark, monkeypatch):
    taught = []
    monkeypatch.setattr(quality.AttentionModel, "fit", lambda self, features, bounds, labels, steps: taught.append(len(labels)))
    docs = spark.range(300).selectExpr("id % 3 as doc_id", "concat('text ', id) as text")
    quality.train_quality(docs, spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int"))
    assert taught == [2]
