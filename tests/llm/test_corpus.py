"""Operators on text corpora against libraries, brute force and round trips, with nulls, empty and repeated rows."""

from __future__ import annotations

import os
import random
from fractions import Fraction

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from campuslake.llm import byte_bpe, decontamination, near_copies, personal_data, token_files, vectors, warc
from campuslake.llm.language import CrossParser
from campuslake.llm.shingles import shingles
from campuslake.llm.stores import new_folder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Made-up texts: awkward white space, scripts and repeats.
PARTS = ["a", "aa", " ", "  ", "\n", "\t", "é", "ß", "日本", "🙂", "22", "'s", "!!", "\xa0", "\x1c", "́", "Ab", "the ", " of"]


def _texts(n: int = 300) -> list[str | None]:
    draw = random.Random(5)
    return [None, "", " ", "a" * 5000] + ["".join(draw.choices(PARTS, k=draw.randint(0, 60))) for _ in range(n)]


def _documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_byte_bpe_equals_tiktoken_and_decodes(spark):
    ranks, texts = os.path.join(TOKENIZERS, byte_bpe.RANKS_FILE), _texts()
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(byte_bpe.read_ranks(ranks))})
    ids = _documents(spark, texts).select("doc_id", byte_bpe.encode_text(F.col("text"), ranks).alias("ids"))
    for row in ids.select("doc_id", "ids", byte_bpe.decode_ids(F.col("ids"), ranks).alias("back")).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == known.encode_ordinary(text) and bytes(row.back) == text.encode()


def test_token_files_hold_whole_texts_in_order(spark):
    path, texts = os.path.join(TOKENIZERS, token_files.TOKENIZER_FILE), _texts()
    tokenizer = Tokenizer.from_file(path)
    target = new_folder(spark, "test-token-files")
    token_files.write_token_files(_documents(spark, texts), path, target)
    start = 0
    for row in token_files.read_token_files(spark, target).orderBy("doc_id").collect():
        expected = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == expected
        start += len(expected)


@pytest.mark.parametrize("busy", [near_copies.BUSY, 7])
def test_near_copies_equal_brute_force(spark, monkeypatch, busy):
    monkeypatch.setattr(near_copies, "BUSY", busy)
    draw = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    texts = [None, "", "one two"] + [" ".join(w if draw.random() > 0.02 else f"x{draw.random()}" for w in base) for _ in range(60)]
    sets = [{tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))} if (w := (t or "").split()) else set() for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_copies.near_copies(_documents(spark, texts), 3, "0.9").collect()
    assert sorted(map(tuple, found)) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_links_grow_with_the_number_of_sets_not_of_pairs(spark):
    base = [f"w{i}" for i in range(100)]
    documents = _documents(spark, [" ".join([*base[:i], "x", *base[i + 1 :]]) for i in range(0, 80, 2)])
    folder = new_folder(spark, "test-near-copies")
    sets = near_copies._store_sets(documents, 3, folder)
    entries = near_copies._nodes(documents, 3).join(sets, "node").selectExpr(
        "1L as entry", "node", "node as label", "size", "0L as place", "bits", "file", "start", "false as busy"
    )
    links = near_copies._links(entries, Fraction("0.8"), folder).collect()  # all 780 pairs are similar
    assert len(links) == 40 and len({link.hub for link in links}) == 1
    assert near_copies._links(entries, Fraction("0.99"), folder).count() == 0


def test_long_near_copies_make_few_index_entries(spark):
    draw = random.Random(4)
    base = [f"w{i}" for i in range(2000)]
    texts = [" ".join(w if draw.random() > 0.005 else f"x{draw.random()}" for w in base) for _ in range(20)]
    entries = near_copies._entries(_documents(spark, texts).coalesce(1), 5, Fraction("0.8"))
    assert entries.groupBy("node").count().agg(F.max("count")).first()[0] <= 2000
    assert {r.component_id for r in near_copies.near_copies(_documents(spark, texts)).collect()} == {0}


@pytest.mark.parametrize("words", [495, 505, 560])
def test_near_copies_link_across_the_size_where_pairs_end(spark, words):
    base = [f"w{i}" for i in range(words)]
    texts = [" ".join(base[:n]) for n in range(words - 40, words + 1, 4)] * 2
    found = near_copies.near_copies(_documents(spark, texts), 3, "0.9").collect()
    assert {r.component_id for r in found} == {0}


def test_leaks_are_found_and_clean_texts_left(spark):
    item = " ".join(f"word{i}" for i in range(30))
    docs = _documents(spark, [f"before {item.upper()} after", item, " ".join(reversed(item.split())), None, ""])
    benchmark = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    leaks = decontamination.benchmark_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start) for r in leaks) == [(0, 7, 1), (1, 7, 0)]


def test_surrogates_keep_identity_and_format(spark):
    # Made-up personal data.
    texts = ["Mail a.b@c.org or +1 (743) 555-3824 now", "a.b@c.org, +1 743 555 3824 and 10.0.0.1", "nothing here", None, ""]
    out = [r.text for r in personal_data.pseudonymise(_documents(spark, texts), "key").orderBy("doc_id").collect()]
    assert out[2:] == texts[2:] and "555" not in out[0] + out[1] and "10.0.0.1" not in out[1]
    assert out[0].split()[1] == out[1].split(",")[0] and out[0].endswith(" now")


def test_vectors_link_by_cosine(spark):
    rows = [(1, [1.0, 0.0, 0.0, 0.0]), (2, [2.0, 0.1, 0.0, 0.0]), (3, [0.0, 0.0, 1.0, 0.0]), (4, None), (5, [0.0] * 4), (6, [1.0, 0.0, 0.0, 0.0])]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in found] == [(2, 1), (2, 1), (0, 3), (0, 4), (0, 5), (2, 1)]


def test_rare_pairs_are_found_among_many_single_vectors(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(6000, 32))
    x = np.concatenate([x, x[:12] + 0.6 * draw.normal(size=(12, 32))])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = vectors.near_vectors(rows, 0.8).orderBy("vec_id").collect()
    assert [r.n_links for r in found] == ((unit @ unit.T >= 0.8).sum(1) - 1).tolist()


@pytest.mark.parametrize("recall", [0.5, 1])
def test_links_count_at_both_ends_and_all_are_found_on_request(spark, monkeypatch, recall):
    monkeypatch.setattr(vectors, "LEAST_CELLS", 1)
    monkeypatch.setattr(vectors, "CODES", 6)
    draw = np.random.default_rng(4)
    x = draw.normal(size=(400, 8))
    x = np.concatenate([x, x + 0.25 * draw.normal(size=x.shape), x[:50]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.97
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = np.array([r.n_links for r in vectors.near_vectors(rows, 0.97, recall).orderBy("vec_id").collect()])
    expected = near.sum(1) - 1
    assert (found <= expected).all() and (recall < 1 or (found == expected).all())
    couples = [(a, b) for a, b in np.argwhere(near) if a < b and expected[a] == expected[b] == 1]
    assert len(couples) > 50 and all(found[a] == found[b] for a, b in couples)


def test_a_busy_cell_is_compared_in_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_BYTES", 10_000)
    read = vectors.read_part

    def noted(uri, dtype, start, count):
        assert count * dtype.itemsize <= 10_000
        return read(uri, dtype, start, count)

    monkeypatch.setattr(vectors, "read_part", noted)
    x = np.random.default_rng(2).normal(size=(1500, 8)) * 0.05 + 1
    x[:, 0] += np.arange(1500) % 3 * 9  # three groups of close vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = vectors.near_vectors(rows, 0.9).orderBy("vec_id").collect()
    near = unit @ unit.T >= 0.9
    group = np.arange(1500)
    while (low := np.where(near, group, 1500).min(1)).tolist() != group.tolist():
        group = low
    assert [(r.n_links, r.component_id) for r in found] == list(zip((near.sum(1) - 1).tolist(), group.tolist()))


def test_captures_are_read_back_whole(spark):
    pages = spark.createDataFrame([(1, "http://a", "<p>é"), (2, "http://b", "<p>é"), (3, None, None)], "page_id long, url string, html string")
    target = new_folder(spark, "test-warc")
    warc.write_archives(pages, target, "2025-01-01T00:00:00Z")
    captures = {r.capture_id.split(":")[2]: r for r in warc.assemble_captures(warc.read_records(spark, target)).collect()}
    assert {k: r.response.type for k, r in captures.items()} == {"1": "revisit", "2": "response", "3": "response"}
    assert bytes(captures["2"].response.payload).decode() == "<p>é" and all(len(r.requests) == 1 for r in captures.values())


def test_language_needs_fewest_pieces():
    parser = CrossParser.learn({"x": "abab cdcd " * 40, "y": "efef ghgh " * 40})
    assert parser.predict(["abab cd", "ghgh ef", "", "12"])[0] == ["x", "y", "und", "und"]


def test_frequent_shingles_are_found_in_small_counts(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "COUNTED", 20)
    rows = spark.createDataFrame([(f"all have this {i}",) for i in range(100)], "text string").coalesce(1)
    found, _ = near_copies._frequent(rows, 3)
    assert set(shingles("all have this", 3)) <= set(found)
