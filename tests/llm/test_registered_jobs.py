"""Jobs on text corpora as they are registered, on small folders with odd rows."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from campuslake.llm import byte_bpe, language, near_copies, personal_data

# Made-up texts: null, nothing, white space only, repeats and one very long word.
TEXTS = [None, "", " \n", "the cat sat", "the cat sat", "日本 🙂 été", "x" * 50_000]


def _folder(spark, path, texts, table: str = "documents"):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, digest string").write.parquet(str(path / f"{table}.parquet"))
    return str(path)


def test_token_digests_equal_the_library(spark, tmp_path):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks={t: i for i, t in enumerate(ranks)})
    expected = []
    for i, text in enumerate(TEXTS):
        ids = known.encode_ordinary(text or "")
        digests = [hashlib.sha256(b).hexdigest() for b in (",".join(map(str, ids)).encode(), (text or "").encode())]
        expected.append((i, len(ids), *digests))
    assert sorted(map(tuple, byte_bpe.document_token_digests(spark, _folder(spark, tmp_path / "a", TEXTS)).collect())) == expected
    assert byte_bpe.document_token_digests(spark, _folder(spark, tmp_path / "b", [])).count() == 0


@pytest.mark.parametrize("batch", [1, 7, 10_000])
def test_entries_of_one_node_are_dropped_and_others_kept_once(spark, batch):
    draw = random.Random(batch)
    rows = [(draw.randint(0, 40) ** 2 // 40, draw.randint(0, 9), 5, 1) for _ in range(120)]
    nodes = {entry: {n for e, n, *_ in rows if e == entry} for entry, *_ in rows}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = near_copies._shared_entries(spark.createDataFrame(rows, "entry long, node long, size long, place long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r.entry, r.node) for r in found) == sorted((e, n) for e, own in nodes.items() if len(own) > 1 for n in own)


def test_near_copies_of_no_documents(spark, tmp_path):
    assert near_copies.document_near_copies(spark, _folder(spark, tmp_path, [])).count() == 0
    found = near_copies.document_near_copies(spark, _folder(spark, tmp_path / "some", TEXTS)).collect()
    assert [r.component_id for r in sorted(found)] == [0, 1, 2, 3, 3, 5, 6]


def test_people_keep_their_surname_and_stay_apart(spark):
    # Made-up people; two columns have names that the operator uses itself.
    people = [f"Mr {first} Smith" for first in "John Jack James Jim Joe Jeff Josh Jude Jay Jon Jed Jan Joel Jonas Jules Jasper Justin".split()]
    texts = [*people, "Mr Smith met Mr John Smith.", "Mrs Smith", "Mr Jones"]
    rows = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], "doc_id long, text string, _replacements string, _replaced_id string")
    found = personal_data.pseudonymise(rows, "key").orderBy("doc_id").collect()
    names = [r.text for r in found]
    surname = names[0].split()[-1]
    assert len(set(names[:17])) == 17 and {n.split()[-1] for n in names[:17]} == {surname} != {"Smith"}
    assert names[17] == f"Mr {surname} met {names[0]}." and names[18] == f"Mrs {surname}" and names[19].split()[-1] not in (surname, "Jones")
    assert {(r["_replacements"], r["_replaced_id"]) for r in found} == {("a", "b")}


def test_very_long_addresses_are_replaced(spark):
    # Made-up addresses with very many parts.
    texts = ["x@" + ".".join("a" * 30_000), "1." * 30_000, "+1 " * 20_000, "AB12 " * 20_000, "Mr " * 20_000]
    found = personal_data.pseudonymise(_frame(spark, texts), "key").orderBy("doc_id").collect()
    assert found[0].text != texts[0] and found[0].text.endswith(".a") and found[1].text == texts[1]


def _frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_language_of_a_lone_mark_is_undetermined(spark, tmp_path):
    # Made-up words; the last texts have no letter.
    texts = ["abab cdcd abab"] * 8 + ["efef ghgh efef"] * 8 + ["́", "12 !", None, "abab cd"]
    rows = [(i, t, "x" if i < 8 else "y" if i < 16 else None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = [r.lang_pred for r in language.document_languages(spark, str(tmp_path)).orderBy("doc_id").collect()]
    assert found[16:] == ["und", "und", "und", "x"] and found[:16] == ["x"] * 8 + ["y"] * 8
