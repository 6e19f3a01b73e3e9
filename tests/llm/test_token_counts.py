"""Token counts of whole and of cut texts against the tokenizer library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from campuslake.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
# Made-up texts: awkward white space, scripts, repeats and special strings.
PARTS = ["a", "aa", " ", "  ", "\n", "\t ", "é", "日本", "🙂", "22", "'s", "'", "!!", "\xa0", "\x1c", "\x85", "Ab", "the ", " of",
         "<|endoftext|>", "<|endof", "text|>", " <|endoftext|> "]


def _texts() -> list[str | None]:
    draw = random.Random(5)
    long = ["".join(draw.choices(PARTS, k=900)) for _ in range(15)]
    return [None, "", " ", "b" * 3000, " " * 2500, "x" * 700 + " y" * 700, *long, long[0],
            *("".join(draw.choices(PARTS, k=draw.randint(0, 60))) for _ in range(200))]


@pytest.mark.parametrize("chunk, overlap", [(token_counts.CHUNK, token_counts.OVERLAP), (120, 30), (64, 16)])
def test_counts_equal_the_library(spark, chunk, overlap):
    texts = _texts()
    # A column whose name the operator also uses.
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string")
    found = token_counts.count_tokens(rows, PATH, chunk, overlap).collect()
    library = Tokenizer.from_file(PATH)
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)]
    assert sorted(map(tuple, found)) == expected


def test_registered_job_keeps_null_ids_and_repeated_rows(spark, tmp_path):
    rows = [(1, "one two"), (1, "one two"), (None, "a " * 600), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(map(tuple, token_counts.document_token_counts(spark, str(tmp_path)).collect()), key=str)
    assert found == [(1, 7, 2, False), (1, 7, 2, False), (2, 0, 0, False), (None, 1200, 601, True)]


def test_no_documents_give_no_rows(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
