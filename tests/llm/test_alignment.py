"""Links and groups of two tokenizers' tokens against plain loops over bytes."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from campuslake.llm import alignment

FILES = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FILES, alignment.BYTE_LEVEL_FILE), os.path.join(FILES, alignment.PIECES_FILE)
# Made-up texts: awkward white space, scripts, special strings and a character that the second tokenizer reads as a space.
PARTS = ["a", "aa", " ", "  ", "\n", "\t", "é", "日本", "🙂", "22", "'s", "!!", "\xa0", "Ab", " the", " of", " nation", "<s>", "<|endoftext|>"]


def test_product_equals_dense_product():
    draw = np.random.default_rng(1)
    x, y = draw.random((30, 20)) < 0.2, draw.random((20, 40)) < 0.2
    left, right = (alignment.Rows.of(np.nonzero(m)[1], m.sum(1), m.shape[1]) for m in (x, y))
    found = np.concatenate([np.stack(block) for block in alignment.product(left, right)], axis=1)
    assert found.tolist() == np.stack(np.nonzero(x.astype(int) @ y)).tolist()
    back = np.concatenate([np.stack(block) for block in alignment.product(left.transposed().transposed(), right)], axis=1)
    assert back.tolist() == found.tolist()


def _spans(ids, tokens):
    end = np.cumsum([len(tokens[i]) for i in ids]).tolist()
    return list(zip([0, *end], end, ids))


def _brute_force(texts):
    """Measures and groups of each text."""
    tokenizer, pieces = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    tokenizer.encode_special_tokens = True
    bytes_a, bytes_b = alignment.byte_level_bytes(tokenizer), alignment.piece_bytes(pieces)
    aligned, count = [], Counter()
    for text in texts:
        a = b = []
        if text:
            a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
        if not b"".join(bytes_a[i] for i in a) == b"".join(bytes_b[i] for i in b) == (" " + text if text else "").encode():
            a = b = []
        a, b = _spans(a, bytes_a), _spans(b, bytes_b)
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        count.update(links)
        aligned.append((a, b, links))
    best = Counter()
    for (_, y), n in count.items():
        best[y] = max(best[y], n)
    for a, b, links in aligned:
        groups, start = [], 0
        for end in sorted({x[1] for x in a} & {y[1] for y in b}):
            groups.append([[str(x[2]) for x in side if start < x[1] <= end] for side in (a, b)])
            start = end
        yield (len(a), len(b), len(groups), len(links), sum(len(x) * len(y) for x, y in groups),
               sum(count[link] == best[link[1]] for link in links), sum(count[link] for link in links),
               ";".join("|".join(map(",".join, g)) for g in groups))


@pytest.mark.parametrize("tokens, pairs", [(alignment.TOKENS, alignment.PAIRS), (100, 50)])
def test_alignment_equals_brute_force(spark, monkeypatch, tokens, pairs):
    monkeypatch.setattr(alignment, "TOKENS", tokens)
    monkeypatch.setattr(alignment, "PAIRS", pairs)
    draw = random.Random(5)
    texts = [None, "", " ", "a▁b", "x" * 3000] + ["".join(draw.choices(PARTS, k=draw.randint(0, 60))) for _ in range(200)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string")
    found = sorted(map(tuple, alignment.align_tokenizers(rows, A, B).collect()))
    assert found == [(i, *row) for i, row in enumerate(_brute_force(texts))]


def test_registered_job_on_repeated_rows_and_on_none(spark, tmp_path):
    for name, rows in (("some", [(1, "the cat"), (1, "the cat"), (None, None)]), ("none", [])):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / name / "documents.parquet"))
    found = alignment.document_alignment(spark, str(tmp_path / "some")).orderBy("doc_id").collect()
    assert tuple(found[0]) == (None, *[0] * 7, "") and found[1] == found[2] and found[1].n_links == found[1].n_best == 2
    assert alignment.document_alignment(spark, str(tmp_path / "none")).count() == 0


def test_ids_are_stored_in_two_bytes(spark):
    row = alignment.encode_both(spark.createDataFrame([(1, "the cat")], "doc_id long, text string"), A, B).first()
    assert np.frombuffer(row.a, "<u2").tolist() == Tokenizer.from_file(A).encode(" the cat", add_special_tokens=False).ids
    assert np.frombuffer(row.b, "<u2").tolist() == sentencepiece.SentencePieceProcessor(model_file=B).encode("the cat")
