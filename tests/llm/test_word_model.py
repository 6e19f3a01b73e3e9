"""The word model against a count by hand, customers seated one by one, and held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from campuslake.llm import word_model


def _scores(spark, texts, learn):
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    return word_model.word_scores(rows, learn).orderBy("doc_id").collect()


def test_counts_and_base_scores_by_hand(spark):
    # Made-up texts: null, nothing, white space only, upper case, repeats and other scripts.
    texts = [None, "", " \n", "The cat", "the CAT sat", "the cat sat", "日本 É 日本", "dog the\x0bcat", "x " * 20_000]
    words = [(t or "").encode().lower().split() + [b"\n"] for t in texts]
    count = Counter(w for own in words[:6] for w in own)
    total = sum(count.values())
    for row, own in zip(_scores(spark, texts, F.col("doc_id") < 6), words, strict=True):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(count[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own))


def test_probabilities_of_what_may_follow_add_up_to_one(spark):
    training, words = ["a b a b c", "b b a", "c a b", "a"], ["a", "b", "c", "new"]
    found = _scores(spark, [*training, "", *words, *(f"{v} {w}" for v in words for w in words)], F.col("doc_id") < 4)
    empty, *scores = (10**r.score for r in found[4:])
    single, double = np.array(scores[:4]), np.array(scores[4:]).reshape(4, 4)
    # Scores of whole texts give the table of what follows what but for a factor for each word, which leaves its eigenvalues
    # alone.  The largest is 1 if and only if each row adds up to 1.
    table = np.block([[np.array([[empty]]), np.ones((1, 4))], [single[:, None], double / single]])
    assert max(abs(np.linalg.eigvals(table))) == pytest.approx(1, abs=1e-5)


def test_held_out_texts_are_likelier_than_by_single_words(spark):
    draw = random.Random(3)
    after = {w: draw.sample(range(60), 4) for w in range(60)}

    def text():
        words = [draw.randrange(60)]
        while len(words) < 80:
            words.append(draw.choice(after[words[-1]]))
        return " ".join(f"w{w}" for w in words)

    held_out = _scores(spark, [text() for _ in range(200)], F.col("doc_id") >= 40)[:40]
    tokens = sum(r.n_tokens for r in held_out)
    # Four words may follow each: 0.60 digits a token at best, and 1.78 without what comes before.
    assert -sum(r.score for r in held_out) / tokens < 0.75 < 1.7 < -sum(r.base_score for r in held_out) / tokens


def test_no_texts_and_nothing_to_learn_from(spark):
    assert _scores(spark, [], F.lit(True)) == []
    assert [(r.train_tokens, r.n_known, r.base_score, r.score) for r in _scores(spark, ["a b", None], F.lit(False))] == [(0, 0, 0, 0)] * 2


def test_tables_are_distributed_as_if_each_customer_was_seated():
    rng, customers, pull = np.random.default_rng(1), 60, 2.5
    drawn = word_model.draw_tables(np.full(40_000, customers), np.full(40_000, pull), 0.75, rng)
    chance = np.zeros(customers + 2)
    chance[1] = 1.0
    tables = np.arange(customers + 2)
    for seated in range(1, customers):
        new = np.where(tables <= seated, pull / (pull + np.maximum(seated - 0.75 * tables, 1e-9)), 0)
        chance = chance * (1 - new) + np.append(0, (chance * new)[:-1])
    assert np.abs(np.bincount(drawn, minlength=customers + 2) / len(drawn) - chance).max() < 0.01
