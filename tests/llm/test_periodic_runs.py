"""Runs of repeated words against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from campuslake.llm import periodic_runs


def _brute_lyndon(words: list[int]) -> list[int]:
    def is_lyndon(w):
        return all(w < w[i:] for i in range(1, len(w)))

    return [max(k for k in range(1, len(words) - i + 1) if is_lyndon(words[i : i + k])) for i in range(len(words))]


def _brute_runs(words: list, shortest: int, repeats: int) -> list[tuple[int, int, int]]:
    runs: dict[tuple[int, int], int] = {}
    for p in range(1, len(words)):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i >= p:
                runs.setdefault((i, j - i + p), p)  # smaller periods come first
            i = j + 1
    return sorted((s, n, p) for (s, n), p in runs.items() if n >= max(shortest, repeats * p))


def _texts(n: int, seed: int) -> list[list[int]]:
    draw = random.Random(seed)
    texts = []
    for _ in range(n):
        words: list[int] = []
        while len(words) < draw.randint(0, 90):
            root = [draw.randint(1, 3) for _ in range(draw.randint(1, 9))]
            words += (root * draw.randint(1, 8))[: draw.randint(1, 60)]
        texts.append(words)
    return texts


def test_lyndon_lengths_equal_brute_force():
    for words in _texts(150, 1):
        assert periodic_runs.lyndon_lengths(words) == _brute_lyndon(words)


@pytest.mark.parametrize("shortest, repeats", [(24, 3), (6, 3), (4, 2)])
def test_runs_equal_brute_force(shortest, repeats):
    texts = _texts(300, 2)
    words = np.array([w for text in texts for w in text])
    numbers = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    expected, before = [], 0
    for text in texts:
        expected += [[s + before, n, p] for s, n, p in _brute_runs(text, shortest, repeats)]
        before += len(text)
    found = periodic_runs.runs_of(words, numbers, shortest, repeats).tolist()
    assert sorted(found) == sorted(expected) and len(found) > 100


def test_digests_equal_brute_force(spark):
    # Made-up texts: odd white space, nothing at all, ties between runs, a repeated row and a clashing column.
    lists = [[f"w{w}" for w in text] for text in _texts(120, 3)] + [["a"] * 30 + ["b"] * 30, ["ü\xa0x", "\x1c"] * 50, list("abc") * 20000]
    texts = ["\t ".join(words) + "\r\n" for words in lists] + [None, "", " \n"]
    lists += [[], [], []]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x")], "doc_id long, text string, runs string")
    found = sorted(map(tuple, periodic_runs.run_digests(rows).collect()))
    expected = []
    for number, words in enumerate(lists):
        runs = [(0, 60000, 3)] if len(words) == 60000 else _brute_runs(words, 24, 3)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        text = "".join(f"{s},{n},{p}\n" for s, n, p in sorted(runs, key=lambda r: (r[0], r[2])))
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (text, " ".join(kept))]
        expected.append((number, len(runs), *(best and (*best, 1000 * best[1] // best[2]) or [None] * 4), *digests))
    assert found == sorted([*expected, expected[0]])


def test_no_documents_give_no_rows(spark):
    assert periodic_runs.run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
