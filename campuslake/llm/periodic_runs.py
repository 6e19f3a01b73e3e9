"""Stretches of a text in which the same words come round again and again.

A run is a longest stretch of words with a smallest period: words that far
apart are the same.  Every run has a Lyndon root, a stretch of one period
that is smaller than all its own endings, in an order of words or in the
reverse order.  The first phase of Baier's suffix sorter groups positions by
the longest Lyndon word that starts there, which gives both Lyndon arrays.
Each such word is then extended to both sides as far as the text repeats with
its length as the period.

Only words within a run can matter, and every few words within a run occur
again in it.  So all texts are first searched for words that recur in company,
and the rest is left out of the sorting.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake.llm.ragged import groups_of

#: Words that a run has at least, and the times that its period fits into it.
SHORTEST, REPEATS = 24, 3
RUNS = "array<struct<start: long, length: long, period: long>>"


def lyndon_lengths(words: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position; the end is smaller than all words.

    Positions are grouped by their first word.  Groups are settled from the
    highest down: each position of a settled group extends the nearest
    position before it that is in a lower group.  Those extended equally often
    leave their group together for a new one right above it.
    """
    n = len(words)
    first: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        first.setdefault(word, []).append(i)
    order = sorted(first)
    members = [set(first[word]) for word in order]
    length = [1] * len(order)
    below = list(range(-1, len(order) - 1))  # the next lower group
    above = [*range(1, len(order)), -1]
    group = [0] * n
    for g, positions in enumerate(members):
        for i in positions:
            group[i] = g
    found = [0] * n
    open_before = list(range(n))  # leads to the nearest position, here or before, of a group that is not settled
    top = len(order) - 1
    while top >= 0:
        settled, size = members[top], length[top]
        for i in settled:
            found[i] = size
            open_before[i] = i - 1
        extended: dict[int, int] = {}
        for i in settled:
            j = open_before[i]
            while j >= 0 and open_before[j] != j:
                j = open_before[j]
            while i >= 0 and i != j:  # shorten the way for those behind
                open_before[i], i = j, open_before[i]
            if j >= 0:
                extended[j] = extended.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in extended.items():
            moved.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(moved, reverse=True):
            positions = moved[times, old]
            if len(positions) == len(members[old]):  # the whole group grows in place
                length[old] += times * size
                continue
            new = len(members)
            members[old].difference_update(positions)
            members.append(set(positions))
            length.append(length[old] + times * size)
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for j in positions:
                group[j] = new
        members[top] = ()
        top = below[top]
    return found


class CommonExtensions:
    """How far a sequence agrees with itself from two positions on, or back."""

    def __init__(self, words: np.ndarray, longest: int):
        #: At level k the number of each stretch of 2**k words, the same for equal stretches.
        self.names = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
        while 2 ** len(self.names) <= longest:
            half, names = 2 ** (len(self.names) - 1), self.names[-1].astype(np.int64)
            pairs = names[:-half] * (len(words) + 1) + names[half:]
            self.names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))

    def forward(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal words from i and from j on, where i < j."""
        i, j = i.copy(), j.copy()
        start = i.copy()
        for level in range(len(self.names) - 1, -1, -1):
            names = self.names[level]
            fits = np.flatnonzero(j < len(names))
            same = fits[names[i[fits]] == names[j[fits]]]
            i[same] += 2**level
            j[same] += 2**level
        return i - start

    def back(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal words right before i and right before j, where i < j."""
        i, j = i.copy(), j.copy()
        start = i.copy()
        for level in range(len(self.names) - 1, -1, -1):
            names = self.names[level]
            fits = np.flatnonzero(i >= 2**level)
            same = fits[names[i[fits] - 2**level] == names[j[fits] - 2**level]]
            i[same] -= 2**level
            j[same] -= 2**level
        return start - i


def recurring(words: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest stretches in which any ``size`` words in a row recur in their text.

    ``texts`` numbers the text of each word.  Stretches are compared by hash,
    so that chance may add some, but leaves none out.
    """
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    mix = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
    mix ^= mix >> np.uint64(31)
    value = texts[:n].astype(np.uint64)
    for k in range(size):
        value = value * np.uint64(0xD6E8FEB86659FD93) + mix[k : k + n]
    value[texts[:n] != texts[size - 1 :]] = 0  # across two texts
    order = np.argsort(value)
    ordered = value[order]
    same = ordered[1:] == ordered[:-1]
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    again &= texts[:n] == texts[size - 1 :]
    cut = np.append(True, ~again[:-1] | (texts[1:n] != texts[: n - 1]))  # before each place
    starts = np.flatnonzero(again & cut)
    ends = np.flatnonzero(again & np.append(~again[1:] | (texts[1:n] != texts[: n - 1]), True)) + size
    return starts, ends


def runs_of(words: np.ndarray, texts: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> np.ndarray:
    """The runs of several texts, written one after another: rows of (start, length, period) in order.

    ``words`` holds numbers, the same for equal words, and ``texts`` the
    number of each word's text.  ``start`` counts from the first text's start.
    ``repeats`` is 2 or more.
    """
    starts, ends = recurring(words, texts, (repeats - 2) * shortest // repeats + 1)
    long = ends - starts >= shortest
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return np.empty((0, 3), np.int64)
    # The stretches one after another, each closed by a word that occurs nowhere else.
    sizes = ends - starts
    places = np.cumsum(sizes + 1) - sizes - 1
    joined = np.empty(int((sizes + 1).sum()), np.int64)
    period = np.zeros((2, len(joined)), np.int64)
    origin = np.zeros(len(joined), np.int64)
    for number, (start, end, place) in enumerate(zip(starts.tolist(), ends.tolist(), places.tolist())):
        part = words[start:end]
        to = place + end - start
        joined[place:to], joined[to], origin[place:to] = part, -1 - number, np.arange(start, end)
        period[0, place:to] = lyndon_lengths(part.tolist())
        period[1, place:to] = lyndon_lengths((-part).tolist())
    extend = CommonExtensions(joined, int(sizes.max()))
    found = []
    for periods in period:
        i = np.flatnonzero(periods)
        p = periods[i]
        i, p = (x[(i + p < len(joined)) & (joined[i] == joined[np.minimum(i + p, len(joined) - 1)])] for x in (i, p))
        after = extend.forward(i, i + p)
        i, p, after = (x[after >= (repeats - 2) * p] for x in (i, p, after))
        start = i - extend.back(i, i + p)
        length = i + p + after - start
        whole = (length >= shortest) & (length >= repeats * p)
        found.append(np.stack([origin[start[whole]], length[whole], p[whole]], axis=1))
    runs = np.unique(np.concatenate(found)[:, [0, 2, 1]], axis=0)
    return runs[:, [0, 2, 1]]


def without_repeats(runs: np.ndarray, words: int) -> np.ndarray:
    """Which of ``words`` words are kept if of each run only its first period stays."""
    steps = np.zeros(words + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(steps)[:-1] == 0


def find_runs(text: Column, shortest: int = SHORTEST, repeats: int = REPEATS) -> Column:
    """The runs of words in each whole text, and the text with only the first period of each run.

    Words are divided by ASCII white space and compared exactly.  Gives
    ``runs``, an array of (start, length, period) in words, ordered by start and
    period, and ``collapsed``, the words that stay, joined by one space.  A null or
    empty text has no runs and no words.  One text at a time is
    held whole, with some hundred bytes for each word that recurs.
    """
    result = pa.struct(
        [("runs", pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))), ("collapsed", pa.string())]
    )

    def collapse(texts: list[str]) -> pa.Array:
        split = [text.encode().split() for text in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        numbers: dict[bytes, int] = {}
        words = np.fromiter((numbers.setdefault(w, len(numbers)) for w in chain.from_iterable(split)), np.int64, int(counts.sum()))
        runs = runs_of(words, np.repeat(np.arange(len(split)), counts), shortest, repeats)
        first = np.cumsum(counts) - counts
        owner = np.searchsorted(first, runs[:, 0], "right") - 1
        bounds = np.searchsorted(owner, np.arange(len(split) + 1))
        collapsed = []
        for number, own in enumerate(split):
            part = runs[bounds[number] : bounds[number + 1]] - [first[number], 0, 0]
            if len(part):
                own = [word for word, kept in zip(own, without_repeats(part, len(own)).tolist()) if kept]
            collapsed.append(b" ".join(own))
        runs[:, 0] -= first[owner]
        spans = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in runs.T], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), spans)
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    @F.arrow_udf(f"runs {RUNS}, collapsed string")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [collapse(group) for group in groups_of(batch)]
            yield pa.concat_arrays(parts) if parts else pa.array([], result)

    return search(text)


def run_digests(documents: DataFrame) -> DataFrame:
    """The runs of each document: how many, the one with most repeats, and digests of all and of the collapsed text.

    Returns for each row of ``documents``, repeated ones too, ``doc_id``,
    ``n_runs``; of the run with the greatest length in periods (then the first,
    then the shortest period) ``start``, ``length``, ``period`` and
    ``exponent_milli``, its length in thousandths of a period, all NULL without
    runs; ``runs_sha256`` and ``collapsed_sha256``.
    """
    found = documents.select("doc_id", find_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    best = F.array_max(
        F.transform("runs", lambda r: F.struct((r.length / r.period).alias("times"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length")))
    )
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
