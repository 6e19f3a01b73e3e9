"""Language of a text by cross-parsing it with labelled text of each language.

A text is cut, from left to right, into the longest pieces that also occur in
a language's sample.  The language that needs the fewest pieces, each weighed
by the bits that name a place in the sample, wins.  A suffix automaton of the
sample finds the pieces; all texts of a batch step through all automata
together, one letter at a time.
"""

from __future__ import annotations

import dataclasses
import functools
import math
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslake.llm.folds import held_out
from campuslake.llm.ragged import groups_of

#: Letters are told apart by so many classes, of which 0 is whatever separates words.
CLASSES = 64
UNDETERMINED = "und"


@functools.cache
def _letters() -> np.ndarray:
    """Class of each code point before frequent letters get their own: 0 unless it is a letter or a mark on one."""
    letter = np.fromiter((unicodedata.category(chr(c))[0] in "LM" for c in range(0x110000)), bool, 0x110000)
    return np.where(letter, 1 + np.arange(0x110000) % (CLASSES - 1), 0).astype(np.uint8)


def _automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of ``codes``; state 0 is the root."""
    steps, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        new, at = len(steps), last
        steps.append({}), link.append(0), length.append(length[last] + 1)
        while at >= 0 and code not in steps[at]:
            steps[at][code] = new
            at = link[at]
        if at >= 0:
            old = steps[at][code]
            if length[old] > length[at] + 1:
                copy = len(steps)
                steps.append(dict(steps[old])), link.append(link[old]), length.append(length[at] + 1)
                while at >= 0 and steps[at].get(code) == old:
                    steps[at][code] = copy
                    at = link[at]
                link[old] = link[new] = copy
            else:
                link[new] = old
        last = new
    return steps


@dataclasses.dataclass
class CrossParser:
    """Automata of several languages in one table.

    ``table[state * CLASSES + code]`` is the next state or, where a piece ends
    before ``code``, the complement of the state after ``code`` alone.
    """

    languages: list[str]
    letters: dict[str, int]
    table: np.ndarray
    roots: np.ndarray
    bits: np.ndarray

    @classmethod
    def learn(cls, samples: dict[str, str]) -> CrossParser:
        """Build from a sample text for each language."""
        counts = Counter(c for text in samples.values() for c in text.lower() if _letters()[ord(c)])
        letters = {c: i + 1 for i, (c, _) in enumerate(counts.most_common(CLASSES - 1))}
        parser = cls(sorted(samples), letters, np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0))
        tables, roots, bits, base = [], [], [], 0
        for language in parser.languages:
            codes = parser.codes(samples[language])
            steps = _automaton(codes.tolist())
            table = np.full((len(steps), CLASSES), -1, np.int64)
            for state, row in enumerate(steps):
                for code, to in row.items():
                    table[state, code] = to
            restart = np.maximum(table[0], 0)
            tables.append(np.where(table >= 0, table + base, ~(restart + base)).astype(np.int32))
            roots.append(base)
            bits.append(math.log2(len(codes) + 2))
            base += len(steps)
        if tables:
            parser.table, parser.roots, parser.bits = np.concatenate(tables).ravel(), np.array(roots, np.int32), np.array(bits)
        return parser

    def codes(self, text: str) -> np.ndarray:
        """Letter classes of a text in lower case, with one 0 for each run of anything else."""
        if not hasattr(self, "_classes"):
            self._classes = _letters().copy()
            for letter, code in self.letters.items():
                self._classes[ord(letter)] = code
        codes = self._classes[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
        return codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))[: len(codes)]]

    def pieces(self, texts: list[str]) -> np.ndarray:
        """Pieces that each text needs (a column) in each language (a row)."""
        codes = [self.codes(text) for text in texts]
        size = np.array([len(c) for c in codes], np.int64)
        order = np.argsort(-size, kind="stable")
        start, flat = (np.cumsum(size) - size)[order], np.concatenate(codes)
        longer = np.searchsorted(-size[order], -np.arange(size.max(initial=0)))  # texts longer than each place
        state = np.repeat(self.roots[:, None], len(texts), axis=1)
        count = np.repeat((size[order] > 0)[None].astype(np.int32), len(self.roots), axis=0)
        for place, k in enumerate(longer.tolist()):
            if k < state.shape[1]:
                state = np.ascontiguousarray(state[:, :k])
            state *= CLASSES
            state += flat[start[:k] + place]
            state = self.table[state]
            ended = state >> 31  # -1 where a piece ended
            count[:, :k] -= ended
            state ^= ended
        out = np.empty_like(count)
        out[:, order] = count
        return out

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; a tie goes to the language that sorts first."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        pieces = self.pieces(texts)
        letters = np.array([any(map(str.isalpha, text)) for text in texts], bool)  # a mark alone is no letter
        cost = pieces * self.bits[:, None]
        best = cost.argmin(axis=0)
        first = np.maximum(cost.min(axis=0), 1e-9)
        second = np.maximum(np.partition(cost, 1, axis=0)[1] if len(cost) > 1 else np.full(len(texts), np.inf), first)
        score = np.where(letters, 1 / (1 + first / second), 0.0)
        return [self.languages[i] if known else UNDETERMINED for i, known in zip(best, letters)], score


def learn_languages(documents: DataFrame, texts: int = 60, characters: int = 30_000) -> CrossParser:
    """Learn from a bounded sample of labelled documents (``doc_id``, ``text``, ``lang``).

    For each language, ``texts`` documents are drawn by a hash of their ids,
    those of usual length first so that the sample has many of them, and
    joined up to ``characters``.  Rows without language or text are left out.
    """
    usable = documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (F.length("text") > 0))
    drawn = Window.partitionBy("lang").orderBy("unusual", F.xxhash64("doc_id"), "doc_id")
    sized = usable.select("lang", "doc_id", (~F.length("text").between(100, 1500)).alias("unusual"))
    ids = sized.withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= texts)
    place = {(row.lang, row.doc_id): row.place for row in ids.collect()}
    samples: dict[str, list] = {}
    for row in usable.where(F.col("doc_id").isin([doc for _, doc in place])).select(
        "lang", "doc_id", F.substring("text", 1, characters).alias("text")
    ).collect():
        if (row.lang, row.doc_id) in place:
            samples.setdefault(row.lang, []).append((place[row.lang, row.doc_id], row.text))
    return CrossParser.learn({lang: " ".join(t for _, t in sorted(found))[:characters] for lang, found in samples.items()})


def detect_language(text: Column, parser: CrossParser) -> Column:
    """Struct of ``lang`` and ``score`` for whole texts; ``und`` and 0 without any letter."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lang, score = [], []
            for group in groups_of(batch, 30_000_000):
                found, certainty = parser.predict(group)
                lang += found
                score += certainty.tolist()
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return detect(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of ``folder``, learned from three quarters of those labelled.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (one half
    where two languages tie, 1 where no other comes near).
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    parser = learn_languages(documents.where(~held_out("doc_id", 4)))
    found = documents.select("doc_id", held_out("doc_id", 4).alias("held_out"), detect_language(F.col("text"), parser).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
