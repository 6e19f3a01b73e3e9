"""Arrays of variable-length items, and token ids remembered per piece of text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

#: A space with white space or the end behind it.
SPACES = re.compile(r" (?:\s|\Z)").search


def gather(flat: np.ndarray, start: np.ndarray, length: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The values of ``items``, one after another; item i is ``flat[start[i]:start[i] + length[i]]``."""
    n = length[items].astype(np.int64)
    ends = np.cumsum(n)
    at = np.repeat(start[items] - (ends - n), n)
    at += np.arange(len(at))
    return flat[at]


def groups_of(column: pa.Array, characters: int = 4_000_000) -> Iterator[list[str]]:
    """The texts of an Arrow column (null as empty) in groups of about so many characters."""
    group, size = [], 0
    for text in column:
        text = text.as_py() or ""
        group.append(text)
        size += len(text)
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group


class _Numbers(dict):
    """Numbers keys in the order in which they first appear, lists the new ones and adds up their bytes, roughly."""

    def __init__(self):
        self.fresh: list = []
        self.size = 0

    def __missing__(self, key):
        self.size += 200 + 5 * len(key if isinstance(key, str) else key[0])
        number = self[key] = len(self)
        self.fresh.append(key)
        return number

    def take_fresh(self) -> list:
        fresh, self.fresh = self.fresh, []
        return fresh


class Ids:
    """Token ids of numbered items."""

    def __init__(self):
        self.flat, self.start, self.length = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def append(self, ids: np.ndarray, length: np.ndarray) -> None:
        self.start = np.concatenate([self.start, len(self.flat) + np.cumsum(length) - length])
        self.flat, self.length = np.concatenate([self.flat, ids]), np.concatenate([self.length, length])

    def of(self, items: np.ndarray) -> np.ndarray:
        return gather(self.flat, self.start, self.length, items)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of ``values``, ``counts`` to each; an empty group has 0."""
    ends = np.cumsum(counts)
    total = np.concatenate([[0], np.cumsum(values)])
    return total[ends] - total[ends - counts]


class PieceTable:
    """Token ids of texts, put together from those of the pieces between spaces.

    Pieces of a corpus repeat, and so do the words in them: each is looked at
    when first met and remembered.  ``words`` cuts a piece into the words
    that a tokenizer encodes separately; a text's first piece comes as a
    one-element tuple, since it has no space before it.  ``encode`` turns a
    list of new words into one flat array of ids and the number of ids of
    each.  Where two spaces meet or other white space follows one, ``split``
    cuts the text instead.  The tables of pieces and of words start afresh
    beyond ``limit`` bytes each, which bounds a worker's memory.
    """

    #: The numbers of the pieces of each text that was encoded last.
    latest: list[np.ndarray] = []

    def __init__(self, words, encode, split, limit: int = 60_000_000):
        self.words, self.encode, self.split, self.limit = words, encode, split, limit
        self.pieces, self.piece_ids = _Numbers(), Ids()
        self.known, self.word_ids = _Numbers(), Ids()

    def _cut(self, text: str) -> np.ndarray:
        pieces = text.split(" ") if not SPACES(text) else self.split(text)
        number = self.pieces.__getitem__
        out = np.fromiter(map(number, pieces), np.int64, len(pieces))
        out[0] = number((pieces[0],))
        return out

    def _learn(self, pieces: list) -> None:
        words = [self.words(piece) for piece in pieces]
        number = self.known.__getitem__
        numbers = np.fromiter(map(number, chain.from_iterable(words)), np.int64)
        if fresh := self.known.take_fresh():
            self.word_ids.append(*self.encode(fresh))
        per_piece = np.fromiter(map(len, words), np.int64, len(words))
        self.piece_ids.append(self.word_ids.of(numbers), sums(self.word_ids.length[numbers], per_piece))

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has."""
        if self.pieces.size > self.limit:
            self.pieces, self.piece_ids = _Numbers(), Ids()
        if self.known.size > self.limit:
            self.known, self.word_ids = _Numbers(), Ids()
        pieces = [self._cut(text) for text in texts]
        if fresh := self.pieces.take_fresh():
            self._learn(fresh)
        self.latest = pieces
        counts = np.array([self.piece_ids.length[p].sum() for p in pieces], np.int64)
        return self.piece_ids.of(np.concatenate(pieces)), counts


def list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """An Arrow list column of consecutive ``values``, ``counts`` to each row."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
