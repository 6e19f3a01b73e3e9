"""How the tokens of two tokenizers overlap in the same texts.

Both tokenizers' tokens stand for the bytes of a text.  An incidence matrix
has a row for each token and a column for each byte; it is held in compressed
rows.  With A and B as the two matrices, the row product A·Bᵀ names for each
token of the first the tokens of the second that it shares bytes with: the
links.  Where tokens of both end at the same byte, the text falls into groups;
the product of the two token-by-group matrices links all tokens of a group.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from campuslake.llm.ragged import SPACES, Ids, PieceTable, gather, groups_of, sums
from campuslake.llm.stores import new_folder, read_array, write_file
from campuslake.llm.token_counts import word_splitter
from campuslake.sources.sinks import stored

BYTE_LEVEL_FILE, PIECES_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Tokens of texts that are aligned together, unless one text has more.
TOKENS = 250_000
#: Bytes of pieces, and of words, that a worker remembers.
REMEMBERED = 25_000_000
#: Pairs that a product makes, or a task counts, at a time; a single row of a product may have more.
PAIRS = 1_000_000


class Rows(NamedTuple):
    """A sparse matrix of ones in compressed rows: row i has the columns ``columns[start[i]:start[i] + length[i]]``."""

    columns: np.ndarray
    start: np.ndarray
    length: np.ndarray
    width: int

    @classmethod
    def of(cls, columns: np.ndarray, length: np.ndarray, width: int) -> Rows:
        return cls(columns, np.cumsum(length) - length, length, width)

    def transposed(self) -> Rows:
        rows = np.repeat(np.arange(len(self.length)), self.length)
        order = np.argsort(self.columns, kind="stable")
        return Rows.of(rows[order], np.bincount(self.columns, minlength=self.width), len(self.length))


def product(left: Rows, right: Rows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where the product of two matrices is not zero, as rows and columns in order, by blocks of rows.

    Each row of the result gathers those rows of ``right`` that the row of
    ``left`` names; columns named more than once are merged.
    """
    made = np.cumsum(sums(right.length[left.columns], left.length))
    first = 0
    while first < len(left.length):
        done = made[first - 1] if first else 0
        last = max(int(np.searchsorted(made, done + PAIRS, "right")), first + 1)
        named = gather(left.columns, left.start, left.length, np.arange(first, last))
        rows = np.repeat(np.repeat(np.arange(first, last), left.length[first:last]), right.length[named])
        cells = rows * right.width + gather(right.columns, right.start, right.length, named)
        if (cells[1:] < cells[:-1]).any():
            cells.sort()
        cells = cells[np.append(True, cells[1:] != cells[:-1])] if len(cells) else cells
        yield cells // right.width, cells % right.width
        first = last


def byte_level_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary, by id.

    Such vocabularies write a byte as the character of the same number if that
    can be seen, and the others, in order, as the characters from 256 on.
    """
    seen = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in seen]
    byte_of = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(map(byte_of.__getitem__, t)) if all(c in byte_of for c in t) else t.encode() for t in tokens]


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece, by id; U+2581 stands for a space and <0xHH> for a byte."""
    return [
        bytes([int(piece[3:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
    ]


class Vocabulary(NamedTuple):
    """The bytes of all tokens, one after another."""

    flat: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        length = np.fromiter(map(len, tokens), np.int64, len(tokens))
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(length) - length, length)

    @property
    def number(self) -> np.dtype:
        """How ids are stored: in two bytes if they fit, since Spark hands many texts at a time to a worker."""
        return np.dtype("<u2" if len(self.length) <= 1 << 16 else "<i4")

    def texts(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes that the tokens of each text stand for, ``counts`` tokens to each."""
        data = gather(self.flat, self.start, self.length, ids).tobytes()
        ends = np.cumsum(sums(self.length[ids], counts)).tolist()
        return [data[start:end] for start, end in zip([0, *ends], ends)]


class BothTables(PieceTable):
    """Encodes texts under two tokenizers, and remembers what either makes of a piece between spaces.

    No token of the second one has a space behind another character, so it
    encodes what stands between single spaces separately.
    """

    def __init__(self, words, encode, split, pieces: sentencepiece.SentencePieceProcessor):
        super().__init__(words, encode, split, REMEMBERED)
        self.model, self.second_ids = pieces, Ids()
        if any("▁" in piece.lstrip("▁") for piece in map(pieces.id_to_piece, range(pieces.get_piece_size()))):
            raise ValueError("the second tokenizer has tokens that go on behind a space")

    def _learn(self, pieces: list) -> None:
        if len(self.pieces) == len(pieces):  # the tables start afresh
            self.second_ids = Ids()
        super()._learn(pieces)
        self.second_ids.append(*_flat(self.model.encode([p if isinstance(p, str) else p[0] for p in pieces], num_threads=1)))

    def encode_both(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, each with a space before it, and how many each has, under the first and the second tokenizer."""
        a, n_a = self.encode_texts(texts)
        whole = iter(self.model.encode([text[1:] for text in texts if SPACES(text)], num_threads=1))
        b = [np.array(next(whole), np.int32) if SPACES(text) else self.second_ids.of(p) for text, p in zip(texts, self.latest)]
        return a, n_a, np.concatenate(b), np.fromiter(map(len, b), np.int64, len(b))


def _tables(tokenizer: Tokenizer, pieces: sentencepiece.SentencePieceProcessor) -> BothTables:
    words_of = word_splitter(tokenizer)

    def words(piece) -> list[str]:
        return words_of(piece[0] if isinstance(piece, tuple) else " " + piece)

    def encode(fresh: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = tokenizer.encode(fresh, is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, np.int32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(fresh))

    return BothTables(words, encode, re.compile(r" (?=\S)").split, pieces)  # a space before something else begins a word


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int32, int(counts.sum())), counts


class Pair(NamedTuple):
    """Two tokenizers, loaded once by each worker."""

    tables: BothTables
    a: Vocabulary
    b: Vocabulary
    #: All ids as text with what may follow them in a list of groups, those of the second tokenizer last.
    names: list[str]


@functools.cache
def _load(byte_level: str, pieces: str) -> Pair:
    tokenizer = Tokenizer.from_file(byte_level)
    tokenizer.encode_special_tokens = True  # their strings are ordinary text
    model = sentencepiece.SentencePieceProcessor(model_file=pieces)
    a, b = byte_level_bytes(tokenizer), piece_bytes(model)
    names = [f"{i}{end}" for n in (len(a), len(b)) for i in range(n) for end in (",", "|", ";")]
    return Pair(_tables(tokenizer, model), Vocabulary.of(a), Vocabulary.of(b), names)


def _pack(ids: np.ndarray, counts: np.ndarray, number: np.dtype) -> pa.BinaryArray:
    """One binary value for each text's ids, ``counts`` to each."""
    ends = np.concatenate([[0], np.cumsum(number.itemsize * counts)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype(number))])


def _counts(packed: pa.BinaryArray, number: np.dtype) -> np.ndarray:
    return np.asarray(pc.binary_length(packed), np.int64) // number.itemsize


def _unpack(packed: pa.BinaryArray, number: np.dtype) -> np.ndarray:
    """The ids of all texts, one after another."""
    return np.frombuffer(b"".join(packed.to_pylist()), number).astype(np.int64)


def encode_both(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``doc_id`` and the ids ``a`` and ``b`` (see ``Vocabulary.number``) of each text, with a space before it, under both tokenizers.

    Both are empty for a null or empty text, and where either tokenizer's
    tokens don't stand for exactly the text's bytes.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _load(byte_level, pieces)
        for batch in batches:
            done = 0
            for texts in groups_of(batch.column("text"), TOKENS * 4):
                spaced = [" " + text if text else "" for text in texts]
                a, n_a, b, n_b = pair.tables.encode_both(spaced)
                exact = np.array([
                    left == right == text.encode() for left, right, text in zip(pair.a.texts(a, n_a), pair.b.texts(b, n_b), spaced)
                ])
                a, b = a[np.repeat(exact, n_a)], b[np.repeat(exact, n_b)]
                ids = batch.column("doc_id").slice(done, len(texts))
                packed = _pack(a, n_a * exact, pair.a.number), _pack(b, n_b * exact, pair.b.number)
                yield pa.RecordBatch.from_arrays([ids, *packed], ["doc_id", "a", "b"])
                done += len(texts)

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, a binary, b binary")


class Aligned:
    """Some texts' tokens under both tokenizers, one text after another."""

    def __init__(self, pair: Pair, a: pa.BinaryArray, b: pa.BinaryArray):
        self.n_a, self.a = _counts(a, pair.a.number), _unpack(a, pair.a.number)
        self.n_b, self.b = _counts(b, pair.b.number), _unpack(b, pair.b.number)
        self.size_a, self.size_b = pair.a.length[self.a], pair.b.length[self.b]
        self.pairs_per_b = len(pair.a.length)

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of tokens, by their places, that share a byte."""
        width = int(self.size_a.sum())
        a, b = (Rows.of(np.arange(width), size, width) for size in (self.size_a, self.size_b))
        return product(a, b.transposed())

    def id_pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One number for the ids of each linked pair."""
        return self.b[b] * self.pairs_per_b + self.a[a]

    def groups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The group of each token of either tokenizer, and the number of groups of each text."""
        end_a, end_b = np.cumsum(self.size_a), np.cumsum(self.size_b)
        ends = np.intersect1d(end_a, end_b, assume_unique=True)
        of_text = np.searchsorted(ends, np.cumsum(sums(self.size_a, self.n_a)), "right")
        return np.searchsorted(ends, end_a), np.searchsorted(ends, end_b), np.diff(of_text, prepend=0)


def _blocks(batches: Iterator[pa.RecordBatch], pair: Pair) -> Iterator[tuple[pa.Array, Aligned]]:
    """The encoded texts in blocks of bounded size."""
    for batch in batches:
        tokens = np.cumsum(_counts(batch.column("a"), pair.a.number))
        first = 0
        while first < len(batch):
            done = tokens[first - 1] if first else 0
            last = max(int(np.searchsorted(tokens, done + TOKENS, "right")), first + 1)
            rows = batch.slice(first, last - first)
            yield rows.column("doc_id"), Aligned(pair, rows.column("a"), rows.column("b"))
            first = last


def _merged(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate(pairs), return_inverse=True)
    return keys, np.bincount(place, np.concatenate(counts), len(keys)).astype(np.int64)


def count_pairs(encoded: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How many links hold each pair of ids (``a`` and ``b`` in ``pair``), and whether no other links ``b`` more often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _load(byte_level, pieces)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for _, texts in _blocks(batches, pair):
            for a, b in texts.links():
                waiting.append(np.unique(texts.id_pairs(a, b), return_counts=True))
            if sum(len(keys) for keys, _ in waiting) > PAIRS:
                waiting = [_merged(*zip(*waiting))]
                if len(waiting[0][0]) > PAIRS // 2:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, waiting.pop())], ["pair", "links"])
        if waiting:
            yield pa.RecordBatch.from_arrays([*map(pa.array, _merged(*zip(*waiting)))], ["pair", "links"])

    counts = encoded.mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    size = len(_load(byte_level, pieces).a.length)
    most = F.max("links").over(Window.partitionBy(F.expr(f"pair div {size}")))
    return counts.withColumn("best", F.col("links") == most)


class PairCounts:
    """The counted pairs as sorted files, which workers map into memory."""

    def __init__(self, counts: DataFrame):
        folder = new_folder(counts.sparkSession, "pair-counts")

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [(np.asarray(b.column("pair")), np.asarray(b.column("links")) * 2 + np.asarray(b.column("best").cast("int8"))) for b in batches]
            if parts:
                name = f"{folder}/{uuid4().hex}"
                pairs, values = map(np.concatenate, zip(*parts))
                write_file(f"{name}.pairs", [pairs.tobytes()])
                write_file(f"{name}.values", [values.tobytes()])
                yield pa.RecordBatch.from_pydict({"last": pairs[-1:], "name": [name]})

        ordered = counts.repartitionByRange("pair").sortWithinPartitions("pair")
        self.shards = sorted(map(tuple, ordered.mapInArrow(write, "last long, name string").collect()))  # one row for each task

    def of(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links that hold each of ``pairs``, all of which were counted, and whether they are the best for their second id."""
        keys, place = np.unique(pairs, return_inverse=True)
        values, start = np.empty(len(keys), np.int64), 0
        for last, name in self.shards:
            end = int(np.searchsorted(keys, last, "right"))
            if end > start:
                known, value = _shard(name)
                values[start:end] = value[np.searchsorted(known, keys[start:end])]
            start = end
        return (values >> 1)[place], (values & 1)[place]


@functools.cache
def _shard(name: str) -> tuple[np.ndarray, np.ndarray]:
    return read_array(f"{name}.pairs", "<i8"), read_array(f"{name}.values", "<i8")


def _group_texts(texts: Aligned, group_a: np.ndarray, group_b: np.ndarray, names: list[str]) -> list[str]:
    """The ids of each text in groups: those of the first tokenizer, a bar, those of the second; a semicolon between groups."""
    codes = np.empty(len(group_a) + len(group_b), np.int64)
    last_a, last_b = (np.append(g[1:] != g[:-1], True) if len(g) else np.empty(0, bool) for g in (group_a, group_b))
    codes[np.arange(len(group_a)) + np.searchsorted(group_b, group_a)] = texts.a * 3 + last_a
    codes[np.arange(len(group_b)) + np.searchsorted(group_a, group_b, "right")] = (texts.b + texts.pairs_per_b) * 3 + 2 * last_b
    words = list(map(names.__getitem__, codes.tolist()))
    ends = np.cumsum(texts.n_a + texts.n_b).tolist()
    return ["".join(words[start:end])[:-1] for start, end in zip([0, *ends], ends)]


MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_group_links", "n_best", "count_sum"]


def align_tokenizers(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of both tokenizers lie in each text of ``documents``.

    ``byte_level`` is a byte-level BPE file, ``pieces`` a sentencepiece model
    that puts a space before a text, as is done here for the other.  Returns
    ``doc_id`` and, for each row, repeated ones too: tokens ``n_a`` and
    ``n_b``; ``n_groups``; ``n_links``, pairs of tokens that share a byte;
    ``n_group_links``, pairs in one group; ``n_best``, links whose pair of ids
    is linked most often in all documents of all pairs with its second id;
    ``count_sum``, how often the pair of each link is linked, summed; and
    ``groups`` as text, such as ``5,9|7;3|1,2``.  Texts without tokens (see
    ``encode_both``) have zeros and an empty text.

    The pairs of ids are few, as only tokens with bytes in common meet; all
    counts lie in files in the shared checkpoint folder.
    """
    encoded = stored(encode_both(documents, byte_level, pieces), "token-pairs")
    counts = PairCounts(count_pairs(encoded, byte_level, pieces))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _load(byte_level, pieces)
        for doc_ids, texts in _blocks(batches, pair):
            group_a, group_b, n_groups = texts.groups()
            text_of = np.repeat(np.arange(len(doc_ids)), texts.n_a)
            n_links, n_best, count_sum, n_group_links = np.zeros((4, len(doc_ids)), np.int64)
            for a, b in texts.links():
                links, best = counts.of(texts.id_pairs(a, b))
                np.add.at(n_links, text_of[a], 1)
                np.add.at(n_best, text_of[a], best)
                np.add.at(count_sum, text_of[a], links)
            a, b = (Rows.of(g, np.ones(len(g), np.int64), int(n_groups.sum())) for g in (group_a, group_b))
            for a, _ in product(a, b.transposed()):
                np.add.at(n_group_links, text_of[a], 1)
            found = [texts.n_a, texts.n_b, n_groups, n_links, n_group_links, n_best, count_sum]
            groups = _group_texts(texts, group_a, group_b, pair.names)
            yield pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, found), pa.array(groups, pa.string())], ["doc_id", *MEASURES, "groups"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(measure, f"doc_id {doc_id}, {', '.join(f'{m} long' for m in MEASURES)}, groups string")


def document_alignment(spark: SparkSession, folder: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Compare two tokenizers on the documents in ``folder``; see ``align_tokenizers``.

    ``groups_sha256`` is the digest of ``groups``, empty for texts without tokens.
    """
    files = os.environ.get("TOKENIZER_DIR", "")
    byte_level, pieces = byte_level or os.path.join(files, BYTE_LEVEL_FILE), pieces or os.path.join(files, PIECES_FILE)
    found = align_tokenizers(spark.read.parquet(f"{folder}/documents.parquet"), byte_level, pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", *MEASURES, digest.alias("groups_sha256"))
