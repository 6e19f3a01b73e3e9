"""Byte-level BPE: texts to token ids by a file of ranks, and ids back to bytes.

New words are encoded together.  An inverted index leads from each rank to
the positions, over all these words, of the token pairs which merge into the
token of that rank.  Ranks are replayed in ascending order; a merge visits
only the positions listed for it and then lists the pairs that its new tokens
form with their neighbours.  Each word so gets exactly the merges that
encoding it alone would apply.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.llm.ragged import PieceTable, gather, groups_of, list_array, sums

#: Splits a text into the words which are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Characters of texts that a worker encodes together.
GROUP = 1_000_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), by rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[rank] for rank in range(len(ranked))]


class MergeReplay:
    """Encodes many words at once by replaying merges in rank order."""

    def __init__(self, tokens: list[bytes]):
        rank_of = {token: rank for rank, token in enumerate(tokens)}
        self.size = len(tokens)
        self.byte_ids = np.array([rank_of[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted(
            (left * self.size + right, rank)
            for token, rank in rank_of.items()
            for cut in range(1, len(token))
            if (left := rank_of.get(token[:cut])) is not None and (right := rank_of.get(token[cut:])) is not None
        )
        self.pairs = np.array([pair for pair, _ in pairs] + [self.size**2], np.int64)
        self.merged = np.array([rank for _, rank in pairs] + [self.size], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into; ``size`` if there is none."""
        pair = left * self.size + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], self.size)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and how many each word has."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        n = len(text)
        token = np.append(self.byte_ids[text], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        ends = np.cumsum(size)
        full = size > 0
        after[ends[full] - 1] = n  # n stands for no neighbour
        before[(ends - size)[full]] = n

        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def enter(positions: np.ndarray) -> None:
            """List pairs, given by the positions of their left tokens, under their ranks."""
            rank = self._rank(token[positions], token[after[positions]])
            positions, rank = positions[rank < self.size], rank[rank < self.size]
            if not len(rank):
                return
            order = np.argsort(rank, kind="stable")
            positions, rank = positions[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(rank)]
            for r, i, j in zip(rank[bounds[:-1]].tolist(), bounds, bounds[1:]):
                if r not in index:
                    index[r] = []
                    heapq.heappush(waiting, r)
                index[r].append(positions[i:j])

        enter(np.flatnonzero(after[:n] < n))
        while waiting:
            rank = heapq.heappop(waiting)
            left = np.sort(np.concatenate(index.pop(rank)))
            left = left[np.append(True, left[1:] != left[:-1])]
            left = left[(token[left] >= 0) & (after[left] < n)]
            left = left[self._rank(token[left], token[after[left]]) == rank]
            if not len(left):
                continue
            overlap = np.append(False, after[left[:-1]] == left[1:])
            if overlap.any():  # of a run such as "aaaa", every other pair merges
                at = np.arange(len(left))
                left = left[(at - np.maximum.accumulate(np.where(overlap, 0, at))) % 2 == 0]
            right = after[left]
            token[left], token[right] = rank, -1
            after[left] = after[right]
            before[after[left]] = left
            previous = before[left]
            enter(np.concatenate([previous[previous < n], left[after[left] < n]]))

        kept = token[:n] >= 0
        return token[:n][kept].astype(np.int32), sums(kept, size)


@functools.cache
def _encoder(ranks: str) -> PieceTable:
    """A worker's encoder of whole texts; its words are cut from pieces between spaces."""
    replay = MergeReplay(read_ranks(ranks))
    words_of = regex.compile(SPLIT_PATTERN).findall
    return PieceTable(
        words=lambda piece: words_of(piece[0] if isinstance(piece, tuple) else " " + piece),
        encode=lambda words: replay.encode([word.encode() for word in words]),
        split=re.compile(r" (?=\S)").split,  # a space before something else always begins a word
    )


@functools.cache
def _token_bytes(ranks: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = read_ranks(ranks)
    length = np.array([len(t) for t in tokens], np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(length) - length, length


def encode_text(text: Column, ranks: str) -> Column:
    """Token ids (array<int>) of whole texts under the rank file ``ranks``.

    No special tokens are recognised or added.  A null or empty text has no
    ids.  Only this column passes through Python; rows keep all others.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks)
        for batch in batches:
            parts = [list_array(*encoder.encode_texts(group)) for group in groups_of(batch, GROUP)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def decode_ids(ids: Column, ranks: str) -> Column:
    """The bytes that token ids stand for; null or no ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        flat, start, length = _token_bytes(ranks)
        for batch in batches:
            counts = np.asarray(pc.fill_null(pc.list_value_length(batch), 0), np.int64)
            tokens = np.asarray(batch.flatten(), np.int64)
            ends = np.concatenate([[0], np.cumsum(sums(length[tokens], counts))])
            data = gather(flat, start, length, tokens)
            yield pa.BinaryArray.from_buffers(
                pa.binary(), len(batch), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)]
            )

    return decode(ids)


def _texts(flat: bytes, counts: np.ndarray) -> Iterator[bytes]:
    """Consecutive parts of ``flat``, so many bytes each."""
    ends = np.cumsum(counts).tolist()
    return (flat[start:end] for start, end in zip([0, *ends], ends))


def token_digests(documents: DataFrame, ranks: str) -> DataFrame:
    """Encode and decode each document; return its token count and digests of ids and bytes.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256`` (of the decoded bytes), one row for each
    row of ``documents``, repeated ones too.  A worker encodes, decodes and
    digests a few texts at a time, so ids of many texts are never held.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, (flat, start, length) = _encoder(ranks), _token_bytes(ranks)
        decimal = [f"{i}," for i in range(len(length))]
        for batch in batches:
            rows = []
            for group in groups_of(batch, GROUP):
                ids, counts = encoder.encode_texts(group)
                decoded = _texts(gather(flat, start, length, ids).tobytes(), sums(length[ids], counts))
                words, ends = list(map(decimal.__getitem__, ids.tolist())), np.cumsum(counts).tolist()
                for first, end, text in zip([0, *ends], ends, decoded):
                    own = "".join(words[first:end])[:-1].encode()
                    rows.append((end - first, sha256(own).hexdigest(), sha256(text).hexdigest()))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))], ["n_tokens", "ids_sha256", "decoded_sha256"]
            )

    return documents.select("doc_id", digest("text").alias("digest")).select("doc_id", "digest.*")


def document_token_digests(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of every document in ``folder``."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
