"""Byte-level BPE encoding and decoding of text columns.

Pieces come from :mod:`hourvault.llm.pretokens`; each distinct piece is merged once per worker
and then looked up. The offsets of the tokens in the UTF-8 text are kept with the ids, so that
any range of tokens can be decoded by itself.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hourvault.llm.pretokens import split_pieces
from hourvault.llm.texts import in_chunks

# Memory for known pieces and their ids, in each worker. Longer pieces rarely return.
REMEMBERED_BYTES = 40_000_000
LONGEST_REMEMBERED = 100
# What an entry takes in a dictionary besides its key and value.
ENTRY_BYTES = 100
# Longer pieces are merged with a heap, whose cost grows almost in proportion to the length.
LONG_PIECE = 100
CHUNK_CHARS = 1 << 20
# Tokens decoded at a time, so that a very long text needs little memory besides itself.
DECODED_TOKENS = 1 << 16

NO_RANK = 1 << 62


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge neighbouring parts of ``piece``, the lowest rank first, the leftmost on ties."""
    if len(piece) > LONG_PIECE:
        return _merge_long(piece, ranks)
    rank = ranks.get
    parts = [piece[i : i + 1] for i in range(len(piece))]
    costs = [rank(piece[i : i + 2], NO_RANK) for i in range(len(piece) - 1)]
    while costs and (low := min(costs)) != NO_RANK:
        at = costs.index(low)
        parts[at] += parts.pop(at + 1)
        del costs[at]
        if at:
            costs[at - 1] = rank(parts[at - 1] + parts[at], NO_RANK)
        if at < len(costs):
            costs[at] = rank(parts[at] + parts[at + 1], NO_RANK)
    return parts


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The same merges with a heap of (rank, start, end) over a list of part ends."""
    n = len(piece)
    ends, starts = list(range(1, n + 1)), list(range(n))  # end by start, start by last byte
    heap = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if middle in (0, end) or middle >= n or ends[middle] != end:
            continue  # one of the two parts has been merged since
        ends[start], ends[middle], starts[end - 1] = end, 0, start
        if start and (pair := piece[(before := starts[start - 1]) : end]) in ranks:
            heapq.heappush(heap, (ranks[pair], before, end))
        if end < n and (pair := piece[start : ends[end]]) in ranks:
            heapq.heappush(heap, (ranks[pair], start, ends[end]))
    parts, start = [], 0
    while start < n:
        parts.append(piece[start : ends[start]])
        start = ends[start]
    return parts


class Remembered(dict):
    """Results by piece, computed when first asked for.

    Holds up to ``limit`` bytes of pieces and results, and as many that were asked for before
    those, so that common pieces stay known and memory is bounded.
    """

    def __init__(self, compute: Callable, limit: int = REMEMBERED_BYTES) -> None:
        super().__init__()
        self.compute, self.limit, self.size, self.earlier = compute, limit, 0, {}

    def __missing__(self, piece):
        if len(piece) > LONGEST_REMEMBERED:
            return self.compute(piece)
        value = self.earlier.get(piece)
        if value is None:
            value = self.compute(piece)
        if self.size >= self.limit:
            self.earlier, self.size = dict(self), 0
            self.clear()
        self[piece] = value
        self.size += getsizeof(piece) + getsizeof(value) + ENTRY_BYTES
        return value


class BytePairCodec:
    """Encodes and decodes texts by a rank file: base64 token and rank on each line."""

    def __init__(self, rank_file: bytes) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(token) for token in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.pieces = Remembered(self._encode_piece)

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        ranks = self.ranks
        if data in ranks:
            ids = [ranks[data]]
        else:
            ids = [ranks[part] for part in merge_pairs(data, ranks)]
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        for pieces in split_pieces(texts):
            yield np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), "<u4")

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends in the UTF-8 text."""
        return np.cumsum(self.sizes[ids]).astype("<u4")

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of consecutive tokens; ``offsets`` may count from an earlier token."""
        blocks = range(0, len(ids), DECODED_TOKENS)
        return b"".join(self._decode_block(ids[n : n + DECODED_TOKENS], offsets[n : n + DECODED_TOKENS]) for n in blocks)

    def _decode_block(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = offsets.astype(np.int64) - (int(offsets[0]) - int(sizes[0]))
        return self.letters[np.repeat(self.starts[ids] - (ends - sizes), sizes) + np.arange(ends[-1])].tobytes()


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> BytePairCodec:
    return BytePairCodec(rank_file)


def encode(text: Column | str, rank_file: bytes) -> Column:
    """Struct of ``ids`` and ``offsets``, both binary little-endian unsigned 32-bit integers.

    ``offsets`` holds where each token ends in the UTF-8 text. Null and empty texts have no
    tokens. Special tokens are not recognised; their strings are ordinary text.
    """

    @F.arrow_udf("ids binary, offsets binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        codec = _codec(rank_file)
        ids, offsets = [], []
        for chunk in in_chunks([t or "" for t in texts.to_pylist()], CHUNK_CHARS):
            for tokens in codec.encode(chunk):
                ids.append(tokens.tobytes())
                offsets.append(codec.offsets(tokens).tobytes())
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(offsets, pa.binary())], ["ids", "offsets"])

    return encode_texts(text)


def decode(ids: Column | str, offsets: Column | str, rank_file: bytes) -> Column:
    """The UTF-8 bytes that ``encode`` was given; null ids give null."""

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array, offsets: pa.Array) -> pa.Array:
        codec = _codec(rank_file)
        return pa.array(
            [
                None if i is None else codec.decode(np.frombuffer(i, "<u4"), np.frombuffer(o, "<u4"))
                for i, o in zip(ids.to_pylist(), offsets.to_pylist())
            ],
            pa.binary(),
        )

    return decode_ids(ids, offsets)
