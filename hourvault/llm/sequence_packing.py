"""Documents packed into few token sequences of fixed length by best-two-fit.

A sequence is filled greedily with the longest pieces that still fit. Then its shortest piece
gives way to two unpacked ones if these fit the widened gap more tightly.

Which pieces share a sequence depends on their lengths alone. So the packing is planned on the
number of pieces of each length, one count for every length up to the sequence's, and the plan says
how often each combination of lengths occurs. Every piece then finds its place from its length and
its number among all pieces of that length. No text, id list or document passes through the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourvault.llm.token_files import word_encoder
from hourvault.session import stored

# Token ids handed back to Spark at a time, in bytes.
BATCH_BYTES = 1 << 20
PIECES = "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long, task int, nth long"
ARROW_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("ids_crc32", pa.int64()),
        ("task", pa.int32()),
        ("nth", pa.int64()),
    ]
)


class Plan(NamedTuple):
    """Runs of equally long pieces, sorted by ``key``: the length, then the first piece's number.

    From a run, every sequence from ``sequence`` on takes ``share`` pieces, placed at ``offset``.
    """

    key: np.ndarray
    share: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


# Pieces of one length are numbered below this.
NUMBERS = 1 << 48


def _longest_upto(left: np.ndarray) -> np.ndarray:
    """For every length, the greatest one up to it of which pieces are left; 0 if there is none."""
    return np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))


def _fill(left: np.ndarray, size: int) -> tuple[dict[int, int], int]:
    """Number of pieces of each length in a greedily filled sequence, and the gap that remains."""
    longest, taken, gap = _longest_upto(left), {}, size
    piece = int(longest[gap])
    while piece:
        taken[piece] = min(int(left[piece]), gap // piece)
        gap -= taken[piece] * piece
        piece = int(longest[min(gap, piece - 1)])
    return taken, gap


def _two_for(gap: int, left: np.ndarray) -> tuple[int, int]:
    """The two pieces left that fill ``gap`` best, the longer first; zeros if no two fit."""
    first = np.flatnonzero(left[:gap])
    if not len(first):
        return 0, 0
    # The second is no longer than the first, and shorter where only one piece has that length.
    second = _longest_upto(left)[np.minimum(gap - first, first - (left[first] < 2))]
    best = int(np.argmax(np.where(second > 0, first + second, 0)))
    return (int(first[best]), int(second[best])) if second[best] else (0, 0)


def plan_sequences(counts: np.ndarray) -> Plan:
    """Pack ``counts[n]`` pieces of ``n`` tokens into sequences of ``len(counts) - 1`` tokens."""
    left, size = counts.astype(np.int64), len(counts) - 1
    left[0] = 0
    used, runs, sequence = np.zeros_like(left), [], 0
    while left.any():
        taken, gap = _fill(left, size)
        needed = dict(taken)
        shortest = min(taken)
        if gap:
            rest = left.copy()
            rest[list(taken)] -= list(taken.values())
            two = _two_for(gap + shortest, rest)
            if sum(two) > shortest:
                taken[shortest] -= 1
                for piece in two:
                    taken[piece] = taken.get(piece, 0) + 1
                    needed[piece] = needed.get(piece, 0) + 1
        taken = {piece: share for piece, share in taken.items() if share}
        # The same choices are made again for as long as the pieces they need are left.
        times = min((int(left[piece]) - needed[piece]) // share + 1 for piece, share in taken.items())
        offset = 0
        for piece, share in taken.items():
            runs.append((piece * NUMBERS + int(used[piece]), share, sequence, offset))
            used[piece] += share * times
            left[piece] -= share * times
            offset += share * piece
        sequence += times
    return Plan(*np.array(sorted(runs), np.int64).reshape(-1, 4).T.copy())


def place(length: Column | str, number: Column | str, plan: Plan) -> Column:
    """Struct of ``sequence_id`` and ``offset`` of a piece, by its length and its number from 0."""

    @F.arrow_udf("sequence_id long, offset long")
    def find_places(length: pa.Array, number: pa.Array) -> pa.Array:
        length, key = np.asarray(length), np.asarray(length) * NUMBERS + np.asarray(number)
        run = np.searchsorted(plan.key, key, "right") - 1
        sequence, among = np.divmod(key - plan.key[run], plan.share[run])
        places = [pa.array(plan.sequence[run] + sequence), pa.array(plan.offset[run] + among * length)]
        return pa.StructArray.from_arrays(places, ["sequence_id", "offset"])

    return find_places(length, number)


def cut_pieces(docs: DataFrame, tokenizer_json: bytes, end_id: int, size: int, id_col: str, text_col: str) -> DataFrame:
    """Every text's ids and ``end_id``, cut where they exceed ``size`` tokens.

    ``task`` and ``nth`` number the pieces of a length: the task that cut a piece, and how many of
    that length the task had cut before.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, numbers = word_encoder(tokenizer_json), [0] * (size + 1)
        for batch in batches:
            rows, waiting = [], 0
            for doc_id, text, task in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.append(encoder.encode(text or ""), np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), size)):
                    data = ids[start : start + size].tobytes()
                    length = len(data) // 4
                    rows.append((doc_id, piece, start, length, data, zlib.crc32(data), task, numbers[length]))
                    numbers[length] += 1
                    waiting += len(data)
                if waiting > BATCH_BYTES:
                    yield _batch(rows)
                    rows, waiting = [], 0
            if rows:
                yield _batch(rows)

    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col), F.spark_partition_id())
    return texts.mapInArrow(cut, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), ARROW_PIECES)], schema=ARROW_PIECES)


def pack_documents(
    docs: DataFrame, tokenizer_json: bytes, end_id: int, size: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset) for every piece of ``docs``.

    A document is its text's token ids and ``end_id``; null and empty texts have only that. Only
    documents of more than ``size`` tokens are cut: ``piece`` counts their parts from 0, ``start``
    the document's ids before it. ``ids`` holds little-endian unsigned 32-bit integers. A piece
    lies at ``offset`` in its sequence, without gaps. Repeated rows and null ids are packed like
    any others; an empty table gives no rows.
    """
    pieces = stored(cut_pieces(docs, tokenizer_json, end_id, size, id_col, text_col), "pieces")
    tasks = stored(pieces.groupBy("task", "length").agg(F.count("nth").alias("n")), "piece-counts")
    counts = np.zeros(size + 1, np.int64)
    for length, n in tasks.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    plan = plan_sequences(counts)
    # One row for each task that cut pieces of a length, whatever the number of those pieces.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = tasks.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # These rows grow with the corpus, so they are never broadcast.
    numbered = pieces.join(before.hint("merge"), ["task", "length"])
    placed = numbered.withColumn("placed", place("length", F.col("before") + F.col("nth"), plan))
    return placed.select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "placed.sequence_id", "placed.offset")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids, pieces): the whole sequences of :func:`pack_documents`, ready to train on.

    ``pieces`` lists (offset, doc_id, piece, length) in order, for masks that keep documents apart.
    """
    member = F.struct("offset", "doc_id", "piece", "length", "ids")
    sequences = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(member)).alias("members"))
    ids = F.aggregate("members.ids", F.lit(b""), lambda joined, part: F.concat(joined, part))
    listed = F.transform("members", lambda m: m.dropFields("ids"))
    return sequences.select("sequence_id", ids.alias("ids"), listed.alias("pieces"))
