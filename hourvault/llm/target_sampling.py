"""Documents drawn so that the sample resembles a target corpus (importance resampling).

A text's features are its runs of one to three words, hashed into buckets. What a bucket is worth
follows from how much more often the target has it than the whole corpus; a document weighs as
much as its features together. Adding Gumbel noise and taking the highest scores draws documents
without replacement in proportion to their weights.

Words are cut from UTF-8 bytes: one table lower-cases A-Z and blanks separators, and a run's
checksum continues that of the run it extends, so no run is ever put together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourvault.llm.texts import plain_words, utf8
from hourvault.session import stored

BUCKETS = 10_000
# Scores and gains are whole thousandths.
UNIT = 1000
# Words of a text handled at a time, so that a very long one needs little memory besides itself.
BLOCK_WORDS = 1 << 16


def feature_buckets(text: bytes, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one to three words."""
    words = plain_words(text)
    found = [np.empty(0, np.int64)]
    for start in range(0, len(words), BLOCK_WORDS):
        block = words[start : start + BLOCK_WORDS + 2]
        following = [b" " + word for word in block[1:]]
        single = list(map(crc32, block))
        double = list(map(crc32, following, single))
        triple = list(map(crc32, following[1:], double))
        found += [np.array(runs[:BLOCK_WORDS], np.int64) % buckets for runs in (single, double, triple)]
    return len(words), np.concatenate(found)


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task counts before Spark adds up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in utf8(batch["text"]):
                counts.update(feature_buckets(text, buckets)[1].tolist())
        yield pa.RecordBatch.from_pydict({"bucket": list(counts), "n": list(counts.values())}, schema)

    schema = pa.schema([("bucket", pa.int64()), ("n", pa.int64())])
    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log of how much likelier each bucket is in the target, one feature added to every bucket."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array(
        [
            math.floor(UNIT * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def weigh_texts(text: Column | str, gains: np.ndarray) -> Column:
    """Struct of a text's ``n_words``, ``n_features`` and ``weight``; null counts as empty."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = np.zeros((3, len(texts)), np.int64)
        for n, text in enumerate(utf8(texts)):
            n_words, buckets = feature_buckets(text, len(gains))
            rows[:, n] = n_words, len(buckets), gains[buckets].sum()
        return pa.StructArray.from_arrays([pa.array(row) for row in rows], ["n_words", "n_features", "weight"])

    return weigh(text)


def gumbel_noise(id_col: str, seed: int) -> Column:
    """Gumbel-distributed noise that depends on the seed and the row's id alone; null is an empty id."""
    key = F.concat_ws(":", F.lit(seed), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-UNIT * F.log(-F.log(uniform)))


def in_order(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their place in the whole order, ``place``, from 1.

    Spark sorts them over all tasks. A row's place is its place in its task's part of the order
    after all rows of the parts before.
    """
    # The generated id holds the task in its upper bits and the row's number in the lower 33.
    numbered = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("numbered", F.monotonically_increasing_id()),
        "ordered",
    )
    part, number = F.shiftright("numbered", 33), F.col("numbered").bitwiseAND((1 << 33) - 1)
    before, starts = 0, []
    for task, count in sorted(numbered.groupBy(part).count().collect()):
        starts.append((task, before))
        before += count
    firsts = rows.sparkSession.createDataFrame(starts, "task long, before long")
    placed = numbered.join(F.broadcast(firsts), part == F.col("task"))
    return placed.select(*rows.columns, (F.col("before") + number + 1).alias("place"))


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    min_words: int,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, n_words, n_features, weight, score, rank) for every row of ``docs``.

    Of the rows with at least ``min_words`` words, ``percent`` in a hundred are drawn, rounded
    down; ``rank`` is 1 for the highest score, ties going to the smaller id, and null for rows not
    drawn. ``target`` has its texts in ``text_col`` too. Null and empty texts have no features and
    weigh nothing. Repeated rows are drawn each by itself. An empty table gives no rows; with an
    empty target, rare features weigh more.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    weighed = docs.select(F.col(id_col), weigh_texts(text_col, gains).alias("found")).select(id_col, "found.*")
    # Kept, because sorting over all tasks reads the rows twice.
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(id_col, seed)), "scores")
    candidate = F.col("n_words") >= min_words
    ordered = in_order(scored, candidate.desc(), F.col("score").desc(), F.col(id_col).asc())
    drawn = ordered.where(candidate).count() * percent // 100
    rank = F.when(candidate & (F.col("place") <= drawn), F.col("place"))
    return ordered.select(*scored.columns, rank.alias("rank"))
