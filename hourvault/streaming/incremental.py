"""Incremental load: raw objects streamed into the curated table, each object once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourvault.plans.load import load_new_objects
from hourvault.session import configure
from hourvault.sources import lake as lk
from hourvault.streaming.common import run_available, start_continuous


def load_batch(batch: DataFrame, lake: str) -> None:
    """One micro-batch: load its objects unless they are loaded already, as in a replayed batch."""
    load_new_objects(batch.sparkSession, batch, lake)


def incremental_load(
    spark: SparkSession,
    raw_stream: DataFrame,
    lake: str,
    checkpoint: str,
    every: str | None = None,
):
    """Run the stream of raw objects (object_key, body, archived_at).

    Progress is in ``checkpoint``; a restart resumes from it. By default the stream runs
    until it has caught up and the curated table is returned; with ``every`` (for example
    ``"1 hour"``) it keeps running on that trigger and the running query is returned.
    """
    configure(spark)
    lk.register_curated_table(spark, lake)
    writer = raw_stream.writeStream.foreachBatch(lambda df, batch_id: load_batch(df, lake))
    if every:
        return start_continuous(writer, checkpoint, every)
    run_available(writer, checkpoint)
    return lk.curated_table(spark, lake)
