"""Streams resume from their checkpoint and give the batch result whatever the batching."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from hourvault.operators import vintages
from hourvault.operators.fetches import digested_attempts
from hourvault.operators.ledger import classify_runs, ledger_after
from hourvault.compare import differences
from hourvault.schemas import CURATED_COLUMNS, CURATED_SCHEMA, FETCH_SCHEMA
from hourvault.sources import tables
from hourvault.streaming import dedup, latest
from hourvault.streaming.common import file_stream


def _land(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in ``order_col`` order, as arrivals would."""
    # A single ordered window is fine for the few rows a test lands.
    ranked = df.withColumn("_bucket", F.ntile(parts).over(Window.orderBy(order_col)))
    for b in range(1, parts + 1):
        ranked.where(F.col("_bucket") == b).drop("_bucket").coalesce(1).write.mode("append").parquet(folder)


def test_stream_dedup_out_of_order_equals_batch(spark, sf001):
    fetches = tables.forecast_fetches(spark, sf001)
    log = tables.ingestion_log(spark, sf001)
    base = tempfile.mkdtemp(prefix="dedup-")
    landing = f"{base}/landing"
    # Later runs arrive first, then the earlier ones, then copies of some rows.
    late = fetches.where(F.col("run_at") >= F.lit("2026-03-02 12:00:00").cast("timestamp"))
    early = fetches.where(F.col("run_at") < F.lit("2026-03-02 12:00:00").cast("timestamp"))
    for part in (late, early, fetches.limit(10)):
        part.coalesce(1).write.mode("append").parquet(landing)
    got = dedup.stream_dedup(spark, file_stream(spark, landing, FETCH_SCHEMA, 1), log, f"{base}/state", f"{base}/ckpt")
    classified = classify_runs(digested_attempts(fetches), log)
    expected = classified.select(*got.columns)
    assert differences(got.toPandas(), expected.toPandas()) == []
    ledger = dedup.RunClassifier(log, f"{base}/state").ledger(spark)
    assert differences(ledger.toPandas(), ledger_after(log, classified).toPandas()) == []


def test_late_fetch_changes_linked_statuses_only(spark, sf001):
    fetches = tables.forecast_fetches(spark, sf001)
    log = tables.ingestion_log(spark, sf001)
    base = tempfile.mkdtemp(prefix="dedup-")
    landing, state = f"{base}/landing", f"{base}/state"
    # The first document of one location arrives last, after a restart of the stream.
    place, first_hours = F.col("location_name") == "Kelmarsh Harbour", F.col("run_at") < F.lit("2026-03-02 02:00:00").cast("timestamp")
    for part in (fetches.where(~(place & first_hours)), fetches.where(place & first_hours)):
        part.coalesce(1).write.mode("append").parquet(landing)
        got = dedup.stream_dedup(spark, file_stream(spark, landing, FETCH_SCHEMA, 1), log, state, f"{base}/ckpt")
    expected = classify_runs(digested_attempts(fetches), log).select(*got.columns)
    assert differences(got.toPandas(), expected.toPandas()) == []
    versions = spark.read.parquet(f"{state}/status").groupBy("_batch").count().orderBy("_batch").collect()
    assert len(versions) == 2 and versions[1]["count"] < versions[0]["count"] / 4


def test_streaming_latest_never_lets_older_vintage_win(spark, sf001):
    wf = tables.weather_forecast(spark, sf001)
    base = tempfile.mkdtemp(prefix="latest-")
    landing = f"{base}/landing"
    # Newest captures arrive first.
    _land(wf, landing, 3, F.col("capture_datetime_utc").desc())
    got = latest.streaming_latest_forecast(spark, file_stream(spark, landing, CURATED_SCHEMA, 1), f"{base}/state", f"{base}/ckpt")
    assert differences(got.toPandas(), vintages.latest_forecast(wf).toPandas()) == []
    assert os.path.isdir(f"{base}/ckpt")


def test_curated_columns_order():
    assert list(CURATED_COLUMNS)[-4:] == ["location_name", "valid_year", "valid_month", "valid_day"]
