"""Jobs that write to one lake take turns, also after one has died."""

import tempfile
import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest
from pyspark.sql import functions as F
from hourvault.plans import ingest
from hourvault.session import configure
from hourvault.sources import files, tables, writers
from hourvault.sources import lake as lk


@pytest.fixture
def lake():
    return tempfile.mkdtemp(prefix="lake-")


def test_only_one_caller_creates_a_file(spark, lake):
    with ThreadPoolExecutor(8) as pool:
        made = list(pool.map(lambda n: files.create_file(spark, f"{lake}/folder/{n % 5}"), range(40)))
    assert sum(made) == 5


def test_writers_take_turns(spark, lake):
    inside, numbers = [], []

    def write(_):
        with writers.writing(spark, lake) as turn, writers.writing(spark, lake) as same:
            assert not inside and turn == same
            inside.append(turn)
            time.sleep(0.05)
            numbers.append(inside.pop().number)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, range(8)))
    assert numbers == list(range(1, 9))


def test_turn_of_a_dead_writer_is_taken_over(spark, lake, monkeypatch):
    monkeypatch.setattr(writers, "PATIENCE_SECONDS", 0.5)
    monkeypatch.setattr(writers, "RENEW_SECONDS", 0.1)
    folder = f"{lake}/_writers"
    assert writers._take_turn(spark, folder).number == 1  # never ended nor renewed, as if its job had died
    with writers.writing(spark, lake) as turn:
        assert turn.number == 2 and turn.after_stop
        waiting = threading.Thread(target=lambda: writers.writing(spark, lake).__enter__(), daemon=True)
        waiting.start()
        waiting.join(1.5)
        assert waiting.is_alive()  # a writer that keeps renewing its turn is left alone
    waiting.join(5)
    assert not waiting.is_alive()


def test_writer_taken_for_dead_may_not_write(spark, lake):
    ledger = spark.createDataFrame([], lk.LEDGER_SCHEMA)
    with pytest.raises(writers.LostTurn), writers.writing(spark, lake) as turn:
        lk.append_ledger(ledger, lake)
        files.create_file(spark, f"{lake}/_writers/{turn.number + 1:012d}")
        lk.append_ledger(ledger, lake)


def test_overlapping_hourly_runs_add_each_document_once(spark, sf001, lake):
    fetches, log = tables.forecast_fetches(spark, sf001), tables.ingestion_log(spark, sf001)
    with ThreadPoolExecutor(2) as pool:
        runs = list(pool.map(lambda _: ingest.ingest_run(spark, fetches, log, lake).collect(), range(2)))
    added = [sum(row.status == "new" for row in run) for run in runs]
    assert min(added) == 0 < max(added)
    assert lk.read_raw_zone(spark, lake).count() == max(added)
    assert lk.read_ledger(spark, lake).count() == log.count() + max(added)
    table = lk.curated_table(spark, lake)
    assert table.count() == table.distinct().count() == 384 * table.select("raw_object_key").distinct().count()


def test_documents_reach_python_in_small_batches(spark):
    @F.pandas_udf("long")
    def rows_in_batch(ids: pd.Series) -> pd.Series:
        return pd.Series([len(ids)] * len(ids))

    configure(spark)
    largest = spark.range(0, 3000, 1, 1).select(rows_in_batch("id").alias("rows")).agg(F.max("rows")).first()[0]
    assert largest <= 256


def made_up_rows(spark, document):
    """Rows of one made-up document: 40 days of two locations, one of them with a quote in its name."""
    day = F.timestamp_seconds(F.lit(1_767_225_600) + F.col("id") * 86_400)
    days = spark.range(40).withColumn("location_name", F.explode(F.array(F.lit("North's End"), F.lit("South+East"))))
    return days.select(
        F.lit(document).alias("raw_object_key"), F.lit(None).cast("timestamp").alias("capture_datetime_utc"),
        day.alias("valid_datetime_utc"), F.lit(0).alias("valid_hour"), F.col("id").cast("double").alias("temperature_2m_celsius"),
        "location_name", F.year(day).alias("valid_year"), F.month(day).alias("valid_month"), F.day(day).alias("valid_day"),
    )
