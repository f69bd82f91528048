"""Jobs on a lasting lake: listed and replaced documents, ledger repair, hourly runs and SQL."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from hourvault.functions.documents import canonical_document, digest_text
from hourvault.plans import ingest
from hourvault.sources import files, small_files, tables
from hourvault.sources import lake as lk

RAW = "object_key string, body string, archived_at timestamp"
FOLDERS = "capture_year=2026/capture_month=01/capture_day=05/capture_hour=10/capture_minute=05"


@pytest.fixture
def lake():
    return tempfile.mkdtemp(prefix="lake-")


def body(*temperatures):
    """A made-up document with one temperature for each hour from the start of 2026-01-06."""
    times = ",".join(f'"2026-01-06T{hour:02d}:00"' for hour in range(len(temperatures)))
    return f'{{"hourly":{{"time":[{times}],"temperature_2m":[{",".join(map(str, temperatures))}]}}}}'


def objects(spark, *rows):
    """Made-up raw objects of (key, body), archived one second after another."""
    made = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "n long, object_key string, body string")
    return made.select("object_key", "body", F.timestamp_seconds(F.col("n") + 1_770_000_000).alias("archived_at"))


def temperatures(spark, lake):
    return sorted((row.raw_object_key, row.temperature_2m_celsius) for row in lk.curated_table(spark, lake).collect())


def test_ledger_repair_matches_plain_version(spark, lake):
    logged = digest_text(canonical_document(body(1)))
    ledger = spark.createDataFrame([("known.json", "d0", None, None), ("other.json", logged, None, None)], lk.LEDGER_SCHEMA)
    ingest.seed_ledger(spark, lake, ledger)
    raw = objects(
        spark, ("x/known.json", body(9)), ("x/a.json", body(1)), ("x/b.json", body(2)), ("y/b.json", body(3)),
        ("x/c.json", body(2)), ("x/d.json", body(3)), ("x/e.json", "[1]"), ("x/f.json", None),
    )
    outcomes = {row.object_key: row.outcome for row in ingest.repair_ledger(spark, raw, lake).collect()}
    expected, names, digests = {}, {"known.json", "other.json"}, {"d0", logged}
    for row in raw.orderBy("archived_at", "object_key").collect():
        name, document = row.object_key.rpartition("/")[2], canonical_document(row.body)
        if name in ("known.json", "other.json"):
            continue
        if document is None:
            expected[row.object_key] = "unreadable"
        elif name in names or digest_text(document) in digests:
            expected[row.object_key] = "conflict"
        else:
            expected[row.object_key] = "added"
            names.add(name)
            digests.add(digest_text(document))
    assert outcomes == expected and set(expected.values()) == {"added", "conflict", "unreadable"}
    assert "added" not in {row.outcome for row in ingest.repair_ledger(spark, raw, lake).collect()}
    stored = lk.read_ledger(spark, lake)
    assert stored.count() == len(names) == stored.select("file_digest").distinct().count()
    assert stored.where("meta_created_at IS NULL").count() == 2


def test_partition_files_are_shown_only_when_all_are_complete(spark, tmp_path):
    rows = spark.createDataFrame(
        [("a b/%é", 2026, 1), ("a b/%é", 2026, 2), ("", None, 3), (None, None, 4), ("c", 2025, 5)], "place string, year int, n int"
    )
    root = str(tmp_path / "table")
    os.makedirs(root)
    files = small_files.write_hidden(rows.repartition(1), root, ["place", "year"])
    assert files.count() == 3
    assert spark.read.schema(rows.schema).parquet(root).count() == 0
    small_files.show(files, root)
    assert sorted(row.n for row in spark.read.schema(rows.schema).parquet(root).collect()) == [1, 2, 3, 4, 5]
    assert {row.place for row in spark.read.schema(rows.schema).parquet(root).collect()} == {"a b/%é", "c", None}
