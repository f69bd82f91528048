"""The lake on any Hadoop filesystem: raw zone, curated table, ledger and the catalog entry.

Layout under one lake root::

    forecast_raw/location_name=L/capture_year=YYYY/.../capture_minute=mm/part-*.txt
    forecast_curated/location_name=L/valid_year=Y/valid_month=M/valid_day=D/part-*.parquet
    ledger/part-*.parquet
    rejects/part-*.parquet
    loaded/...                 which documents the curated table holds (see ``sources.loaded``)
    _writers/...               whose turn it is to write (see ``sources.writers``)

The raw zone stores each document as a text file in its own capture-minute directory.
Spark names the files, so an object's logical key is rebuilt from the directory values:
the document name follows from location and capture minute.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourvault.functions.naming import RAW_ROOT, capture_file_name, raw_object_key
from hourvault.session import cut_lineage, write_parallelism
from hourvault.schemas import ALL_VARIABLE_SCHEMA, CURATED_COLUMNS, CURATED_SCHEMA, LEDGER_SCHEMA, PARTITION_COLUMNS, WRITER_COLUMNS
from hourvault.sources.files import create_file, local_path, make_folder, path_exists, qualified
from hourvault.sources.small_files import append_partitions, folder_level, replace_texts, show, write_hidden
from hourvault.sources.tables import with_location_default
from hourvault.sources.writers import confirm_turn, last_finished, writing

CURATED_DIR = "forecast_curated"
LEDGER_DIR = "ledger"
REJECTS_DIR = "rejects"
TABLE = "weather_forecast"
# Where maintenance moved partitions to. Spark ignores folders that start with an underscore.
MOVES_DIR = "_moved_partitions"
MOVES_SCHEMA = "location_name string, valid_year int, valid_month int, valid_day int, directory string, moved_at timestamp"
# Partitions pointed at their folder by one statement, and statements that run at the same time.
PARTITIONS_A_STATEMENT, STATEMENTS_AT_ONCE = 500, 8
# Moved partitions looked at to see how the catalog treats those it knows.
PARTITIONS_TRIED = 5
# A file in the table's folder that says the table holds all hourly variables.
ALL_VARIABLES_MARK = "_all_variables"
# Table property: the last writer whose partitions this catalog knows.
SEEN_WRITER = "hourvault.seen_writer"

RAW_PARTITIONS = ("location_name", "capture_year", "capture_month", "capture_day", "capture_hour", "capture_minute")
_RAW_READ_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType())] + [T.StructField(c, T.StringType()) for c in RAW_PARTITIONS]
)


def curated_root(lake: str) -> str:
    return f"{lake.rstrip('/')}/{CURATED_DIR}"


def raw_root(lake: str) -> str:
    return f"{lake.rstrip('/')}/{RAW_ROOT}"


def ledger_root(lake: str) -> str:
    return f"{lake.rstrip('/')}/{LEDGER_DIR}"


def rejects_root(lake: str) -> str:
    return f"{lake.rstrip('/')}/{REJECTS_DIR}"


def table_name(lake: str) -> str:
    """The lake's curated table. Each lake has a database of its own, so lakes never share a table.

    With catalog and database in it, no temporary view of the same short name can shadow it.
    """
    digest = hashlib.sha256(lake.rstrip("/").encode()).hexdigest()
    return f"spark_catalog.lake_{digest[:16]}.{TABLE}"


# ---------------------------------------------------------------- curated table


def append_curated(rows: DataFrame, lake: str) -> None:
    """Append curated rows as Parquet partitioned by location and valid date.

    ``REBALANCE`` gathers a location's month in one task, so each partition gets few files, while
    adaptive execution splits a skewed one (a hot location) across several writers.
    """
    confirm_turn(rows.sparkSession, lake)
    dealt = rows.select(*CURATED_COLUMNS).hint("rebalance", write_parallelism(rows.sparkSession), *WRITER_COLUMNS)
    append_partitions(dealt, curated_root(lake), PARTITION_COLUMNS)


def insert_rows(rows: DataFrame, lake: str) -> None:
    """Append rows, in the table's column order, to the registered table and make their partitions visible.

    Rows of partitions that maintenance moved go to their newest folder.
    """
    spark, name = rows.sparkSession, table_name(lake)
    root = local_path(spark, curated_root(lake))
    if root is None:
        rows.write.insertInto(name)
    else:
        files = write_hidden(rows, root, PARTITION_COLUMNS).withColumn("directory", F.lit(None).cast("string"))
        if moved := _moved_partitions(spark, lake):
            files = files.drop("directory")
            same = [files[c].eqNullSafe(moved[c]) for c in PARTITION_COLUMNS]
            files = files.join(moved, same, "left").select(*(files[c] for c in files.columns), "directory")
        show(files, root, F.regexp_replace("directory", "^file:/+", "/"))
        # Some catalogs take over the folder named here also for partitions they know.
        _add_partitions(spark, name, files.select(*PARTITION_COLUMNS, "directory").distinct())
    spark.catalog.refreshTable(name)


def write_partitions(rows: DataFrame, target: str) -> DataFrame:
    """Write rows to a new folder, partitioned like the curated table; (partition columns, directory) of what was written."""
    spark = rows.sparkSession
    if root := local_path(spark, target):
        make_folder(spark, target)
        files = write_hidden(rows, root, PARTITION_COLUMNS)
        show(files, root)
        return files.select(*PARTITION_COLUMNS, F.concat(F.lit(f"{qualified(spark, target)}/"), "folder").alias("directory")).distinct()
    rows.write.partitionBy(*PARTITION_COLUMNS).parquet(target)
    found = spark.read.schema(CURATED_SCHEMA).parquet(target).select(*PARTITION_COLUMNS, F.col("_metadata.file_path").alias("_f"))
    first = found.groupBy(*PARTITION_COLUMNS).agg(F.min("_f").alias("_f"))
    return first.select(*PARTITION_COLUMNS, folder_of(F.col("_f")).alias("directory"))


def register_curated_table(spark: SparkSession, lake: str) -> None:
    """Declare the external partitioned table if absent and make every partition visible.

    Writes through the table add their own partitions to the catalog. So folders are only listed
    when the table is new to the catalog, or if another catalog's writer or a stopped one wrote
    last. The listing points every partition at its folder in the table's own directory; those that
    maintenance rewrote elsewhere are then pointed at their newest folder again.
    """
    with writing(spark, lake) as turn:
        if _declare(spark, lake, turn.number - 1, turn.after_stop) < turn.number:
            _set_seen_writer(spark, lake, turn.number)


def _declare(spark: SparkSession, lake: str, written: int, after_stop: bool = False) -> int:
    """Make partitions of writers up to ``written`` visible; the last writer the catalog knew before."""
    name, location = table_name(lake), curated_root(lake)
    if not spark.catalog.tableExists(name):
        _create_table(spark, name, location)
    if path_exists(spark, f"{location}/{ALL_VARIABLES_MARK}"):
        _add_columns(spark, name)
    current = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    if current.rstrip("/") != qualified(spark, location):
        raise ValueError(f"{name} belongs to {current}, not to {location}")
    seen = int(spark.sql(f"SHOW TBLPROPERTIES {name} ('{SEEN_WRITER}')").first()["value"])
    if seen < written or (seen == written and after_stop):
        _recover_partitions(spark, lake)
    return seen


def _set_seen_writer(spark: SparkSession, lake: str, number: int) -> None:
    spark.sql(f"ALTER TABLE {table_name(lake)} SET TBLPROPERTIES ('{SEEN_WRITER}' = '{number}')")


def lake_sql(spark: SparkSession, lake: str, text: str) -> DataFrame:
    """Run SQL on a lasting lake, whose curated table is ``weather_forecast`` there.

    Also works in a session that has never seen the lake, and does not wait for its writers. The
    empty location is NULL in SQL.
    """
    written = last_finished(spark, lake)
    if _declare(spark, lake, written) < written:
        _set_seen_writer(spark, lake, written)
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(table_name(lake).split(".")[1])
    try:
        return spark.sql(text)
    finally:
        spark.catalog.setCurrentDatabase(before)


def _create_table(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rpartition('.')[0]}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CURATED_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{location}' "
        f"TBLPROPERTIES ('{SEEN_WRITER}' = '-1')"
    )


def _add_columns(spark: SparkSession, name: str) -> None:
    present = spark.table(name).columns
    if lacking := [f"`{f.name}` {f.dataType.simpleString()}" for f in ALL_VARIABLE_SCHEMA.fields if f.name not in present]:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(lacking)})")


def add_variable_columns(spark: SparkSession, lake: str) -> None:
    """Give the table columns for all hourly variables, NULL in rows stored before; also in other catalogs.

    Every catalog adds them when it next declares the table.
    """
    create_file(spark, f"{curated_root(lake)}/{ALL_VARIABLES_MARK}")
    register_curated_table(spark, lake)


def stored_schema(spark: SparkSession, lake: str) -> T.StructType:
    """The table's schema: temperature only, or all hourly variables once the table was widened."""
    wide = len(spark.table(table_name(lake)).columns) > len(CURATED_COLUMNS)
    return ALL_VARIABLE_SCHEMA if wide else CURATED_SCHEMA


def with_columns_of(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``rows`` with exactly ``columns``; variables that they lack are NULL."""
    return rows.select(*(F.col(c) if c in rows.columns else F.lit(None).cast("double").alias(c) for c in columns))


def _recover_partitions(spark: SparkSession, lake: str) -> None:
    name, location = table_name(lake), curated_root(lake)
    if path_exists(spark, location):
        spark.catalog.recoverPartitions(name)
        if moved := _moved_partitions(spark, lake):
            point_partitions(spark, lake, moved)
    spark.catalog.refreshTable(name)


def _moved_partitions(spark: SparkSession, lake: str) -> DataFrame | None:
    """(partition columns, directory) of the partitions that maintenance moved; None if there are none."""
    moves = f"{curated_root(lake)}/{MOVES_DIR}"
    if not path_exists(spark, moves):
        return None
    newest = F.max_by("directory", "moved_at").alias("directory")
    return spark.read.schema(MOVES_SCHEMA).parquet(moves).groupBy(*PARTITION_COLUMNS).agg(newest)


def folder_of(file_path: Column) -> Column:
    """The folder of a file that ``_metadata.file_path`` names: percent-encoded, with the scheme and host of its store."""
    return F.url_decode(F.replace(F.regexp_extract(file_path, "^(.*)/", 1), F.lit("+"), F.lit("%2B")))


def point_partitions(spark: SparkSession, lake: str, moves: DataFrame) -> None:
    """Point partitions of the lake's table at other folders: (partition columns, directory).

    Partitions are added with their new folder, many in one statement. Some catalogs then keep the old
    folder of a partition they know, which one known partition shows. Unless it has moved, those still
    found elsewhere are changed one by one.
    """
    name = table_name(lake)
    confirm_turn(spark, lake)
    spark.catalog.refreshTable(name)
    known = next((move for move in moves.take(PARTITIONS_TRIED) if _folder(spark, name, move) not in (None, move["directory"])), None)
    _add_partitions(spark, name, moves)
    spark.catalog.refreshTable(name)
    if not known or _folder(spark, name, known) != known["directory"]:
        _change_partitions(spark, name, moves)


def _add_partitions(spark: SparkSession, name: str, partitions: DataFrame) -> None:
    """Add partitions that the catalog lacks, in their ``directory`` unless it is NULL."""
    rows = partitions.toLocalIterator()
    while some := list(islice(rows, PARTITIONS_A_STATEMENT)):
        added = " ".join(
            f"PARTITION ({_spec(row)})" + (f" LOCATION '{row['directory']}'" if row["directory"] else "") for row in some
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {added}")


def _folder(spark: SparkSession, name: str, partition: Row) -> str | None:
    """The folder in which the table finds a partition's files; None if it finds none."""
    rows = spark.table(name)
    for column in PARTITION_COLUMNS:
        rows = rows.where(F.col(column).eqNullSafe(F.lit(partition[column])))
    file = rows.select(folder_of(F.col("_metadata.file_path")).alias("directory")).first()
    return file and file["directory"]


def _change_partitions(spark: SparkSession, name: str, moves: DataFrame) -> None:
    """Change the folder of each moved partition that the table still finds elsewhere. Opens all files of the table."""
    found = spark.table(name).select(*PARTITION_COLUMNS, folder_of(F.col("_metadata.file_path")).alias("directory")).distinct()
    at_place = [moves[c].eqNullSafe(found[c]) for c in moves.columns]

    def change(move: Row) -> None:
        spark.sql(f"ALTER TABLE {name} PARTITION ({_spec(move)}) SET LOCATION '{move['directory']}'")

    elsewhere = moves.join(found, at_place, "left_anti").toLocalIterator()
    with ThreadPoolExecutor(STATEMENTS_AT_ONCE) as pool:
        while some := list(islice(elsewhere, PARTITIONS_A_STATEMENT)):
            list(pool.map(change, some))
    spark.catalog.refreshTable(name)


def _spec(partition: Row) -> str:
    return ", ".join(f"{c}={partition_literal(partition[c])}" for c in PARTITION_COLUMNS)


def record_moves(spark: SparkSession, lake: str, moves: DataFrame) -> None:
    """Remember moved partitions in the lake, so that declaring the table again finds them."""
    moves.withColumn("moved_at", F.current_timestamp()).write.mode("append").parquet(f"{curated_root(lake)}/{MOVES_DIR}")


def partition_literal(value) -> str:
    if value is None or value == "":
        return "null"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def curated_table(spark: SparkSession, lake: str) -> DataFrame:
    """The temperatures of the lake's registered curated table, with the empty location restored."""
    return with_location_default(spark.table(table_name(lake))).select(*CURATED_COLUMNS)


def all_variables_table(spark: SparkSession, lake: str) -> DataFrame:
    """The lake's widened curated table with all its variables, with the empty location restored."""
    return with_location_default(spark.table(table_name(lake))).select(*ALL_VARIABLE_SCHEMA.names)


# ---------------------------------------------------------------- raw zone


def write_raw_objects(docs: DataFrame, lake: str) -> None:
    """Store documents (location_name, capture_datetime_utc, document) in the raw zone.

    Exactly the documents of the capture-minute directories written are replaced, so storing
    under an existing key replaces that object and leaves all others alone.
    """
    confirm_turn(docs.sparkSession, lake)
    ts = F.col("capture_datetime_utc")
    parts = [
        F.col("location_name"),
        F.date_format(ts, "yyyy").alias("capture_year"),
        F.date_format(ts, "MM").alias("capture_month"),
        F.date_format(ts, "dd").alias("capture_day"),
        F.date_format(ts, "HH").alias("capture_hour"),
        F.date_format(ts, "mm").alias("capture_minute"),
    ]
    texts = docs.select(*parts, F.col("document").alias("value"))
    if root := local_path(docs.sparkSession, raw_root(lake)):
        replace_texts(texts, root, RAW_PARTITIONS)
        return
    (
        texts.hint("rebalance", write_parallelism(docs.sparkSession), *RAW_PARTITIONS[:4])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*RAW_PARTITIONS)
        .text(raw_root(lake))
    )


def _object_folder(lake: str, key: str) -> str:
    levels = (level.partition("=") for level in key.split("/")[1:-1])
    return "/".join([raw_root(lake), *(folder_level(name, value) for name, _, value in levels)])


def read_raw_zone(spark: SparkSession, lake: str, keys: Iterable[str] | None = None) -> DataFrame:
    """The raw zone as (object_key, body, archived_at); archived_at is the file's write time.

    With ``keys``, only the folders of those objects are listed and read; an unknown key is an error.
    """
    root = raw_root(lake)
    folders = [root] if keys is None else sorted({_object_folder(lake, key) for key in keys})
    if not folders or not path_exists(spark, root):
        return spark.createDataFrame([], "object_key string, body string, archived_at timestamp")
    df = spark.read.schema(_RAW_READ_SCHEMA).option("basePath", root).text(folders)
    capture = F.try_to_timestamp(
        F.concat(*[F.col(c) for c in RAW_PARTITIONS[1:]]), F.lit("yyyyMMddHHmm")
    )
    name = capture_file_name(F.col("location_name"), capture)
    return df.select(
        raw_object_key(F.col("location_name"), capture, name).alias("object_key"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("archived_at"),
    )


# ---------------------------------------------------------------- ledger


def read_ledger(spark: SparkSession, lake: str) -> DataFrame:
    root = ledger_root(lake)
    if not path_exists(spark, root):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(root)


def append_ledger(rows: DataFrame, lake: str) -> None:
    confirm_turn(rows.sparkSession, lake)
    rows.select(*[f.name for f in LEDGER_SCHEMA.fields]).write.mode("append").parquet(ledger_root(lake))


def write_rejects(rejects: DataFrame, lake: str) -> None:
    """Quarantine documents (object_key, reason) that give no curated rows, each once."""
    root, spark = rejects_root(lake), rejects.sparkSession
    if path_exists(spark, root):
        known = spark.read.schema(rejects.schema).parquet(root).select("object_key")
        rejects = cut_lineage(rejects.join(known, "object_key", "left_anti"))
    rejects.write.mode("append").parquet(root)
