"""Partitioned folders of many small files on a disk that all tasks share.

For every new local file and folder, Spark's own writers start a process that sets its permissions, which
takes many times longer than writing a small partition. Here tasks write their files with Arrow and
plain Python. Tables on other stores are left to Spark's writers.

Parquet files first get hidden names, which readers pass over. Only when all are complete do they
get their names, so a job that stops while writing adds no rows.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourvault.session import stored
from hourvault.sources.files import local_path

# Spark's name for the folder of NULL and of empty text.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Rows that a task gathers before it writes them.
ROWS_AT_ONCE = 100_000


def folder_level(column: str, value) -> str:
    """A partition's folder name. In it Spark writes some characters as % and their hex code."""
    text = NO_VALUE if value in (None, "") else str(value)
    return f"{column}=" + re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda found: f"%{ord(found[0]):02X}", text)


def _runs(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The values of ``columns`` and the rows of each stretch of rows that share them."""
    ends = sorted({end for column in columns for end in pc.run_end_encode(batch[column]).run_ends.to_pylist()})
    for start, end in zip([0, *ends], ends):
        yield tuple(batch[column][start].as_py() for column in columns), batch.slice(start, end - start)


class _PartitionFile:
    """A hidden Parquet file with rows of one partition."""

    def __init__(self, folder: str, schema: pa.Schema) -> None:
        os.makedirs(folder, exist_ok=True)
        self.name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.parquet"
        self.writer = pq.ParquetWriter(f"{folder}/.{self.name}", schema, store_schema=False)
        self.batches: list[pa.RecordBatch] = []

    def add(self, rows: pa.RecordBatch) -> None:
        self.batches.append(rows)
        if sum(map(len, self.batches)) >= ROWS_AT_ONCE:
            self._write()

    def _write(self) -> None:
        self.writer.write_table(pa.Table.from_batches(self.batches))
        self.batches = []

    def close(self) -> None:
        if self.batches:
            self._write()
        self.writer.close()


def write_hidden(rows: DataFrame, root: str, columns: Sequence[str]) -> DataFrame:
    """Write ``rows`` below the local folder ``root``, partitioned by ``columns``, under hidden names.

    Each task writes one file for each partition it has rows of. Returns the files: (columns, folder, name).
    """
    types = dict(rows.dtypes)
    text = [column for column in columns if types[column] == "string"]
    # NULL and empty text share a folder, so they are one partition.
    dealt = rows.withColumns({column: F.nullif(column, F.lit("")) for column in text}).sortWithinPartitions(*columns)
    listed = ", ".join(f"{column} {types[column]}" for column in columns)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, file = None, None
        for batch in batches:
            for values, run in _runs(batch, columns):
                data = run.drop_columns(list(columns))
                if values != at:
                    if file:
                        file.close()
                    folder = "/".join(map(folder_level, columns, values))
                    at, file = values, _PartitionFile(f"{root}/{folder}", data.schema)
                    found = [*values, folder, file.name]
                    fields = [*(batch.schema.field(column) for column in columns), pa.field("folder", pa.string()), pa.field("name", pa.string())]
                    yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(found, fields)], schema=pa.schema(fields))
                file.add(data)
        if file:
            file.close()

    return stored(dealt.mapInArrow(write, f"{listed}, folder string, name string"), "written-files")


def show(files: DataFrame, root: str, directory: Column | None = None) -> None:
    """Give hidden files their names, in ``directory`` where it is not NULL and else in their partition's folder."""

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder, name, target in zip(*(batch[column].to_pylist() for column in ("folder", "name", "directory"))):
                hidden, shown = f"{root}/{folder}/.{name}", f"{target or f'{root}/{folder}'}/{name}"
                if os.path.exists(hidden) or not os.path.exists(shown):  # else a task before this one got as far
                    os.replace(hidden, shown)
            yield batch.slice(0, 0)

    directory = F.lit(None) if directory is None else directory
    places = files.select("folder", "name", directory.cast("string").alias("directory"))
    places.mapInArrow(rename, places.schema).write.format("noop").mode("overwrite").save()


def append_partitions(rows: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Append rows to a Parquet folder partitioned by ``columns``."""
    root = local_path(rows.sparkSession, path)
    if root is None:
        rows.write.mode("append").partitionBy(*columns).parquet(path)
        return
    os.makedirs(root, exist_ok=True)
    show(write_hidden(rows, root, columns), root)


def replace_texts(rows: DataFrame, root: str, columns: Sequence[str]) -> None:
    """Store each row's ``value`` as the one text file of its partition below the local folder ``root``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                folder = "/".join([root, *(folder_level(column, row[column]) for column in columns)])
                os.makedirs(folder, exist_ok=True)
                present = [name for name in os.listdir(folder) if name[0] not in "._"]
                hidden = f"{folder}/.{uuid.uuid4().hex}"
                with open(hidden, "w", encoding="utf-8", newline="") as file:
                    file.write(row["value"] + "\n")
                os.replace(hidden, f"{folder}/{min(present, default='part-0.txt')}")
            yield batch.slice(0, 0)

    os.makedirs(root, exist_ok=True)
    rows.mapInArrow(write, rows.schema).write.format("noop").mode("overwrite").save()
