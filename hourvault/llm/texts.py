"""Shared handling of text columns: Arrow access, word bytes and tables kept in the shared folder."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.session import configure
from hourvault.sources.tables import read_table

# Batches sent to Python workers stay near this size however long the texts are.
BATCH_BYTES = 4 * 1024 * 1024
# Every ASCII byte outside 0-9, A-Z and a-z becomes a space, and A-Z becomes a-z.
WORD_BYTES = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The data set ``name`` of ``data_dir``, with Arrow batches bounded by bytes."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return read_table(spark, data_dir, name)


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, whatever their names hold."""
    return F.struct(*(F.col(f"`{name.replace('`', '``')}`") for name in docs.columns))


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null counts as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def plain_words(text: bytes) -> list[bytes]:
    """Words of lower-cased ASCII letters, digits and any non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def in_chunks(texts: list[str], max_chars: int, max_texts: int = 10_000) -> Iterator[list[str]]:
    """Consecutive runs of at most ``max_texts`` texts and ``max_chars`` characters, at least one text each."""
    chunk: list[str] = []
    size = 0
    for text in texts:
        if chunk and (size + len(text) > max_chars or len(chunk) == max_texts):
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def character_table(value: Callable[[str], int]) -> np.ndarray:
    """``value`` of every character, by code point; small numbers only."""
    return np.fromiter((value(chr(point)) for point in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
