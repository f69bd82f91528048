"""Benchmark passages inside training texts, found by Wu-Manber multi-pattern search over words.

Patterns are all runs of ten consecutive words of a benchmark item; a shorter item is one
pattern. For patterns of one length, a shift table says for each block of three words how far the
search can move on before a pattern can end, which for most blocks is nearly the whole length. A
block that ends patterns selects the bucket of those patterns, and comparing the words confirms.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourvault.llm.texts import plain_words, utf8, whole_row
from hourvault.session import stored

WINDOW_WORDS = 10
BLOCK_WORDS = 3
# Benchmark text searched at once. A slice is broadcast, and its tables take about a hundred
# times its size in each worker; a larger benchmark is searched slice by slice.
SLICE_BYTES = 2_000_000
FOUND = "struct<n_words: long, ranges: array<struct<first: long, end: long>>, items: array<string>>"


class WindowSearch:
    """Finds the windows of benchmark items, given as (item id, words), in the words of a text."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW_WORDS) -> None:
        self.items, self.window = items, window
        self.tables = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"tables": None}  # workers build their own

    def _build(self) -> dict[int, tuple[int, dict, dict]]:
        """Per pattern length: the block length, the shift of each block, and the patterns it ends."""
        tables: dict[int, tuple[int, dict, dict]] = {}
        for item, (_, words) in enumerate(self.items):
            size = min(self.window, len(words))
            block, shifts, buckets = tables.setdefault(size, (min(BLOCK_WORDS, size), {}, defaultdict(list)))
            for start in range(len(words) - size + 1):
                for end in range(start + block, start + size + 1):
                    key = tuple(words[end - block : end])
                    shifts[key] = min(shifts.get(key, size), start + size - end)
                buckets[tuple(words[start + size - block : start + size])].append((item, start))
        return tables

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """(first word, end, item id) of every occurrence of a window."""
        if self.tables is None:
            self.tables = self._build()
        for size, (block, shifts, buckets) in self.tables.items():
            longest = size - block + 1
            end = size
            while end <= len(words):
                key = tuple(words[end - block : end])
                if shift := shifts.get(key, longest):
                    end += shift
                    continue
                here = words[end - size : end]
                for item, start in buckets[key]:
                    if self.items[item][1][start : start + size] == here:
                        yield end - size, end, self.items[item][0]
                end += 1


def _joined(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as few, separate ranges in order."""
    joined: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if joined and first <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((first, end))
    return joined


def _slices(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items' words in slices of bounded size, read one partition at a time.

    A long item is cut into parts that share the words of all but one place of a window, so every
    window lies in one part.
    """
    items: list[tuple[str, list[bytes]]] = []
    size = 0
    rows = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.encode(text_col, "utf-8"))
    for item, text in rows.toLocalIterator():
        words = plain_words(bytes(text or b""))
        step = SLICE_BYTES // 20
        for start in range(0, max(1, len(words) - WINDOW_WORDS + 1), step):
            part = words[start : start + step + WINDOW_WORDS - 1]
            if part:
                items.append((item, part))
                size += sum(map(len, part)) + len(part)
            if size >= SLICE_BYTES:
                yield items
                items, size = [], 0
    yield items


def _search(text: Column, found: Column, search) -> Column:
    @F.arrow_udf(FOUND)
    def search_texts(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for text, before in zip(utf8(texts), earlier.to_pylist()):
            words = plain_words(text)
            ranges = {(r["first"], r["end"]) for r in before["ranges"]} if before else set()
            items = set(before["items"]) if before else set()
            for first, end, item in search.value.find(words):
                ranges.add((first, end))
                items.add(item)
            rows.append(
                {
                    "n_words": len(words),
                    "ranges": [{"first": first, "end": end} for first, end in _joined(ranges)],
                    "items": sorted(items),
                }
            )
        place = pa.struct([("first", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("ranges", pa.list_(place)), ("items", pa.list_(pa.string()))]))

    return search_texts(text, found)


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(doc, found) for every row of ``docs``: the row as a struct, and what it has of the benchmark.

    ``found`` holds the number of words, the ranges of words inside any benchmark window, and the
    sorted ids of the items concerned, each once. Words are lower-cased. Null and empty texts
    have no words; items without words match nothing; an item without an id is listed as ''.
    Repeated rows stay, and no column of ``docs`` can clash.
    """
    spark = docs.sparkSession
    marked = docs.select(whole_row(docs).alias("doc"), F.lit(None).cast(FOUND).alias("found"))
    for n, items in enumerate(_slices(benchmark, item_id, item_text)):
        if n:
            marked = stored(marked, "leaks")
        search = spark.sparkContext.broadcast(WindowSearch(items))
        marked = marked.select("doc", _search(F.col("doc")[text_col], F.col("found"), search).alias("found"))
    return marked

