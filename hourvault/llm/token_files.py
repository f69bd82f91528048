"""Token ids of documents in packed binary files, in ascending order of document id.

Ids take the fewest bits that hold the vocabulary. A file holds packed blocks of ids, each
starting at a whole byte, then an index and the index's length:

    blocks | block offsets | document ids | document starts | counts (see ``FOOTER``)

A reader takes the footer first, then only the blocks that hold the ids it wants, and unpacks
them with numpy. ``documents`` are in order over all files of a folder; ``manifest`` in the
folder is a Parquet table with a row for each valid file.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from tokenizers import Tokenizer

from hourvault.llm.byte_pairs import Remembered
from hourvault.llm.token_counts import byte_alphabet

BLOCK_IDS = 1 << 16
REMEMBERED_BYTES = 80_000_000
# Ids, documents, documents without an id (they come first), blocks, bits for each id, marker.
FOOTER = struct.Struct("<QQQQI8s")
MARKER = b"TOKENS01"
# Ids handed back to Spark at a time, in bytes.
BATCH_BYTES = 1 << 20
# Shows whether a tokenizer treats the words of a text apart.
PROBE = ("It's", "a", "tokenizer,", "isn't", "it?", "12")
# Shows whether it merges a word's lower-case letters by themselves.
PLAIN_PROBE = ("a", "Tokenizer", "UNPRONOUNCEABLE", "s", "ll", "qzxkwv", "Übergröße", "çà")
# Latin letters up to here have one form only, so normalising leaves them as they are.
LAST_PLAIN_LETTER = "\u024f"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` as consecutive little-endian fields of ``bits`` bits."""
    fields = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(fields.reshape(-1), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    fields = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    whole = np.zeros((count, 32), np.uint8)
    whole[:, :bits] = fields
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").reshape(-1)


# Schemes that Hadoop and Arrow name differently.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store and path of a folder; Hadoop writes local ones as 'file:/...'.

    Workers open other stores themselves, with the credentials of their environment.
    """
    local = path.removeprefix("file://").removeprefix("file:")
    if local != path or path.startswith("/"):
        return fs.LocalFileSystem(), local
    scheme, _, rest = path.partition("://")
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}://{rest}")


class TokenFileWriter:
    """Writes one file: documents in order, ids packed block by block as they come."""

    def __init__(self, sink, vocabulary: int) -> None:
        self.sink, self.bits = sink, max(1, (vocabulary - 1).bit_length())
        self.pending, self.waiting = [], 0
        self.blocks, self.docs, self.starts, self.nulls, self.size = [0], [], [0], 0, 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.nulls += doc_id is None
        self.docs.append(doc_id or 0)
        self.starts.append(self.starts[-1] + len(ids))
        self.pending.append(ids)
        self.waiting += len(ids)
        if self.waiting >= BLOCK_IDS:
            self._flush(self.waiting // BLOCK_IDS * BLOCK_IDS)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.pending) if self.pending else np.empty(0, "<u4")
        for first in range(0, count, BLOCK_IDS):
            data = pack(ids[first : min(first + BLOCK_IDS, count)], self.bits)
            self.sink.write(data)
            self.blocks.append(self.blocks[-1] + len(data))
        self.pending, self.waiting = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._flush(self.waiting)
        for values, kind in ((self.blocks, "<u8"), (self.docs, "<i8"), (self.starts, "<u8")):
            self.sink.write(np.array(values, kind).tobytes())
        self.sink.write(FOOTER.pack(self.starts[-1], len(self.docs), self.nulls, len(self.blocks) - 1, self.bits, MARKER))


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, source) -> None:
        self.source = source
        end = source.size() - FOOTER.size
        self.n_ids, self.n_docs, self.nulls, n_blocks, self.bits, marker = FOOTER.unpack(source.read_at(FOOTER.size, end))
        if marker != MARKER:
            raise ValueError("not a token file")
        sizes = [8 * (n_blocks + 1), 8 * self.n_docs, 8 * (self.n_docs + 1)]
        index = source.read_at(sum(sizes), end - sum(sizes))
        self.blocks = np.frombuffer(index, "<u8", n_blocks + 1)
        self.docs = np.frombuffer(index, "<i8", self.n_docs, sizes[0])
        self.starts = np.frombuffer(index, "<u8", self.n_docs + 1, sizes[0] + sizes[1])

    def ids(self, first: int, end: int) -> np.ndarray:
        """Token ids ``first`` to ``end`` of the file; reads only the blocks that hold them."""
        if first >= end:
            return np.empty(0, "<u4")
        low, high = first // BLOCK_IDS, -(-end // BLOCK_IDS)
        parts = []
        for block in range(low, high):
            start, stop = int(self.blocks[block]), int(self.blocks[block + 1])
            count = min(BLOCK_IDS, self.n_ids - block * BLOCK_IDS)
            parts.append(unpack(self.source.read_at(stop - start, start), self.bits, count))
        return np.concatenate(parts)[first - low * BLOCK_IDS : end - low * BLOCK_IDS]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(id, start in the file, token ids) of every document, reading a few blocks at a time."""
        doc = 0
        while doc < self.n_docs:
            first = int(self.starts[doc])
            last = max(doc + 1, int(np.searchsorted(self.starts, first + 8 * BLOCK_IDS, "right")) - 1)
            ids = self.ids(first, int(self.starts[last]))
            for n in range(doc, last):
                start, end = int(self.starts[n]), int(self.starts[n + 1])
                yield None if n < self.nulls else int(self.docs[n]), start, ids[start - first : end - first]
            doc = last


class WordEncoder:
    """Encodes texts word by word, asking the library once for each distinct word.

    Equal to encoding whole texts for tokenizers that drop white space before they merge. If the
    tokenizer also parts letters from punctuation and merges lower-case letters byte by byte,
    plain words go straight to its merges, without the rules for splitting and normalising, and
    words that differ in punctuation or capitals only are merged once.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.merges = self.tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_alphabet().items()}
        self.apart = self._ids(" ".join(PROBE)) == [i for word in PROBE for i in self._ids(word)]
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.plain = not any(token.content.rstrip(punctuation).isalpha() for token in added) and all(
            self._ids(word + mark) == self._merged(word.lower()) + self._ids(mark) for word in PLAIN_PROBE for mark in ("", ".", '",')
        )
        self.words = Remembered(self._encode_word, REMEMBERED_BYTES)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _merged(self, word: str) -> list[int]:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return [token.id for token in self.merges.tokenize(word)]

    def _encode_word(self, word: str) -> bytes:
        if self.plain:
            stem = word.rstrip(punctuation)
            low = stem.lower()
            if low.isalpha() and max(low) <= LAST_PLAIN_LETTER:
                if low != word:
                    return self.words[low] + self.words[word[len(stem) :]]
                return array("I", self._merged(word)).tobytes()
        return array("I", self._ids(word)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if not self.apart:
            return np.array(self._ids(text), "<u4")
        words = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4")


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: bytes) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_json: bytes, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id`` to it and write the ids to files in ``folder``.

    Documents are sorted by id over all files, rows without an id first and rows with equal ids
    by text. Null and empty texts have only the end id. A task that runs again writes a file of
    its own; the manifest names just those of the tasks that counted.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        vocabulary = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        store, path = _file_system(folder)
        name = f"{uuid.uuid4().hex}.tokens"
        writer = first = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                store.create_dir(path)
                writer = TokenFileWriter(store.open_output_stream(f"{path}/{name}"), vocabulary)
                first = batch["part"][0].as_py()
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                writer.add(doc_id, np.append(encoder.encode(text or ""), np.uint32(end_id)))
        if writer is not None:
            writer.close()
            writer.sink.close()
            yield pa.RecordBatch.from_pylist([{"part": first, "name": name, "n_ids": writer.starts[-1]}])

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
    )
    ordered.mapInArrow(write, "part long, name string, n_ids long").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids, ids_crc32) of every document in ``folder``.

    ``start`` counts the ids of all documents before it; ``ids`` and their checksum are over
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _file_system(folder)
        for batch in batches:
            for file in batch.to_pylist():
                with store.open_input_file(f"{path}/{file['name']}") as source:
                    rows, size = [], 0
                    for doc_id, start, ids in TokenFile(source).documents():
                        data = ids.tobytes()
                        rows.append({"doc_id": doc_id, "start": file["before"] + start, "ids": data, "ids_crc32": zlib.crc32(data)})
                        size += len(data)
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("ids_crc32", pa.int64())])
    files = spark.read.schema("part long, name string, n_ids long").parquet(f"{folder}/manifest")
    # One row for each file, so one task can add them up.
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("name", F.coalesce(before, F.lit(0)).alias("before"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary, ids_crc32 long")
