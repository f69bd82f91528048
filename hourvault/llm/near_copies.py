"""Groups of near-duplicate texts: SimHash fingerprints that differ in two bits or fewer.

Fingerprints are cut into two halves. If two fingerprints differ in at most two bits, one half
differs in at most one, so both fingerprints share a *variant*: that half with one bit position
left out. Each distinct fingerprint lists its 64 variants, equal variants meet in one
aggregation, and the fingerprints that met are verified.

A variant shared by just two fingerprints is verified by comparing the two. Where more meet,
comparing every pair would grow with the square of the group. Their members instead list the 65
values within one bit of themselves: two fingerprints list a common value exactly if they differ
in at most two bits, so each common value links all its (at most 65) fingerprints in a star.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hourvault.llm.components import connected_components
from hourvault.llm.texts import utf8, whole_row
from hourvault.session import stored, write_parallelism

HASH_SEED = 42
MAX_BITS = 2
# Shingles hashed at a time, so that a very long text needs little memory.
HASH_BLOCK = 1 << 15


def _shingles(words: list[bytes], size: int) -> Iterator[bytes]:
    if len(words) <= size:
        return iter([b" ".join(words)] if words else [])
    return map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))


def simhash(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit fingerprint: bits set in over half the hashes of the word shingles."""
    shingles = _shingles(text.lower().split(), shingle_words)
    total, ones = 0, np.zeros(64, np.int64)
    while block := [xxh64_intdigest(shingle, HASH_SEED) for shingle in islice(shingles, HASH_BLOCK)]:
        bits = np.unpackbits(np.array(block, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint16)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a long. Null, empty and blank texts have fingerprint 0."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text, shingle_words) for text in utf8(texts)], pa.int64())

    return fingerprints(text)


def _variants(fingerprints: DataFrame) -> DataFrame:
    """(fp, variant): the half that holds ``bit`` without that bit, tagged with the position."""
    return fingerprints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        "fp",
        F.expr(
            "(shiftrightunsigned(fp, bit & 32) & 4294967295L & ~shiftleft(1L, bit & 31))"
            " | shiftleft(CAST(bit AS BIGINT), 32)"
        ).alias("variant"),
    )


def similar_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``fp`` differing in at most two bits.

    Two such fingerprints are linked directly or over fingerprints similar to both.
    """
    # Each row becomes 64, so even a small table is spread over all tasks first.
    variants = _variants(fingerprints.repartition(write_parallelism(fingerprints.sparkSession), "fp"))
    met = stored(
        variants.groupBy("variant")
        .agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"))
        .where("n > 1"),
        "variants",
    )
    pairs = met.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
    crowded = variants.join(met.where("n > 2"), "variant", "left_semi").select("fp").distinct()
    near = crowded.select(
        "fp",
        F.explode(F.sequence(F.lit(0), F.lit(64))).alias("bit"),
    ).select("fp", F.expr("IF(bit = 64, fp, fp ^ shiftleft(1L, bit))").alias("value"))
    stars = near.groupBy("value").agg(F.min("fp").alias("a"), F.collect_list("fp").alias("members")).where("size(members) > 1")
    return pairs.select("a", "b").union(stars.select("a", F.explode("members").alias("b"))).distinct()


def _text_key(id_col: str, text_col: str) -> Column:
    """Tells apart rows whose ids are equal or missing."""
    return F.xxhash64(text_col, F.col(id_col).isNull())


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: (doc_id, text_key, fp, group_fp, component_id).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and so is all
    that links reach. ``component_id`` is the smallest id of the group (null if all its ids are
    null), ``group_fp`` names the group, and ``text_key`` tells apart different texts with the same
    id. Repeated rows stay repeated; texts without words form one group; an
    empty table gives no rows. Other columns are not read.
    """
    if max_bits != MAX_BITS:
        raise ValueError(f"the variants find fingerprints within {MAX_BITS} bits, not {max_bits}")
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            _text_key(id_col, text_col).alias("text_key"),
            fingerprint(text_col, shingle_words).alias("fp"),
        ),
        "fingerprints",
    )
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(similar_fingerprints(distinct.select("fp")), "a", "b")
    linked = distinct.join(roots.withColumnRenamed("node", "fp"), "fp")
    named = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = linked.join(named, "root").select("fp", F.col("root").alias("group_fp"), "component_id")
    groups = distinct.join(members, "fp", "left").select(
        "fp",
        F.coalesce("group_fp", "fp").alias("group_fp"),
        F.when(F.col("group_fp").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
    return rows.join(groups, "fp").select("doc_id", "text_key", "fp", "group_fp", "component_id")


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one row of each near-copy group: the one with the smallest id.

    Columns are unchanged. Of rows repeated with equal id and text one stays. Ids may be null:
    such a row stays only if no row of its group has an id.
    """
    groups = near_copy_groups(docs, id_col, text_col, shingle_words, max_bits)
    first = groups.groupBy("group_fp").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("kept")
    )
    kept = first.select(F.coalesce("kept.doc_id", F.lit(0)).alias("row_id"), F.col("kept.text_key").alias("text_key"))
    rows = docs.select(
        whole_row(docs).alias("doc"),
        F.coalesce(id_col, F.lit(0)).alias("row_id"),
        _text_key(id_col, text_col).alias("text_key"),
    )
    chosen = rows.join(kept, ["row_id", "text_key"], "left_semi")
    return chosen.dropDuplicates(["row_id", "text_key"]).select("doc.*")
