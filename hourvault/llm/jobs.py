"""Corpus jobs over a folder of data sets, each taking ``(spark, data_dir)``.

Each job applies one operator to a whole table and returns a digest of its result, small enough
to compare between runs.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.llm import (
    benchmark_leaks,
    byte_pairs,
    centroids,
    languages,
    licenses,
    near_copies,
    quality_votes,
    secret_ledger,
    sequence_packing,
    target_sampling,
    token_counts,
    token_files,
    url_filter,
)
from hourvault.llm.texts import open_table
from hourvault.session import work_dir

END_ID = 2
MAX_TOKENS = 1024
SEQUENCE_TOKENS = 4096
SEQUENCE_END_ID = 1
BASE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
BASE_SECRETS = ("assign", "access", "hex")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, which is $TOKENIZER_DIR unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to packed files; return what the files hold per document."""
    folder = work_dir(spark, "tokens")
    docs = open_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"), END_ID)
    stored = token_files.read_token_files(spark, folder)
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids_crc32")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document: exact ones of the four common licenses, and all labels."""
    docs = open_table(spark, data_dir, "documents")
    found = docs.select("doc_id", licenses.license_notices("text").alias("found")).select("doc_id", "found.*")
    base = F.filter("matches", lambda m: (m["errors"] == 0) & m["notice"].isin(*BASE_NOTICES))
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        _joined(F.col("base.label")).alias("base_labels"),
        _joined(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def _joined(names):
    return F.array_join(F.array_sort(F.array_distinct(names)), ",")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items, and of which items."""
    docs = open_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = benchmark_leaks.mark_leaks(docs, open_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("found.ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return marked.select(
        "doc.doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def held_out(doc_id: str = "doc_id"):
    """One document in four, by a checksum of its id, is left out of learning."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out."""
    docs = open_table(spark, data_dir, "documents")
    profiles = languages.learn_profiles(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), languages.identify("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = open_table(spark, data_dir, "documents")
    return token_digests(docs.select("doc_id", "text"), ranks)


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of (doc_id, text)."""
    return encoded_documents(docs, ranks).drop("ids", "offsets")


def encoded_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids, offsets, n_tokens, ids_sha256, decoded_sha256) of (doc_id, text).

    ``ids`` and ``offsets`` are those of :func:`hourvault.llm.byte_pairs.encode`.
    """
    encoded = docs.select("doc_id", byte_pairs.encode("text", ranks).alias("tokens"))
    decoded = encoded.select("doc_id", "tokens.*", byte_pairs.decode("tokens.ids", "tokens.offsets", ranks).alias("decoded"))
    return decoded.select(
        "doc_id",
        "ids",
        "offsets",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that tell poor documents, and whether each document is kept."""
    judged = quality_votes.judge_quality(open_table(spark, data_dir, "documents"))
    counts = judged.select("doc_id", "measures.*", "probability")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("probability") >= 0.5)).alias("kept"),
        "probability",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the model's context."""
    count = token_counts.count_tokens("text", tokenizer_file("byte_bpe_50k.json"))
    docs = open_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count.alias("n_tokens"))
    return sized.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Places of secrets in every document.

    Only texts that ``ledger`` lacks are scanned; it is a folder that lasts between runs. Without
    one, the run starts a new ledger.
    """
    docs = open_table(spark, data_dir, "documents")
    found = secret_ledger.scan_secrets(docs, ledger or work_dir(spark, "secret-ledger"))

    def of(kind):
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda span: span["kind"].isin(*BASE_SECRETS))
    return found.select(
        "doc_id",
        *(of(kind).alias(f"n_{kind}") for kind in BASE_SECRETS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by rules on its URL or a model of URLs they judge."""
    return url_filter.judge_urls(open_table(spark, data_dir, "pages"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document."""
    groups = near_copies.near_copy_groups(open_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every usable embedding, how far it lies from the centre, and each cluster's spread."""
    assigned, centres = centroids.cluster_vectors(open_table(spark, data_dir, "embeddings"), k=40, rounds=5, size=64, seed=2)
    spread = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [
        (n, spread.get(n, 0), sum(spread.values()), hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest())
        for n, centre in enumerate(centres)
    ]
    # One row for each centroid.
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    docs = open_table(spark, data_dir, "documents")
    tokenizer = tokenizer_file("word_bpe_49k.json")
    return sequence_packing.pack_documents(docs, tokenizer, SEQUENCE_END_ID, SEQUENCE_TOKENS).drop("ids")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One in twenty documents, drawn so that they resemble the benchmark's texts, in order of their scores."""
    docs, benchmark = open_table(spark, data_dir, "documents"), open_table(spark, data_dir, "benchmark")
    drawn = target_sampling.draw_like_target(docs, benchmark, percent=5, min_words=20, seed=42)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
