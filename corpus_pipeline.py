"""Cleans a document table for training and encodes it, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written to the
shared folder before the next stage reads it. All stages but the last return the columns of
``documents``; further columns of any name stay as they are. Null and texts without a letter end at
the first stage, so an empty table stays empty throughout. Of rows repeated with equal id and text
one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.llm import benchmark_leaks, languages, near_copies, secret_ledger
from hourvault.llm.jobs import encoded_documents, held_out, tokenizer_file
from hourvault.llm.texts import open_table
from hourvault.session import stored, work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and texts without letters."""
    profiles = languages.learn_profiles(docs.where(~held_out()))
    return docs.where(languages.identify("text", profiles)["lang"] != languages.UNDETERMINED)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return near_copies.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    marked = benchmark_leaks.mark_leaks(docs, open_table(spark, data_dir, "benchmark"))
    return marked.where(F.size("found.ranges") == 0).select("doc.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the characters of secrets by asterisks; texts keep their length."""
    return secret_ledger.mask_secrets(docs, work_dir(spark, "secret-ledger"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document and where each token ends in the text, with digests of the ids and of the text they decode to."""
    return encoded_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = open_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
