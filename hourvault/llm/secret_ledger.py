"""Secrets in texts, scanned once for each distinct text and rule version.

A ledger holds the findings of every text ever scanned, keyed by the text's SHA-256 (its *blob*)
and the version of the rules. A run scans only the blobs that the ledger lacks for the current
rules, appends their findings and joins the ledger back to all rows that hold such a text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourvault.llm.texts import whole_row
from hourvault.sources.files import path_exists

# Kind, pattern, the group whose length counts, and its least length. Matches of a kind are the
# leftmost ones that do not overlap; those that are too short are dropped.
RULES = [
    ("assign", r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
    ("hosted_token", r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_)[A-Za-z0-9_-]+", 0, 20),
    ("web_token", r"\beyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*", 0, 40),
]
# Changes whenever a rule does, so that known texts are scanned again.
RULES_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]
SPANS = "array<struct<kind: string, start: long, end: long>>"
LEDGER_SCHEMA = f"blob string, rules_version string, spans {SPANS}"

_COMPILED = [(kind, re.compile(pattern, re.ASCII), group, least) for kind, pattern, group, least in RULES]


def find_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of each secret, in characters, by start and then in the order of the rules."""
    found = [
        (match.start(), order, match.end())
        for order, (_, pattern, group, least) in enumerate(_COMPILED)
        for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= least
    ]
    return ((RULES[order][0], start, end) for start, order, end in sorted(found))


def secret_spans(text: Column | str) -> Column:
    """The secrets of a text column as an array of (kind, start, end); null has none."""

    @F.arrow_udf(SPANS)
    def scan_texts(texts: pa.Array) -> pa.Array:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        rows = [
            [{"kind": kind, "start": start, "end": end} for kind, start, end in find_secrets(text or "")]
            for text in texts.to_pylist()
        ]
        return pa.array(rows, pa.list_(span))

    return scan_texts(text)


def blob_id(text: Column | str) -> Column:
    """Content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's findings for the current rules; none if the folder does not exist yet."""
    if path_exists(spark, ledger):
        rows = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    else:
        rows = spark.createDataFrame([], LEDGER_SCHEMA)
    # Two runs at the same time may both have scanned a text; their findings are equal.
    return rows.where(F.col("rules_version") == RULES_VERSION).dropDuplicates(["blob"])


def update_ledger(versions: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Scan the texts that the ledger lacks, each once, and append their findings.

    Only ids and content addresses are compared; then the chosen rows' texts are fetched. Null
    ids, repeated ids and repeated rows are fine.
    """
    rows = versions.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("row_id"),
        blob_id(text_col).alias("blob"),
        F.col(text_col).alias("text"),
    )
    distinct = rows.groupBy("blob").agg(F.min("row_id").alias("row_id"))
    unseen = distinct.join(read_ledger(versions.sparkSession, ledger), "blob", "left_anti")
    texts = rows.join(unseen, ["row_id", "blob"], "left_semi")
    found = texts.select("blob", F.lit(RULES_VERSION).alias("rules_version"), secret_spans("text").alias("spans"))
    found.write.mode("append").parquet(ledger)


def scan_secrets(versions: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, blob, spans) for every row of ``versions``, scanning only texts new to ``ledger``.

    ``spans`` lists (kind, start, end) in characters, end exclusive; it is empty for clean, empty
    and null texts. Other columns are not read.
    """
    update_ledger(versions, ledger, id_col, text_col)
    rows = versions.select(F.col(id_col), blob_id(text_col).alias("blob"))
    findings = read_ledger(versions.sparkSession, ledger).select("blob", "spans")
    return rows.join(findings, "blob", "left").select(id_col, "blob", "spans")


def mask_secrets(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text", mask: str = "*") -> DataFrame:
    """``docs`` with every character of a secret replaced by ``mask``; all else stays as it is."""
    update_ledger(docs, ledger, id_col, text_col)
    leaky = read_ledger(docs.sparkSession, ledger).where(F.size("spans") > 0).select("blob", "spans")

    @F.arrow_udf("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, places in zip(texts.to_pylist(), spans.to_pylist()):
            parts, done = [], 0
            for place in places or ():
                start, end = max(done, place["start"]), max(done, place["end"])
                parts += [text[done:start], mask * (end - start)]
                done = end
            rows.append("".join([*parts, text[done:]]) if parts else text)
        return pa.array(rows, texts.type)

    rows = docs.select(whole_row(docs).alias("doc"), blob_id(text_col).alias("blob"))
    text = masked(F.col("doc")[text_col], F.col("spans"))
    return rows.join(leaky, "blob", "left").select(
        *(text.alias(name) if name == text_col else F.col("doc")[name].alias(name) for name in docs.columns)
    )
