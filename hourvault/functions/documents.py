"""Forecast documents: object detection, typed access to ``hourly`` and the content digest.

Typed access uses ``from_json`` with a pruned schema, so the JVM parser materializes only
the arrays a job reads. The content digest needs every field of the document in a
canonical byte form, which Spark's JSON writers do not produce (they re-format numbers
and leave non-ASCII unescaped); it runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import hashlib
import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourvault.schemas import HOURLY_VARIABLES, document_struct

# Top-level member that changes on every request and is not part of the forecast content.
VOLATILE_FIELD = "generationtime_ms"

# Parsed after a document: only if the document is one whole JSON value does this come second.
_END_MARK = ',{"end_of_document":true}'


def parse_hourly(body: Column, variables=HOURLY_VARIABLES) -> Column:
    """Struct(hourly) of a document; NULL unless the body is one whole JSON object.

    The body is parsed as the first element of a list that ends with a mark, so a truncated body and
    text after the object are both noticed in the same pass. A series that is not a list is NULL.
    Its elements stay text, so that one odd value does not spoil the others; see :func:`numbers`.
    """
    listed = F.concat(F.lit("["), body, F.lit(_END_MARK + "]"))
    parts = F.from_json(listed, T.ArrayType(document_struct(variables)), {"allowSingleQuotes": "false"})
    return F.when((F.size(parts) == 2) & F.get(parts, 1)["end_of_document"], F.get(parts, 0))


def is_json_object(parsed: Column) -> Column:
    """True when the parsed document was a JSON object (not truncated, not an array or scalar)."""
    return parsed.isNotNull()


def numbers(series: Column) -> Column:
    """A series of a parsed document as numbers; NULL where an element is none."""
    return series.try_cast("array<double>")


class _NumberText(str):
    """A JSON number kept as the exact text it had in the payload."""


def _canonical(value) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(json.dumps(k) + ":" + _canonical(value[k]) for k in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_canonical(v) for v in value) + "]"
    if isinstance(value, _NumberText):
        return str.__str__(value)
    return json.dumps(value)


def canonical_document(text: str | None) -> str | None:
    """Payload without the volatile field, keys sorted at every level, compact, ASCII-escaped.

    Numbers keep their payload text. Returns None when the text is not a JSON object.
    """
    if text is None:
        return None
    try:
        value = json.loads(text, parse_float=_NumberText, parse_int=_NumberText)
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    value.pop(VOLATILE_FIELD, None)
    return _canonical(value)


def digest_text(canonical: str) -> str:
    """Lowercase hex SHA-256 of the UTF-8 bytes of a canonical document."""
    return hashlib.sha256(canonical.encode("utf-8")).hexdigest()


_DOC_TYPE = T.StructType(
    [T.StructField("document", T.StringType()), T.StructField("file_digest", T.StringType())]
)


@F.pandas_udf(_DOC_TYPE)
def _canonical_and_digest(payloads: pd.Series) -> pd.DataFrame:
    docs = [canonical_document(p) for p in payloads]
    digests = [None if d is None else digest_text(d) for d in docs]
    return pd.DataFrame({"document": docs, "file_digest": digests})


@F.pandas_udf(T.StringType())
def _digest_only(payloads: pd.Series) -> pd.Series:
    docs = (canonical_document(p) for p in payloads)
    return pd.Series([None if d is None else digest_text(d) for d in docs], dtype=object)


@F.pandas_udf(T.StringType())
def _document_only(payloads: pd.Series) -> pd.Series:
    return pd.Series([canonical_document(p) for p in payloads], dtype=object)


def document_and_digest(payload: Column) -> Column:
    """Struct(document, file_digest): the stripped canonical document and its content digest.

    Both are NULL when the payload is not a JSON object.
    """
    return _canonical_and_digest(payload)


def content_digest(payload: Column) -> Column:
    """The content digest alone (NULL when not a JSON object); keeps large documents off the shuffle."""
    return _digest_only(payload)


def stripped_document(payload: Column) -> Column:
    """The stored form of a payload: canonical JSON without the volatile field (NULL when not an object)."""
    return _document_only(payload)
