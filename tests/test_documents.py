"""Content digest and volatile-field stripping."""

import hashlib
import json

import duckdb
from pyspark.sql import functions as F

from hourvault.functions.documents import canonical_document, digest_text, document_and_digest

# Sample payload made up for the test, in the shape the forecast service returns.
SAMPLE = (
    '{"latitude":43.7,"longitude":-79.4,"generationtime_ms":0.05,"hourly_units":{"time":"iso8601",'
    '"temperature_2m":"°C"},"hourly":{"time":["2025-12-31T23:00","2026-01-01T00:00","2026-01-01T01:00"],'
    '"temperature_2m":[-3.5,-4.0,null]}}'
)


def digest(text):
    return digest_text(canonical_document(text))


def test_sample_canonical_form_and_digest():
    canonical = (
        '{"hourly":{"temperature_2m":[-3.5,-4.0,null],"time":["2025-12-31T23:00","2026-01-01T00:00",'
        '"2026-01-01T01:00"]},"hourly_units":{"temperature_2m":"\\u00b0C","time":"iso8601"},'
        '"latitude":43.7,"longitude":-79.4}'
    )
    assert canonical_document(SAMPLE) == canonical
    assert digest(SAMPLE) == hashlib.sha256(canonical.encode("ascii")).hexdigest()


def test_key_order_spacing_and_generation_time_do_not_change_digest():
    value = json.loads(SAMPLE)
    value["generationtime_ms"] = 12.5
    reordered = json.dumps(dict(reversed(list(value.items()))), indent=2, ensure_ascii=False)
    assert digest(reordered) == digest(SAMPLE)
    without = {k: v for k, v in value.items() if k != "generationtime_ms"}
    assert digest(json.dumps(without)) == digest(SAMPLE)


def test_values_unknown_fields_and_array_order_change_digest():
    value = json.loads(SAMPLE)
    changed = json.loads(SAMPLE)
    changed["hourly"]["temperature_2m"][0] = -3.6
    extra = json.loads(SAMPLE)
    extra["note"] = "x"
    flipped = json.loads(SAMPLE)
    flipped["hourly"]["time"].reverse()
    base = digest(json.dumps(value))
    assert len({base, digest(json.dumps(changed)), digest(json.dumps(extra)), digest(json.dumps(flipped))}) == 4


def test_canonical_form_escapes_and_keeps_number_text():
    text = '{"b": 1.0, "a": "Zanøy\\n\\t\\u0001😀", "c": [1e-07, 10, null, true]}'
    assert canonical_document(text) == '{"a":"Zan\\u00f8y\\n\\t\\u0001\\ud83d\\ude00","b":1.0,"c":[1e-07,10,null,true]}'


def test_nested_volatile_field_is_kept():
    doc = json.loads(canonical_document('{"generationtime_ms": 1, "x": {"generationtime_ms": 2}}'))
    assert doc == {"x": {"generationtime_ms": 2}}


def test_not_an_object_gives_no_document():
    for text in ('{"a": 1', "[1, 2]", "null", "<html>503</html>", "", None):
        assert canonical_document(text) is None


def test_archived_bodies_reproduce_ledger_digests(data_root):
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT r.body, l.file_digest
            FROM read_parquet('{data_root}/sf0.01/raw_objects.parquet') r
            JOIN read_parquet('{data_root}/sf0.01/ingestion_log.parquet') l
              ON l.file_name = regexp_extract(r.object_key, '[^/]*$')"""
    ).fetchall()
    matched = sum(1 for body, d in rows if canonical_document(body) and digest(body) == d)
    # A few ledger entries describe an earlier body stored under the same name.
    assert matched >= 0.9 * len(rows) and matched > 0


def test_spark_digest_column_matches_python(spark):
    df = spark.createDataFrame([(SAMPLE,), ("{broken",)], "payload string")
    out = df.select(document_and_digest(F.col("payload")).alias("d")).select("d.*").collect()
    assert out[0]["file_digest"] == digest(SAMPLE)
    assert json.loads(out[0]["document"]) == {k: v for k, v in json.loads(SAMPLE).items() if k != "generationtime_ms"}
    assert out[1]["file_digest"] is None and out[1]["document"] is None


def test_only_whole_strict_objects_parse(spark):
    from hourvault.functions.documents import is_json_object, parse_hourly

    # Made-up bodies; only the first two are JSON objects.
    bodies = ['{"hourly": {"time": []}}', ' {"a": 1}\n', "{'a': 1}", '{"a": 1} more', "[1]", "", None]
    df = spark.createDataFrame([(n, body) for n, body in enumerate(bodies)], "n int, body string")
    found = df.where(is_json_object(parse_hourly(F.col("body"), ()))).collect()
    assert sorted(row.n for row in found) == [0, 1]


def test_only_whole_json_objects_count_as_documents(spark):
    from hourvault.functions.documents import canonical_document, is_json_object, parse_hourly

    # Deliberately damaged bodies, made up for the test.
    bodies = [
        '{"hourly":{"time":["a"]}}', "{}", ' {"a":1} \n', '{"hourly":[]}', '{"hourly":5}', '{"hourly":{"time":"n/a"}}',
        '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1}],[{"b":2}', '{"a":1}x}', '{"a":1},{"end_of_document":true}',
        "{'a':1}", '{"hourly":{"time":["a"', "[1]", '[{"a":1}]', "5", "null", "", None,
    ]
    df = spark.createDataFrame([(n, body) for n, body in enumerate(bodies)], "n int, body string")
    found = {row.n for row in df.where(is_json_object(parse_hourly(F.col("body")))).collect()}
    assert found == {n for n, body in enumerate(bodies) if canonical_document(body) is not None} == set(range(6))
