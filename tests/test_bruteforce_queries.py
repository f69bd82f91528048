"""Queries without reference SQL, checked against plain-Python versions over the same rows."""

import bisect
import collections
import datetime as dt
import json

import pytest

from hourvault import jobs
from hourvault.functions.documents import canonical_document, digest_text
from hourvault.sources import tables
from tests import brute_force

DATA = "sf0.01"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def rows(spark, data_root, request):
    d = f"{data_root}/{request.param}"
    fetches = [r.asDict() for r in tables.forecast_fetches(spark, d).collect()]
    ledger = [r.asDict() for r in tables.ingestion_log(spark, d).collect()]
    return d, fetches, ledger


def _successful(fetches):
    seen = {}
    for f in fetches:
        seen.setdefault(f["fetch_id"], f)
    out = []
    for f in seen.values():
        doc = canonical_document(f["payload"])
        if f["http_status"] == 200 and doc is not None:
            out.append((f["run_at"], f["location_name"], digest_text(doc)))
    return out


def test_shared_payload_locations(spark, rows):
    d, fetches, _ = rows
    by_run_digest = collections.defaultdict(set)
    for run, loc, digest in _successful(fetches):
        by_run_digest[(run, digest)].add(loc)
    runs = collections.defaultdict(set)
    for (run, _), locs in by_run_digest.items():
        for a in locs:
            for b in locs:
                if a < b:
                    runs[(a, b)].add(run)
    expected = {k: len(v) for k, v in runs.items()}
    got = {(r["location_a"], r["location_b"]): r["n_runs"] for r in jobs.shared_payload_locations(spark, d).collect()}
    assert got == expected


def test_grid_cell_groups(spark, rows):
    d, fetches, _ = rows
    parent = {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_digest = collections.defaultdict(set)
    for _, loc, digest in _successful(fetches):
        parent.setdefault(loc, loc)
        by_digest[digest].add(loc)
    for locs in by_digest.values():
        first, *others = sorted(locs)
        for o in others:
            ra, rb = find(first), find(o)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for loc in parent:
        members[find(loc)].append(loc)
    expected = {loc: (min(group), len(group)) for group in members.values() for loc in group}
    got = {r["location_name"]: (r["group_name"], r["group_size"]) for r in jobs.grid_cell_groups(spark, d).collect()}
    assert got == expected


def test_approx_distinct_digests_within_five_percent(spark, rows):
    d, fetches, _ = rows
    exact = collections.defaultdict(set)
    for _, loc, digest in _successful(fetches):
        exact[loc].add(digest)
    got = {r["location_name"]: r["distinct_documents"] for r in jobs.approx_distinct_digests(spark, d).collect()}
    assert set(got) == set(exact)
    for loc, digests in exact.items():
        assert abs(got[loc] - len(digests)) <= 0.05 * len(digests)


def test_approx_quantiles_rank_error(spark, data_root):
    d = f"{data_root}/{DATA}"
    values = collections.defaultdict(list)
    for r in tables.weather_forecast(spark, d).collect():
        if r["temperature_2m_celsius"] is not None and r["location_name"] != "":
            values[r["location_name"]].append(r["temperature_2m_celsius"])
    got = {r["location_name"]: r for r in jobs.approx_temperature_quantiles(spark, d).collect()}
    assert set(got) == set(values)
    for loc, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = got[loc][col]
            assert v in vs
            lo, hi = bisect.bisect_left(vs, v), bisect.bisect_right(vs, v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_status_rollups_and_manifest(spark, rows):
    d, fetches, ledger = rows
    status = brute_force.classify(fetches, ledger)
    info = {f["fetch_id"]: f for f in fetches}
    per_run = collections.Counter((info[k]["run_at"], s) for k, (s, _) in status.items())
    routes = {r["run_at"]: r for r in jobs.route_outcomes(spark, d).collect()}
    for run, r in routes.items():
        for s in ("new", "duplicate", "conflict", "failed"):
            assert r[f"n_{s}"] == per_run[(run, s)]
        assert r["load_runs"] == (per_run[(run, "new")] > 0)
    manifest = {r["run_at"]: r for r in jobs.batch_manifest(spark, d).collect()}
    for run, r in manifest.items():
        keys = r["object_keys"].split(",")
        assert keys == sorted(keys) and len(keys) == r["n_objects"] == per_run[(run, "new")]
    assert set(manifest) == {run for (run, s), n in per_run.items() if s == "new" and n}
    by_loc = collections.Counter((info[k]["location_name"], s) for k, (s, _) in status.items())
    for r in jobs.status_by_location(spark, d).collect():
        assert r["n_new"] == by_loc[(r["location_name"], "new")]
        assert r["n_failed"] == by_loc[(r["location_name"], "failed")]


def test_newness_and_ledger_after_runs(spark, rows):
    d, fetches, ledger = rows
    seen = {}
    for f in fetches:
        seen.setdefault(f["fetch_id"], f)
    expected = {}
    for fid, f in seen.items():
        doc = canonical_document(f["payload"])
        if doc is None:
            continue
        digest = digest_text(doc)
        expected[fid] = any(
            r["file_digest"] == digest and r["meta_created_at"] >= f["requested_at"] - dt.timedelta(hours=24) for r in ledger
        )
    got = {r["fetch_id"]: r["is_duplicate"] for r in jobs.newness_filter(spark, d).collect()}
    assert got == expected
    status = brute_force.classify(fetches, ledger)
    new = {k for k, (s, _) in status.items() if s == "new"}
    after = jobs.ledger_after_runs(spark, d).collect()
    assert len(after) == len(ledger) + len(new)
    names = [r["file_name"] for r in after]
    digests = [r["file_digest"] for r in after]
    assert len(set(names)) == len(names) and len(set(digests)) == len(digests)


def test_raw_archive_stores_digest_preserving_documents(spark, rows):
    d, fetches, ledger = rows
    status = brute_force.classify(fetches, ledger)
    expected = sorted(dg for s, dg in status.values() if s == "new")
    got = jobs.raw_archive(spark, d).collect()
    assert sorted(r["file_digest"] for r in got) == expected
    stored = json.loads(jobs.strip_volatile(spark, d).first()["document"])
    assert "generationtime_ms" not in stored
