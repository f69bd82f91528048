"""Plain-Python reference of the run-by-run ledger rules, one attempt at a time."""

from __future__ import annotations

import datetime as dt

from hourvault.functions.documents import canonical_document, digest_text

LOOKBACK = dt.timedelta(hours=24)


def file_name(location, requested_at):
    return f"openmeteo-16day-hourly-forecast_{location}_{requested_at:%Y%m%d%H%M}.json"


def classify(fetches: list[dict], ledger: list[dict]) -> dict[int, tuple[str, str | None]]:
    """fetch_id -> (status, digest) replaying runs in order against a growing ledger."""
    seen = {}
    for f in fetches:
        seen.setdefault(f["fetch_id"], f)
    log = [(r["file_name"], r["file_digest"], r["meta_created_at"]) for r in ledger]
    out = {}
    for run in sorted({f["run_at"] for f in seen.values()}):
        ok = []
        for f in seen.values():
            if f["run_at"] != run:
                continue
            doc = canonical_document(f["payload"])
            if f["http_status"] != 200 or doc is None:
                out[f["fetch_id"]] = ("failed", None)
                continue
            minute = f["requested_at"].replace(second=0, microsecond=0)
            ok.append((minute, file_name(f["location_name"], f["requested_at"]), f["requested_at"], f["fetch_id"], digest_text(doc)))
        ok.sort()
        names = {n for n, _, _ in log}
        digests = {d for _, d, _ in log}
        accepted = []
        for _, name, requested, fid, digest in ok:
            if any(d == digest and created >= requested - LOOKBACK for _, d, created in log):
                status = "duplicate"
            elif name in names or digest in digests or any(n == name or d == digest for n, d, _ in accepted):
                status = "conflict"
            else:
                status = "new"
                accepted.append((name, digest, requested))
            out[fid] = (status, digest)
        log += accepted
    return out


def uniqueness(fetches: list[dict], ledger: list[dict]) -> dict[int, bool]:
    """fetch_id -> accepted, first come first served over all attempts, no time window."""
    seen = {}
    for f in fetches:
        seen.setdefault(f["fetch_id"], f)
    names = {r["file_name"] for r in ledger}
    digests = {r["file_digest"] for r in ledger}
    rows = []
    for f in seen.values():
        doc = canonical_document(f["payload"])
        if doc is None:
            continue
        minute = f["requested_at"].replace(second=0, microsecond=0)
        rows.append((minute, file_name(f["location_name"], f["requested_at"]), f["requested_at"], f["fetch_id"], digest_text(doc)))
    out = {}
    for _, name, _, fid, digest in sorted(rows):
        ok = name not in names and digest not in digests
        if ok:
            names.add(name)
            digests.add(digest)
        out[fid] = ok
    return out
