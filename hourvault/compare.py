"""Order-insensitive comparison of a Spark result with rows computed by another engine."""

from __future__ import annotations

import datetime
import math

import pandas as pd

DATA_SETS = ("location_config", "forecast_fetches", "ingestion_log", "raw_objects", "weather_forecast", "observations")


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL with every data set of ``data_dir`` registered as a view of its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in DATA_SETS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "isoformat") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()
    if type(v).__name__ == "date":
        return datetime.datetime(v.year, v.month, v.day)
    if type(v).__name__ == "Decimal":
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def normalized(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in row) for row in df.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def differences(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Human-readable differences; empty when both hold the same multiset of rows."""
    problems: list[str] = []
    if list(actual.columns) != list(expected.columns):
        return [f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"]
    a, e = normalized(actual), normalized(expected)
    if len(a) != len(e):
        problems.append(f"row counts differ: {len(a)} vs {len(e)}")
        extra_a = [r for r in a if r not in e][:limit]
        extra_e = [r for r in e if r not in a][:limit]
        problems += [f"only actual: {r}" for r in extra_a] + [f"only expected: {r}" for r in extra_e]
        return problems
    for ra, re_ in zip(a, e):
        if not all(_close(x, y, tol) for x, y in zip(ra, re_)):
            problems.append(f"{ra} != {re_}")
            if len(problems) >= limit:
                break
    return problems
