"""DuckDB reference SQL for the queries whose result plain SQL can state.

Each ``operators/sql/{query}.sql`` computes a query's expected rows over the data sets
registered as views under their own names. The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


# Queries whose final result is, by design, another query's result.
SAME_RESULT = {
    "incremental_load": "load_forecasts",
    "streaming_latest_forecast": "latest_forecast",
}


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    folder = resources.files("hourvault.operators") / "sql"
    texts = {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
    texts.update({name: texts[same] for name, same in SAME_RESULT.items()})
    return texts
