"""Run one job from the command line.

    python -m hourvault daily_min_max /data/forecasts --master "local[8]" --show 20
    python -m hourvault daily_min_max /data/forecasts --output /data/out/daily_min_max
    spark-submit --py-files hourvault.zip hourvault/__main__.py load_forecasts /data/forecasts

``hourly_run`` fetches the forecasts of the locations in ``location_config`` and adds the new ones
to a lasting lake. A scheduler calls it every hour with the same lake:

    python -m hourvault hourly_run /data/forecasts --lake /data/lake --url https://forecasts.example/v1

With a lake, ``ingest_run`` adds one hour of an existing fetch log to it, and ``curated_sql`` queries it:

    python -m hourvault ingest_run /data/forecasts --lake /data/lake --run-at 2026-03-02T06:00
    python -m hourvault curated_sql --lake /data/lake --sql "SELECT count(*) FROM weather_forecast"
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from hourvault import jobs
from hourvault.operators import acquire
from hourvault.plans import ingest
from hourvault.session import configure
from hourvault.sources import lake as lk
from hourvault.sources import tables

HOURLY_RUN = "hourly_run"


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def run_moment(text: str) -> dt.datetime:
    """A UTC moment from ISO text; other offsets are converted."""
    moment = dt.datetime.fromisoformat(text)
    return moment.astimezone(dt.timezone.utc) if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)


def main(argv=None) -> None:
    table = available_jobs()
    parser = argparse.ArgumentParser(prog="hourvault", description="Run one hourvault job.")
    parser.add_argument("job", choices=sorted([*table, HOURLY_RUN]))
    parser.add_argument("data_dir", nargs="?", help="folder holding {name}.parquet data sets")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--output", default=None, help="write the result as Parquet to this folder")
    lasting = parser.add_argument_group("lasting lake")
    lasting.add_argument("--lake", help="folder of the lake that keeps archive, ledger and curated table")
    lasting.add_argument("--url", help="address of the forecast service")
    lasting.add_argument("--run-at", type=run_moment, help="scheduled hour in UTC; unless given, the current hour, or the log's first")
    lasting.add_argument("--sql", help="text to run on the lake, whose table is weather_forecast")
    args = parser.parse_args(argv)
    if not args.data_dir and not (args.lake and args.sql):
        parser.error("only SQL on a lake goes without a data folder")
    if args.job == HOURLY_RUN and not (args.lake and args.url):
        parser.error(f"{HOURLY_RUN} needs --lake and --url")

    builder = SparkSession.builder.appName(f"hourvault-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = configure(builder.getOrCreate())
    if args.job == HOURLY_RUN:
        run_at = args.run_at or dt.datetime.now(dt.timezone.utc).replace(minute=0, second=0, microsecond=0)
        config = tables.location_config(spark, args.data_dir)
        result = ingest.hourly_run(spark, config, run_at, args.lake, acquire.http_transport(args.url))
    elif args.job == "ingest_run" and args.lake:
        fetches, ledger = tables.forecast_fetches(spark, args.data_dir), tables.ingestion_log(spark, args.data_dir)
        result = ingest.ingest_run(spark, fetches, ledger, args.lake, args.run_at)
    elif args.job == "curated_sql" and args.lake and args.sql:
        result = lk.lake_sql(spark, args.lake, args.sql)
    else:
        result = table[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
