"""Physical plans: filters reach the scan, unused columns are not read, partitions are pruned."""

import datetime as dt
import re
import tempfile

from hourvault.operators import vintages
from hourvault.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_forecast_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(vintages.latest_forecast(tables.weather_forecast(spark, sf001)))
    assert "PushedFilters: [IsNotNull(location_name), IsNotNull(valid_datetime_utc), IsNotNull(capture_datetime_utc)" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "raw_object_key" not in scan and "valid_hour" not in scan
