"""Jobs without a fixed expected result still run on the data sets and keep their columns."""

from hourvault import jobs
from hourvault.schemas import ALL_VARIABLE_COLUMNS


def test_normalize_names_returns_curated_names(spark, data_root):
    df = jobs.normalize_names(spark, f"{data_root}/sf0.001")
    assert df.columns == list(ALL_VARIABLE_COLUMNS)
    assert df.count() > 0


def test_curated_sql_runs_over_registered_table(spark, data_root):
    df = jobs.curated_sql(spark, f"{data_root}/sf0.001")
    assert df.columns == ["location_name", "valid_year", "valid_month", "rows", "vintages", "mean_temp"]
    total = spark.read.parquet(f"{data_root}/sf0.001/weather_forecast.parquet").where("valid_year IS NOT NULL").count()
    assert sum(r["rows"] for r in df.collect()) == total
