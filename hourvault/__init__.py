"""hourvault: ingest, curate and analyse hourly weather forecasts with PySpark."""
