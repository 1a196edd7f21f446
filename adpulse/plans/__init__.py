"""Ready-made jobs. Each takes ``(spark, base)``, the folder holding the landed
tables (``raw_ad_events.parquet``, ``ad_messages.parquet``, ``campaigns.parquet``,
``query_progress.parquet``, ``stream_status.parquet``), and returns a DataFrame.
Reporting parameters come from ``settings``."""
