"""DataFrame -> DataFrame transforms: staging, marts, event-time windows, reports,
data checks, producer routing and pricing, and stream-health monitoring.
``duckdb_sql`` states many of the same results as DuckDB SQL for cross-checks."""
