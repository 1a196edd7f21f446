"""Reporting parameters of the ready-made jobs.

The jobs report on the May 2025 campaign month; pass other values to the
operators (or to the job functions) for another period.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2025, 5, 31)  # last day of the reporting period
LOOKBACK_DAYS = 30  # daily mart lookback: as_of - 30 .. (no upper bound)
ROAS_TARGET = 3.0
CTR_BENCHMARK = 0.02
KPI_DAYS = 7  # KPI summary and period-over-period window
PERIOD_START = dt.date(2025, 5, 1)
PERIOD_END = dt.date(2025, 5, 31)
REPORT_NOW = dt.datetime(2025, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)  # "now" of the recent-hourly list
RECENT_HOURS = 24
REFRESH_SINCE = dt.datetime(2025, 5, 25, 0, 0, 0, tzinfo=dt.timezone.utc)  # incremental refresh: ingested since
STATUS_SAMPLES = 30
MAX_BUDGET_CHANGE = 0.2  # share by which a reallocation may change a budget
