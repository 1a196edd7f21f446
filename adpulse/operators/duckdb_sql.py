"""The same results stated as DuckDB SQL over the landed tables, for cross-checking.

Each constant is one SELECT over views named like the tables (``raw_ad_events``,
``campaigns``, ``query_progress``, ``stream_status``). They are written
independently of the Spark code: DuckDB divides decimals as doubles, so rounded
ratios are computed in integer millionths, ``(2*N*10^dp + D) // (2*D)``, which
rounds half away from zero exactly. Dates and hours are taken in UTC.
"""

from __future__ import annotations

# White space that staging trims: ASCII and Unicode spaces plus separator controls.
_WS = r"[\s\pZ\x{0B}\x{85}\x{1c}-\x{1f}]"


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _micro(x: str) -> str:
    return f"CAST(CAST(({x}) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"


def _round_ratio(n: str, d: str, dp: int) -> str:
    """Exact ``n / d`` rounded half away from zero to ``dp`` places; NULL when ``d`` is 0 or NULL."""
    nm, dm = _micro(n), _micro(d)
    scale = 10**dp
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL "
        f"ELSE (CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -1 ELSE 1 END) * "
        f"CAST((2 * abs({nm}) * {scale} + abs({dm})) // (2 * abs({dm})) AS DOUBLE) / {scale} END)"
    )


def _money(x: str) -> str:
    return f"TRY_CAST({x} AS DECIMAL(18,6))"


def _round_money(x: str, dp: int = 2) -> str:
    """Round an exact decimal to ``dp`` places half away from zero, as double."""
    return _round_ratio(x, "1", dp)


_TIES = ", ".join(
    f'"{c}" DESC NULLS LAST'
    for c in (
        "kafka_timestamp", "event_type", "timestamp", "campaign_id", "campaign_name", "platform",
        "ad_format", "country", "device", "impressions", "clicks", "conversions", "spend_usd",
        "revenue_usd", "cpm", "cpc", "roas", "kafka_key", "event_ts", "date_partition",
    )
)

_STRICT_TS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"

STAGED_CTE = f"""
valid AS (
  SELECT * FROM raw_ad_events
  WHERE event_id IS NOT NULL AND platform IS NOT NULL
    AND event_type IN ('impression', 'click', 'conversion')
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY event_id ORDER BY ingested_at DESC, topic DESC, "partition" DESC, "offset" DESC,
      {_TIES}) AS rn
  FROM valid
),
parsed AS (
  SELECT *, CASE WHEN regexp_matches("timestamp", '{_STRICT_TS}')
                 THEN timezone('UTC', TRY_CAST("timestamp" AS TIMESTAMPTZ)) END AS ts_utc
  FROM ranked WHERE rn = 1
),
staged AS (
  SELECT event_id, event_type, ts_utc, ingested_at, date_partition, campaign_id, campaign_name,
    lower({_trim('platform')}) AS platform,
    lower({_trim('ad_format')}) AS ad_format,
    upper({_trim('country')}) AS country,
    lower({_trim('device')}) AS device,
    coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
    coalesce(conversions, 0) AS conversions,
    coalesce(spend_usd, 0.0) AS spend_usd, coalesce(revenue_usd, 0.0) AS revenue_usd,
    coalesce(cpm, 0.0) AS cpm, coalesce(cpc, 0.0) AS cpc, coalesce(roas, 0.0) AS roas,
    CAST(ts_utc AS DATE) AS event_date, CAST(hour(ts_utc) AS INTEGER) AS event_hour
  FROM parsed
)"""

STAGE_AD_EVENTS_SQL = f"""
WITH {STAGED_CTE}
SELECT event_id, event_type, timezone('UTC', ts_utc) AS event_ts, ingested_at, date_partition,
  campaign_id, campaign_name, platform, ad_format, country, device,
  impressions, clicks, conversions, spend_usd, revenue_usd, cpm, cpc, roas, event_date, event_hour
FROM staged
"""


def _daily_cte(as_of: str = "2025-05-31", days: int = 30, target: float = 3.0) -> str:
    return f"""
daily_sums AS (
  SELECT event_date, platform, campaign_id, campaign_name, country, device, ad_format,
    CAST(sum(impressions) AS BIGINT) AS i, CAST(sum(clicks) AS BIGINT) AS c,
    CAST(sum(conversions) AS BIGINT) AS v,
    sum({_money('spend_usd')}) AS s, sum({_money('revenue_usd')}) AS r,
    CAST(count(*) AS BIGINT) AS n
  FROM staged
  WHERE event_date >= DATE '{as_of}' - INTERVAL {days} DAY
  GROUP BY ALL
),
daily AS (
  SELECT event_date, platform, campaign_id, campaign_name, country, device, ad_format,
    i AS total_impressions, c AS total_clicks, v AS total_conversions,
    {_round_money('s')} AS total_spend_usd, {_round_money('r')} AS total_revenue_usd,
    {_round_ratio('c', 'i', 4)} AS ctr, {_round_ratio('v', 'c', 4)} AS cvr,
    {_round_ratio('r', 's', 4)} AS roas, {_round_ratio('s * 1000', 'i', 4)} AS cpm,
    {_round_ratio('s', 'c', 4)} AS cpc, {_round_ratio('s', 'v', 4)} AS cpa,
    {_round_ratio('r', 's', 4)} >= {target} AS meets_roas_target,
    n AS event_count
  FROM daily_sums
)"""


DAILY_CTE = _daily_cte()

CAMPAIGN_PERFORMANCE_DAILY_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE}
SELECT *, current_timestamp AS built_at FROM daily
"""

FUNNEL_CTE = f"""
funnel_sums AS (
  SELECT event_date, platform, campaign_id, campaign_name,
    CAST(coalesce(sum(CASE WHEN event_type = 'impression' THEN impressions END), 0) AS BIGINT) AS i,
    CAST(coalesce(sum(CASE WHEN event_type = 'click' THEN clicks END), 0) AS BIGINT) AS c,
    CAST(coalesce(sum(CASE WHEN event_type = 'conversion' THEN conversions END), 0) AS BIGINT) AS v
  FROM staged GROUP BY ALL
),
funnel AS (
  SELECT event_date, platform, campaign_id, campaign_name,
    i AS impressions, c AS clicks, v AS conversions,
    {_round_ratio('c', 'i', 4)} AS impression_to_click_rate,
    {_round_ratio('v', 'c', 4)} AS click_to_conversion_rate,
    {_round_ratio('v', 'i', 6)} AS overall_conversion_rate,
    i - c AS dropped_at_impression, c - v AS dropped_at_click,
    {_round_ratio('i - c', 'i', 4)} AS pct_dropped_at_impression,
    {_round_ratio('c - v', 'c', 4)} AS pct_dropped_at_click
  FROM funnel_sums
)"""

FUNNEL_ANALYSIS_SQL = f"""
WITH {STAGED_CTE}, {FUNNEL_CTE}
SELECT *, current_timestamp AS built_at FROM funnel
"""

_WINDOW_ROWS = """
timed AS (SELECT *, timezone('UTC', event_ts) AS ts_utc FROM raw_ad_events WHERE event_ts IS NOT NULL),
slid AS (
  SELECT t.*, time_bucket(INTERVAL 5 MINUTE, t.ts_utc) - k * INTERVAL 5 MINUTE AS ws
  FROM timed t, range(12) AS g(k)
)"""

BACKFILL_HOURLY_CAMPAIGN_METRICS_SQL = f"""
WITH {_WINDOW_ROWS},
sums AS (
  SELECT ws, platform, campaign_id, campaign_name, country, device,
    CAST(sum(impressions) AS BIGINT) AS i, CAST(sum(clicks) AS BIGINT) AS c,
    CAST(sum(conversions) AS BIGINT) AS v,
    CAST(sum({_money('spend_usd')}) AS DOUBLE) AS s, CAST(sum({_money('revenue_usd')}) AS DOUBLE) AS r,
    CAST(avg({_money('cpm')}) AS DOUBLE) AS avg_cpm, CAST(avg({_money('cpc')}) AS DOUBLE) AS avg_cpc,
    CAST(count(*) AS BIGINT) AS n
  FROM slid GROUP BY ALL
)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end,
  platform, campaign_id, campaign_name, country, device,
  i AS total_impressions, c AS total_clicks, v AS total_conversions,
  s AS total_spend_usd, r AS total_revenue_usd, avg_cpm, avg_cpc,
  CASE WHEN s > 0 THEN r / s ELSE 0.0 END AS roas,
  CASE WHEN i > 0 THEN c / i ELSE 0.0 END AS ctr,
  CASE WHEN c > 0 THEN v / c ELSE 0.0 END AS cvr,
  n AS event_count
FROM sums
"""

BACKFILL_FUNNEL_STAGE_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', event_ts)) AS window_start,
  campaign_id, platform, event_type, CAST(count(event_id) AS BIGINT) AS event_count
FROM raw_ad_events WHERE event_ts IS NOT NULL
GROUP BY ALL
"""

NEGATIVE_SPEND_ROWS_SQL = """
SELECT topic, "partition", "offset", event_id, event_type, campaign_id, spend_usd
FROM raw_ad_events WHERE spend_usd < 0
"""

DUPLICATE_EVENT_IDS_SQL = """
SELECT event_id, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT topic) AS BIGINT) AS n_topics,
  CAST(count(DISTINCT (topic, "partition", "offset")) AS BIGINT) AS n_positions,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_ad_events WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) > 1
"""

UNACCEPTED_VALUES_SQL = """
SELECT 'event_type' AS column_name, event_type AS value, CAST(count(*) AS BIGINT) AS row_count
FROM raw_ad_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('impression', 'click', 'conversion')
GROUP BY event_type
UNION ALL
SELECT 'platform', platform, CAST(count(*) AS BIGINT)
FROM raw_ad_events
WHERE platform IS NOT NULL AND platform NOT IN ('meta', 'google', 'tiktok', 'snapchat', 'pinterest')
GROUP BY platform
"""

NULL_REQUIRED_FIELDS_SQL = """
SELECT column_name, topic, "partition", "offset", event_id, ingested_at FROM (
  SELECT 'event_id' AS column_name, * FROM raw_ad_events WHERE event_id IS NULL
  UNION ALL SELECT 'event_type', * FROM raw_ad_events WHERE event_type IS NULL
  UNION ALL SELECT 'platform', * FROM raw_ad_events WHERE platform IS NULL
  UNION ALL SELECT 'spend_usd', * FROM raw_ad_events WHERE spend_usd IS NULL
)
"""

REPLAYED_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT ingested_at) AS BIGINT) AS n_ingest_times,
  count(DISTINCT r) = 1 AS identical
FROM (SELECT topic, "partition", "offset", ingested_at, raw_ad_events AS r FROM raw_ad_events)
GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

MEASURE_SUMS_BY_TYPE_SQL = f"""
SELECT topic, event_type, CAST(count(*) AS BIGINT) AS "rows",
  CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
  CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
  CAST(coalesce(sum(conversions), 0) AS BIGINT) AS conversions,
  CAST(coalesce(sum({_money("CASE WHEN isnan(spend_usd) THEN 0 ELSE coalesce(spend_usd, 0) END")}), 0) AS DOUBLE) AS spend_usd,
  CAST(coalesce(sum({_money("CASE WHEN isnan(revenue_usd) THEN 0 ELSE coalesce(revenue_usd, 0) END")}), 0) AS DOUBLE) AS revenue_usd
FROM raw_ad_events GROUP BY ALL
"""

CLASSIFY_STREAM_HEALTH_SQL = """
SELECT sampled_at, query_name, spark_status, kafka_lag, events_per_second, write_latency_ms, last_batch_ts,
  (spark_status = 'running') AND (kafka_lag < 500) AS healthy,
  kafka_lag > 200 AS lag_warning,
  CASE WHEN events_per_second IS NULL THEN NULL WHEN events_per_second > 25 THEN 'green'
       WHEN events_per_second > 15 THEN 'amber' ELSE 'red' END AS rate_band
FROM stream_status
"""

QUERY_RUN_HISTORY_SQL = """
SELECT query_id, run_id, min(query_name) AS query_name,
  min(logged_at) FILTER (WHERE event_kind = 'started') AS started_at,
  min(logged_at) FILTER (WHERE event_kind = 'terminated') AS ended_at,
  CASE WHEN count(*) FILTER (WHERE event_kind = 'terminated') = 0 THEN 'running'
       WHEN count(*) FILTER (WHERE event_kind = 'terminated' AND exception IS NOT NULL) > 0 THEN 'error'
       ELSE 'stopped' END AS state,
  CAST(count(DISTINCT batch_id) FILTER (WHERE event_kind = 'progress') AS BIGINT) AS batches,
  min(batch_id) FILTER (WHERE event_kind = 'progress') AS first_batch_id,
  max(batch_id) FILTER (WHERE event_kind = 'progress') AS last_batch_id,
  arg_min(split_part(exception, chr(10), 1), logged_at) FILTER (WHERE event_kind = 'terminated' AND exception IS NOT NULL) AS error_line
FROM query_progress GROUP BY query_id, run_id
"""

REPRICE_EVENTS_SQL = f"""
SELECT topic, "partition", "offset", event_id, event_type, spend_usd, p AS priced_spend_usd,
  CASE WHEN event_type = 'conversion' AND cpc IS NOT NULL AND revenue_usd IS NOT NULL
       THEN {_round_ratio("TRY_CAST(revenue_usd AS DECIMAL(18,6))", "greatest(TRY_CAST(cpc AS DECIMAL(18,6)), 0.001)", 4)} END AS priced_roas,
  abs(p - spend_usd) <= 1e-9 AS spend_matches
FROM (
  SELECT *, CASE WHEN event_type = 'impression'
                 THEN {_round_ratio("impressions * TRY_CAST(cpm AS DECIMAL(18,6))", "1000", 6)}
                 WHEN event_type IN ('click', 'conversion') THEN cpc END AS p
  FROM raw_ad_events
)
"""

PLATFORM_ROAS_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE},
p AS (
  SELECT platform, CAST(sum({_money('total_spend_usd')}) AS DOUBLE) AS spend,
    CAST(sum({_money('total_revenue_usd')}) AS DOUBLE) AS revenue, CAST(count(*) AS BIGINT) AS row_count
  FROM daily GROUP BY platform
)
SELECT platform, spend, revenue, CASE WHEN spend > 0 THEN revenue / spend ELSE 0.0 END AS roas, row_count,
  CASE WHEN spend > 0 THEN revenue / spend ELSE 0.0 END >= 3.0 AS above_target
FROM p
"""

ROAS_TREND_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE},
d AS (
  SELECT event_date,
    sum({_money('total_spend_usd')}) AS s_all, sum({_money('total_revenue_usd')}) AS r_all,
    {", ".join(f"sum({_money('total_spend_usd')}) FILTER (WHERE platform = '{p}') AS s_{p}, sum({_money('total_revenue_usd')}) FILTER (WHERE platform = '{p}') AS r_{p}" for p in ("meta", "google", "tiktok", "snapchat", "pinterest"))}
  FROM daily GROUP BY event_date
)
SELECT event_date,
  {", ".join(f"CASE WHEN s_{p} > 0 THEN {_round_ratio(f'coalesce(r_{p}, 0)', f's_{p}', 3)} ELSE 0.0 END AS roas_{p}" for p in ("all", "meta", "google", "tiktok", "snapchat", "pinterest"))}
FROM d
"""

FUNNEL_TOTALS_SQL = f"""
WITH {STAGED_CTE}, {FUNNEL_CTE},
t AS (
  SELECT CAST(coalesce(sum(impressions), 0) AS BIGINT) AS i, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS c,
    CAST(coalesce(sum(conversions), 0) AS BIGINT) AS v FROM funnel
)
SELECT i AS impressions, c AS clicks, v AS conversions,
  CASE WHEN i > 0 THEN c / i ELSE 0.0 END AS ctr,
  CASE WHEN c > 0 THEN v / c ELSE 0.0 END AS cvr,
  CASE WHEN i > 0 THEN v / i ELSE 0.0 END AS overall_rate
FROM t
"""

BUDGET_UTILIZATION_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE},
per_day AS (
  SELECT campaign_id, event_date, sum({_money('total_spend_usd')}) AS s FROM daily
  WHERE event_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31' GROUP BY ALL
),
cum AS (
  SELECT *, sum(s) OVER (PARTITION BY campaign_id ORDER BY event_date ROWS UNBOUNDED PRECEDING) AS cs FROM per_day
)
SELECT c.campaign_id, c.event_date, CAST(c.s AS DOUBLE) AS spend, CAST(c.cs AS DOUBLE) AS cumulative_spend,
  b.budget_usd, CAST({_money('b.budget_usd')} - c.cs AS DOUBLE) AS remaining_usd,
  {_round_ratio('c.cs', _money('b.budget_usd'), 4)} AS utilization,
  c.cs > {_money('b.budget_usd')} AS over_budget
FROM cum c LEFT JOIN campaigns b ON b.campaign_id = c.campaign_id
"""


def _m(x: str) -> str:
    return _money(x)


_KPI_WINDOWS = """
f AS (SELECT * FROM daily WHERE event_date >= DATE '2025-05-31' - INTERVAL 7 DAY),
fp AS (SELECT platform, sum(TRY_CAST(total_revenue_usd AS DECIMAL(18,6))) AS r FROM f GROUP BY platform),
ft AS (
  SELECT coalesce(sum(TRY_CAST(total_spend_usd AS DECIMAL(18,6))), 0) AS s,
    coalesce(sum(TRY_CAST(total_revenue_usd AS DECIMAL(18,6))), 0) AS r,
    CAST(coalesce(sum(total_impressions), 0) AS BIGINT) AS i, CAST(coalesce(sum(total_clicks), 0) AS BIGINT) AS c,
    CAST(coalesce(sum(total_conversions), 0) AS BIGINT) AS v
  FROM f
),
pc AS (
  SELECT
    sum(TRY_CAST(total_spend_usd AS DECIMAL(18,6))) FILTER (WHERE event_date BETWEEN DATE '2025-05-25' AND DATE '2025-05-31') AS cs,
    sum(TRY_CAST(total_spend_usd AS DECIMAL(18,6))) FILTER (WHERE event_date BETWEEN DATE '2025-05-18' AND DATE '2025-05-24') AS ps,
    sum(TRY_CAST(total_revenue_usd AS DECIMAL(18,6))) FILTER (WHERE event_date BETWEEN DATE '2025-05-25' AND DATE '2025-05-31') AS cr,
    sum(TRY_CAST(total_revenue_usd AS DECIMAL(18,6))) FILTER (WHERE event_date BETWEEN DATE '2025-05-18' AND DATE '2025-05-24') AS pr
  FROM daily
)"""

_KPI_SUMMARY_COLUMNS = f"""
  {_round_money('ft.s')} AS total_spend, {_round_money('ft.r')} AS total_revenue,
  {_round_ratio('ft.r', 'greatest(ft.s, 0.001)', 3)} AS overall_roas,
  {_round_ratio('ft.c', 'greatest(ft.i, 1)', 4)} AS avg_ctr,
  {_round_ratio('ft.v', 'greatest(ft.c, 1)', 4)} AS avg_cvr,
  ft.i AS total_impressions, ft.c AS total_clicks, ft.v AS total_conversions,
  coalesce((SELECT platform FROM fp ORDER BY r DESC, platform ASC LIMIT 1), 'meta') AS top_platform"""

_KPI_CHANGE_COLUMNS = f"""
  {_round_ratio('(pc.cs - pc.ps) * 100', 'pc.ps', 1)} AS spend_change_pct,
  {_round_ratio('(pc.cr - pc.pr) * 100', 'pc.pr', 1)} AS revenue_change_pct,
  CASE WHEN pc.cs = 0 THEN NULL ELSE {_round_ratio('(pc.cr * pc.ps - pc.pr * pc.cs) * 100', 'pc.pr * pc.cs', 1)} END AS roas_change_pct"""

KPI_SUMMARY_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE}, {_KPI_WINDOWS}
SELECT {_KPI_SUMMARY_COLUMNS} FROM ft
"""

KPI_PERIOD_CHANGE_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE}, {_KPI_WINDOWS}
SELECT {_KPI_CHANGE_COLUMNS} FROM pc
"""

KPI_OVERVIEW_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE}, {_KPI_WINDOWS}
SELECT {_KPI_SUMMARY_COLUMNS}, {_KPI_CHANGE_COLUMNS} FROM ft, pc
"""

TOP_PLATFORM_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE},
p AS (SELECT platform, sum({_m('total_revenue_usd')}) AS r FROM daily GROUP BY platform)
SELECT coalesce((SELECT platform FROM p ORDER BY r DESC, platform ASC LIMIT 1), 'meta') AS top_platform,
  coalesce((SELECT CAST(r AS DOUBLE) FROM p ORDER BY r DESC, platform ASC LIMIT 1), 0.0) AS revenue
"""

_CAMPAIGN_TOTALS_CTE = f"""
ranked_rows AS (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY event_date DESC, total_spend_usd DESC,
    platform ASC NULLS LAST, campaign_name ASC NULLS LAST, country ASC NULLS LAST, device ASC NULLS LAST,
    ad_format ASC NULLS LAST) AS rn
  FROM daily
),
sums AS (
  SELECT campaign_id, CAST(sum(total_impressions) AS BIGINT) AS i, CAST(sum(total_clicks) AS BIGINT) AS c,
    CAST(sum(total_conversions) AS BIGINT) AS v,
    CAST(sum({_m('total_spend_usd')}) AS DOUBLE) AS s, CAST(sum({_m('total_revenue_usd')}) AS DOUBLE) AS r
  FROM daily GROUP BY campaign_id
),
totals AS (
  SELECT s.campaign_id, f.campaign_name, f.platform, i AS total_impressions, c AS total_clicks,
    v AS total_conversions, s AS total_spend_usd, r AS total_revenue_usd,
    c / greatest(i, 1) AS ctr, v / greatest(c, 1) AS cvr, r / greatest(s, 1.0) AS roas,
    s / greatest(c, 1) AS cpc, s / greatest(v, 1) AS cpa,
    r / greatest(s, 1.0) >= 3.0 AS meets_roas_target,
    CASE WHEN r / greatest(s, 1.0) >= 3.0 THEN 'On Target' ELSE 'Below Target' END AS status
  FROM sums s JOIN ranked_rows f ON s.campaign_id IS NOT DISTINCT FROM f.campaign_id AND f.rn = 1
)"""

CAMPAIGN_TOTALS_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE}, {_CAMPAIGN_TOTALS_CTE}
SELECT * FROM totals
"""

TOP_CAMPAIGNS_BY_ROAS_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE}, {_CAMPAIGN_TOTALS_CTE}
SELECT *, CAST(row_number() OVER (ORDER BY roas DESC NULLS LAST, campaign_id ASC NULLS LAST) AS INTEGER) AS rank
FROM totals ORDER BY roas DESC NULLS LAST, campaign_id ASC NULLS LAST LIMIT 3
"""

BOTTOM_CAMPAIGNS_BY_ROAS_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE}, {_CAMPAIGN_TOTALS_CTE}
SELECT *, CAST(row_number() OVER (ORDER BY roas ASC NULLS LAST, campaign_id DESC NULLS LAST) AS INTEGER) AS rank
FROM totals ORDER BY roas ASC NULLS LAST, campaign_id DESC NULLS LAST LIMIT 2
"""

CAMPAIGNS_RANKED_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE}, {_CAMPAIGN_TOTALS_CTE}
SELECT *, CAST(row_number() OVER (ORDER BY total_spend_usd DESC NULLS LAST, campaign_id ASC NULLS LAST) AS INTEGER) AS position
FROM totals
"""

SEARCH_CAMPAIGNS_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE}, {_CAMPAIGN_TOTALS_CTE}
SELECT * FROM totals
WHERE coalesce(contains(lower(campaign_name), 'meta'), false) OR coalesce(contains(lower(platform), 'meta'), false)
"""

RECENT_CAMPAIGNS_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE}
SELECT *, CAST(row_number() OVER (ORDER BY event_date DESC NULLS LAST, total_spend_usd DESC NULLS LAST,
  platform ASC NULLS LAST, campaign_id ASC NULLS LAST, campaign_name ASC NULLS LAST, country ASC NULLS LAST,
  device ASC NULLS LAST, ad_format ASC NULLS LAST) AS INTEGER) AS position
FROM daily WHERE event_date >= DATE '2025-05-31' - INTERVAL 30 DAY
ORDER BY position LIMIT 5000
"""

RECENT_HOURLY_SQL = f"""
WITH h AS ({BACKFILL_HOURLY_CAMPAIGN_METRICS_SQL})
SELECT *, CAST(row_number() OVER (ORDER BY window_start DESC NULLS LAST, platform ASC NULLS LAST,
  campaign_id ASC NULLS LAST, campaign_name ASC NULLS LAST, country ASC NULLS LAST, device ASC NULLS LAST)
  AS INTEGER) AS position
FROM h WHERE window_start >= TIMESTAMP '2025-06-01 00:00:00' - INTERVAL 24 HOUR
ORDER BY position LIMIT 1000
"""

FUNNEL_PREVIEW_SQL = f"""
WITH {STAGED_CTE}, {FUNNEL_CTE},
top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY impressions DESC NULLS LAST, event_date DESC NULLS LAST,
    platform ASC NULLS LAST, campaign_id ASC NULLS LAST, campaign_name ASC NULLS LAST) AS INTEGER) AS position
  FROM funnel
)
SELECT position, event_date, platform, campaign_id,
  CASE WHEN length(campaign_name) > 22 THEN substr(campaign_name, 1, 22) || '…' ELSE campaign_name END AS name,
  impressions, clicks, conversions, impression_to_click_rate AS ctr, click_to_conversion_rate AS cvr,
  pct_dropped_at_impression AS drop_impr, pct_dropped_at_click AS drop_click
FROM top WHERE position <= 5
"""

SPEND_BY_PLATFORM_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE},
p AS (SELECT platform, sum({_m('total_spend_usd')}) AS s, sum({_m('total_revenue_usd')}) AS r FROM daily GROUP BY platform),
t AS (SELECT *, sum(s) OVER () AS total FROM p)
SELECT platform,
  CASE platform WHEN 'meta' THEN 'Meta' WHEN 'google' THEN 'Google' WHEN 'tiktok' THEN 'TikTok'
    WHEN 'snapchat' THEN 'Snapchat' WHEN 'pinterest' THEN 'Pinterest' ELSE platform END AS display_name,
  CAST(s AS DOUBLE) AS spend, CAST(r AS DOUBLE) AS revenue,
  {_round_ratio('r', 'greatest(s, 1)', 2)} AS roas,
  {_round_ratio('s * 100', 'total', 1)} AS spend_share_pct
FROM t
"""

HOURLY_SPEND_SERIES_SQL = f"""
WITH h AS ({BACKFILL_HOURLY_CAMPAIGN_METRICS_SQL}),
g AS (
  SELECT window_start, sum({_m('coalesce(total_spend_usd, 0)')}) AS s, sum({_m('coalesce(total_revenue_usd, 0)')}) AS r,
    CAST(sum(event_count) AS BIGINT) AS n
  FROM h GROUP BY window_start
)
SELECT window_start, strftime(window_start, '%H:%M') AS label, {_round_money('s')} AS spend,
  {_round_money('r')} AS revenue, n AS event_count
FROM g
"""

FUNNEL_STEPS_SQL = f"""
WITH {STAGED_CTE}, {FUNNEL_CTE},
t AS (SELECT CAST(coalesce(sum(impressions), 0) AS BIGINT) AS i, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS c,
  CAST(coalesce(sum(conversions), 0) AS BIGINT) AS v FROM funnel)
SELECT 1 AS step, 'Impressions' AS stage, i AS value, 1.0 AS share, CAST(NULL AS DOUBLE) AS drop FROM t
UNION ALL SELECT 2, 'Clicks', c, c / greatest(i, 1), 1 - c / greatest(i, 1) FROM t
UNION ALL SELECT 3, 'Conversions', v, v / greatest(i, 1), 1 - v / greatest(c, 1) FROM t
"""

FUNNEL_FOR_DAY_SQL = f"""
WITH {STAGED_CTE}, {FUNNEL_CTE}
SELECT * FROM funnel WHERE event_date = DATE '2025-05-31'
"""

DAILY_FOR_PLATFORM_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE}
SELECT * FROM daily WHERE platform = 'google'
"""

CTR_BENCHMARK_FLAGS_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE}
SELECT event_date, platform, campaign_id, campaign_name, country, device, ad_format, ctr,
  ctr >= 0.02 AS meets_ctr_benchmark
FROM daily
"""

ROLLING_ROAS_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE},
d AS (SELECT platform, event_date, sum({_m('total_revenue_usd')}) AS r, sum({_m('total_spend_usd')}) AS s
      FROM daily GROUP BY ALL),
w AS (
  SELECT platform, event_date,
    sum(r) OVER (PARTITION BY platform ORDER BY event_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS r7,
    sum(s) OVER (PARTITION BY platform ORDER BY event_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS s7
  FROM d
)
SELECT platform, event_date, CAST(r7 AS DOUBLE) AS revenue_7d, CAST(s7 AS DOUBLE) AS spend_7d,
  CASE WHEN s7 > 0 THEN {_round_ratio('coalesce(r7, 0)', 's7', 3)} ELSE 0.0 END AS roas_7d
FROM w
"""

METRIC_SERIES_SQL = f"""
WITH {STAGED_CTE},
g AS (
  SELECT CAST(date_trunc('week', event_date) AS DATE) AS period_start, platform,
    CAST(sum(impressions) AS BIGINT) AS i, CAST(sum(clicks) AS BIGINT) AS c, CAST(sum(conversions) AS BIGINT) AS v,
    sum({_m('spend_usd')}) AS s, sum({_m('revenue_usd')}) AS r
  FROM staged WHERE event_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'
  GROUP BY ALL
)
SELECT period_start, platform, i AS total_impressions, c AS total_clicks, v AS total_conversions,
  {_round_money('s')} AS total_spend_usd, {_round_money('r')} AS total_revenue_usd,
  {_round_ratio('c', 'i', 4)} AS ctr, {_round_ratio('v', 'c', 4)} AS cvr, {_round_ratio('r', 's', 4)} AS roas,
  {_round_ratio('s * 1000', 'i', 4)} AS cpm, {_round_ratio('s', 'c', 4)} AS cpc, {_round_ratio('s', 'v', 4)} AS cpa
FROM g
"""

_LATEST_SAMPLES = """
latest AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_name ORDER BY sampled_at DESC NULLS LAST,
    last_batch_ts DESC NULLS LAST, write_latency_ms DESC NULLS LAST) AS INTEGER) AS position
  FROM stream_status
)"""

LATEST_STATUS_SAMPLES_SQL = f"""
WITH {_LATEST_SAMPLES}
SELECT * FROM latest WHERE position <= 30
"""

CURRENT_STREAM_HEALTH_SQL = f"""
WITH {_LATEST_SAMPLES}
SELECT sampled_at, query_name, spark_status, kafka_lag, events_per_second, write_latency_ms, last_batch_ts,
  (spark_status = 'running') AND (kafka_lag < 500) AS healthy,
  kafka_lag > 200 AS lag_warning,
  CASE WHEN events_per_second IS NULL THEN NULL WHEN events_per_second > 25 THEN 'green'
       WHEN events_per_second > 15 THEN 'amber' ELSE 'red' END AS rate_band
FROM latest WHERE position = 1
"""

STREAM_STATUS_SUMMARY_SQL = f"""
WITH {_LATEST_SAMPLES},
g AS (
  SELECT query_name, CAST(count(*) AS BIGINT) AS n,
    sum({_m('coalesce(events_per_second, 0)')}) AS eps, sum(coalesce(write_latency_ms, 0)) AS lat,
    max(coalesce(kafka_lag, 0)) AS lag
  FROM latest WHERE position <= 30 GROUP BY query_name
)
SELECT query_name, n AS samples, CAST({_round_ratio('eps', 'n', 0)} AS BIGINT) AS avg_events_per_second,
  CAST({_round_ratio('lat', 'n', 0)} AS BIGINT) AS avg_write_latency_ms, CAST(lag AS BIGINT) AS max_kafka_lag,
  CAST({_round_ratio('eps', 'n', 0)} AS BIGINT) * 3600 AS events_per_hour
FROM g
"""

_CHECK = "SELECT '{t}' AS table_name, '{c}' AS column_name, '{k}' AS test, CAST(({q}) AS BIGINT) AS failures"

RUN_DATA_CHECKS_SQL = f"""
WITH {STAGED_CTE}, hourly AS ({BACKFILL_HOURLY_CAMPAIGN_METRICS_SQL}),
checks AS (
  {_CHECK.format(t='raw_ad_events', c='event_id', k='not_null', q='SELECT count(*) FROM raw_ad_events WHERE event_id IS NULL')}
  UNION ALL {_CHECK.format(t='raw_ad_events', c='event_id', k='unique', q='SELECT count(*) FROM (SELECT event_id FROM raw_ad_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)')}
  UNION ALL {_CHECK.format(t='raw_ad_events', c='event_type', k='not_null', q='SELECT count(*) FROM raw_ad_events WHERE event_type IS NULL')}
  UNION ALL {_CHECK.format(t='raw_ad_events', c='event_type', k='accepted_values', q="SELECT count(*) FROM raw_ad_events WHERE event_type NOT IN ('impression', 'click', 'conversion')")}
  UNION ALL {_CHECK.format(t='raw_ad_events', c='platform', k='not_null', q='SELECT count(*) FROM raw_ad_events WHERE platform IS NULL')}
  UNION ALL {_CHECK.format(t='raw_ad_events', c='platform', k='accepted_values', q="SELECT count(*) FROM raw_ad_events WHERE platform NOT IN ('meta', 'google', 'tiktok', 'snapchat', 'pinterest')")}
  UNION ALL {_CHECK.format(t='raw_ad_events', c='spend_usd', k='not_null', q='SELECT count(*) FROM raw_ad_events WHERE spend_usd IS NULL')}
  UNION ALL {_CHECK.format(t='raw_ad_events', c='spend_usd', k='expression_is_true', q='SELECT count(*) FROM raw_ad_events WHERE NOT (spend_usd >= 0)')}
  UNION ALL {_CHECK.format(t='hourly_campaign_metrics', c='campaign_id', k='not_null', q='SELECT count(*) FROM hourly WHERE campaign_id IS NULL')}
  UNION ALL {_CHECK.format(t='hourly_campaign_metrics', c='roas', k='not_null', q='SELECT count(*) FROM hourly WHERE roas IS NULL')}
  UNION ALL {_CHECK.format(t='stg_ad_events', c='event_id', k='not_null', q='SELECT count(*) FROM staged WHERE event_id IS NULL')}
  UNION ALL {_CHECK.format(t='stg_ad_events', c='event_id', k='unique', q='SELECT count(*) FROM (SELECT event_id FROM staged WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)')}
  UNION ALL {_CHECK.format(t='stg_ad_events', c='event_type', k='accepted_values', q="SELECT count(*) FROM staged WHERE event_type NOT IN ('impression', 'click', 'conversion')")}
)
SELECT *, failures = 0 AS passed FROM checks
"""

QUARANTINE_INVALID_EVENTS_SQL = f"""
WITH {STAGED_CTE},
labelled AS (
  SELECT *, CASE WHEN event_id IS NULL THEN 'missing_event_id' WHEN platform IS NULL THEN 'missing_platform'
    WHEN event_type IS NULL OR event_type NOT IN ('impression', 'click', 'conversion') THEN 'bad_event_type' END AS reason
  FROM raw_ad_events
)
SELECT * FROM labelled WHERE reason IS NOT NULL
UNION ALL
SELECT * EXCLUDE (rn), 'superseded' AS reason FROM ranked WHERE rn > 1
"""

REFRESH_DAILY_MART_DATES_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE},
valid_parsed AS (
  SELECT event_id, ingested_at,
    CAST(CASE WHEN regexp_matches("timestamp", '{_STRICT_TS}')
      THEN timezone('UTC', TRY_CAST("timestamp" AS TIMESTAMPTZ)) END AS DATE) AS d
  FROM valid
),
touched AS (SELECT DISTINCT event_id FROM valid_parsed WHERE ingested_at >= TIMESTAMPTZ '2025-05-25 00:00:00+00'),
dates AS (SELECT DISTINCT d FROM valid_parsed WHERE event_id IN (SELECT event_id FROM touched) AND d IS NOT NULL)
SELECT *, current_timestamp AS built_at FROM daily WHERE event_date IN (SELECT d FROM dates)
"""

_LENIENT_TS = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_STRING_FIELDS = ["event_id", "event_type", "timestamp", "campaign_id", "campaign_name", "platform",
                  "ad_format", "country", "device"]
_LONG_FIELDS = ["impressions", "clicks", "conversions"]
_DOUBLE_FIELDS = ["spend_usd", "revenue_usd", "cpm", "cpc", "roas"]


def _json_field(name: str) -> str:
    path = f"'$.{name}'"
    if name in _LONG_FIELDS:
        return (f"CASE WHEN json_type(js, {path}) IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(json_extract_string(js, {path}) AS BIGINT) END AS \"{name}\"")
    if name in _DOUBLE_FIELDS:
        return (f"CASE WHEN json_type(js, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                f"THEN TRY_CAST(json_extract_string(js, {path}) AS DOUBLE) END AS \"{name}\"")
    return (f"CASE WHEN json_type(js, {path}) NOT IN ('NULL', 'OBJECT', 'ARRAY') "
            f"THEN json_extract_string(js, {path}) END AS \"{name}\"")


DECODED_CTE = f"""
msgs AS (
  SELECT *, CASE WHEN "value" IS NOT NULL AND json_valid(decode("value"))
                  AND json_type(decode("value")) = 'OBJECT' THEN CAST(decode("value") AS JSON) END AS js
  FROM ad_messages
),
fields AS (
  SELECT decode("key") AS kafka_key, "timestamp" AS kafka_timestamp, topic, "partition", "offset",
    {", ".join(_json_field(f) for f in _STRING_FIELDS + _LONG_FIELDS + _DOUBLE_FIELDS)}
  FROM msgs
),
decoded AS (
  SELECT *, CASE WHEN regexp_matches("timestamp", '{_LENIENT_TS}')
    THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\\d{{2}}:\\d{{2}})$')
                                       THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) END AS ts_utc
  FROM fields
)"""

DECODE_AD_MESSAGES_SQL = f"""
WITH {DECODED_CTE}
SELECT kafka_key, kafka_timestamp, topic, "partition", "offset",
  {", ".join(f'"{f}"' for f in _STRING_FIELDS + _LONG_FIELDS + _DOUBLE_FIELDS)},
  timezone('UTC', ts_utc) AS event_ts, CAST(ts_utc AS DATE) AS date_partition, current_timestamp AS ingested_at
FROM decoded
"""

INGEST_RAW_STREAM_SQL = f"""
WITH {DECODED_CTE}
SELECT kafka_key, kafka_timestamp, topic, "partition", "offset",
  {", ".join(f'"{f}"' for f in _STRING_FIELDS + _LONG_FIELDS + _DOUBLE_FIELDS)},
  timezone('UTC', ts_utc) AS event_ts, CAST(ts_utc AS DATE) AS date_partition,
  current_timestamp AS ingested_at, current_date AS ingest_date
FROM decoded
"""


def _stream_windows(source: str, delay_minutes: int) -> str:
    """Sliding hourly metrics over ``source`` rows, only windows closed by the final watermark."""
    return f"""
slid AS (
  SELECT t.*, time_bucket(INTERVAL 5 MINUTE, t.ts_utc) - k * INTERVAL 5 MINUTE AS ws
  FROM {source} t, range(12) AS g(k) WHERE t.ts_utc IS NOT NULL
),
sums AS (
  SELECT ws, platform, campaign_id, campaign_name, country, device,
    CAST(sum(impressions) AS BIGINT) AS i, CAST(sum(clicks) AS BIGINT) AS c,
    CAST(sum(conversions) AS BIGINT) AS v,
    CAST(sum({_money('spend_usd')}) AS DOUBLE) AS s, CAST(sum({_money('revenue_usd')}) AS DOUBLE) AS r,
    CAST(avg({_money('cpm')}) AS DOUBLE) AS avg_cpm, CAST(avg({_money('cpc')}) AS DOUBLE) AS avg_cpc,
    CAST(count(*) AS BIGINT) AS n
  FROM slid GROUP BY ALL
)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end,
  platform, campaign_id, campaign_name, country, device,
  i AS total_impressions, c AS total_clicks, v AS total_conversions,
  s AS total_spend_usd, r AS total_revenue_usd, avg_cpm, avg_cpc,
  CASE WHEN s > 0 THEN r / s ELSE 0.0 END AS roas,
  CASE WHEN i > 0 THEN c / i ELSE 0.0 END AS ctr,
  CASE WHEN c > 0 THEN v / c ELSE 0.0 END AS cvr,
  n AS event_count
FROM sums
WHERE ws + INTERVAL 1 HOUR <= (SELECT max(ts_utc) FROM {source}) - INTERVAL {delay_minutes} MINUTE
"""


HOURLY_CAMPAIGN_METRICS_STREAM_SQL = f"""
WITH {DECODED_CTE}, {_stream_windows("decoded", 10)}
"""

HOURLY_METRICS_DEDUP_STREAM_SQL = f"""
WITH {DECODED_CTE},
once AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_timestamp, topic, "partition", "offset") AS rn
    FROM decoded
  ) WHERE event_id IS NULL OR rn = 1
),
{_stream_windows("once", 10)}
"""

FUNNEL_STAGE_COUNTS_STREAM_SQL = f"""
WITH {DECODED_CTE},
bucketed AS (
  SELECT time_bucket(INTERVAL 1 HOUR, ts_utc) AS window_start, campaign_id, platform, event_type, event_id
  FROM decoded WHERE ts_utc IS NOT NULL
),
counted AS (
  SELECT window_start, campaign_id, platform, event_type, CAST(count(event_id) AS BIGINT) AS event_count
  FROM bucketed GROUP BY window_start, campaign_id, platform, event_type
)
SELECT * FROM counted
WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(ts_utc) FROM decoded) - INTERVAL 15 MINUTE
"""

DAILY_METRIC_SERIES_SQL = METRIC_SERIES_SQL.replace(
    "CAST(date_trunc('week', event_date) AS DATE)", "event_date"
)

CAMPAIGN_RENAMES_SQL = """
WITH names AS (
  SELECT campaign_id, campaign_name, CAST(count(*) AS BIGINT) AS "rows",
    min(event_ts) AS first_seen, max(event_ts) AS last_seen
  FROM raw_ad_events WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL GROUP BY ALL
),
counted AS (SELECT *, CAST(count(*) OVER (PARTITION BY campaign_id) AS BIGINT) AS names FROM names)
SELECT campaign_id, campaign_name, names, "rows", first_seen, last_seen FROM counted WHERE names > 1
"""

BATCH_STATUS_FROM_PROGRESS_SQL = """
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY query_id, run_id, batch_id ORDER BY logged_at, progress) AS rn
  FROM query_progress
  WHERE event_kind = 'progress' AND json_valid(progress) AND json_type(progress) = 'OBJECT'
),
firsts AS (SELECT * FROM p WHERE rn = 1),
srcs AS (
  SELECT f.query_id, f.run_id, f.batch_id, s.unnest AS src
  FROM firsts f, unnest(CAST(json_extract(f.progress, '$.sources') AS JSON[])) AS s
),
cells AS (
  SELECT query_id, run_id, batch_id, src, t.unnest AS topic
  FROM srcs, unnest(json_keys(src, '$.latestOffset')) AS t
),
diffs AS (
  SELECT query_id, run_id, batch_id, src,
    CAST(json_extract_string(src, '$.latestOffset."' || topic || '"."' || q.unnest || '"') AS BIGINT)
      - CAST(json_extract_string(src, '$.endOffset."' || topic || '"."' || q.unnest || '"') AS BIGINT) AS d
  FROM cells, unnest(json_keys(src, '$.latestOffset."' || topic || '"')) AS q
),
src_lag AS (
  SELECT s.query_id, s.run_id, s.batch_id, s.src,
    CASE WHEN json_type(s.src, '$.latestOffset') IS NULL OR json_type(s.src, '$.latestOffset') = 'NULL' THEN NULL
         ELSE (SELECT CASE WHEN count(*) = count(d) THEN coalesce(sum(d), 0) END FROM diffs x
               WHERE x.query_id = s.query_id AND x.run_id = s.run_id AND x.batch_id IS NOT DISTINCT FROM s.batch_id
                 AND x.src = s.src)
    END AS lag
  FROM srcs s
),
batch_lag AS (
  SELECT query_id, run_id, batch_id,
    CASE WHEN count(*) = count(lag) THEN CAST(sum(lag) AS BIGINT) END AS kafka_lag
  FROM src_lag GROUP BY query_id, run_id, batch_id
)
SELECT f.query_name, f.query_id, f.run_id, f.batch_id,
  TRY_CAST(json_extract_string(f.progress, '$.timestamp') AS TIMESTAMPTZ) AS batch_ts,
  TRY_CAST(json_extract_string(f.progress, '$.numInputRows') AS BIGINT) AS num_input_rows,
  TRY_CAST(json_extract_string(f.progress, '$.inputRowsPerSecond') AS DOUBLE) AS input_rows_per_second,
  TRY_CAST(json_extract_string(f.progress, '$.processedRowsPerSecond') AS DOUBLE) AS processed_rows_per_second,
  TRY_CAST(json_extract_string(f.progress, '$.durationMs.triggerExecution') AS BIGINT) AS trigger_ms,
  TRY_CAST(json_extract_string(f.progress, '$.durationMs.addBatch') AS BIGINT) AS add_batch_ms,
  CASE WHEN json_type(f.progress, '$.sources') = 'ARRAY' AND json_array_length(f.progress, '$.sources') = 0 THEN 0
       ELSE b.kafka_lag END AS kafka_lag,
  TRY_CAST(json_extract_string(f.progress, '$.eventTime.watermark') AS TIMESTAMPTZ) AS watermark
FROM firsts f LEFT JOIN batch_lag b
  ON b.query_id = f.query_id AND b.run_id = f.run_id AND b.batch_id IS NOT DISTINCT FROM f.batch_id
"""


def _usd_text(x: str) -> str:
    cents = f"CAST(round({_round_ratio(x, '1', 2)} * 100) AS HUGEINT)"
    return (
        f"(CASE WHEN {cents} < 0 THEN '-' ELSE '' END || '$' || format('{{:,}}', abs({cents}) // 100) || '.' "
        f"|| lpad(CAST(abs({cents}) % 100 AS VARCHAR), 2, '0'))"
    )


FORMATTED_CAMPAIGN_REPORT_SQL = f"""
WITH {STAGED_CTE}, {DAILY_CTE}, {_CAMPAIGN_TOTALS_CTE}
SELECT campaign_id, campaign_name,
  CASE platform WHEN 'meta' THEN 'Meta' WHEN 'google' THEN 'Google' WHEN 'tiktok' THEN 'TikTok'
    WHEN 'snapchat' THEN 'Snapchat' WHEN 'pinterest' THEN 'Pinterest' ELSE platform END AS platform_label,
  {_usd_text('total_spend_usd')} AS spend_text,
  {_usd_text('total_revenue_usd')} AS revenue_text,
  format('{{:,}}', total_impressions) AS impressions_text,
  printf('%.1f', {_round_ratio('total_clicks * 100', 'greatest(total_impressions, 1)', 1)}) || '%' AS ctr_text,
  printf('%.1f', {_round_ratio('total_conversions * 100', 'greatest(total_clicks, 1)', 1)}) || '%' AS cvr_text,
  printf('%.2f', {_round_ratio('TRY_CAST(total_revenue_usd AS DECIMAL(18,6))', 'greatest(TRY_CAST(total_spend_usd AS DECIMAL(18,6)), 1)', 2)}) || 'x' AS roas_text
FROM totals
"""

LATENESS_PROFILE_SQL = """
WITH t AS (
  SELECT topic, epoch_us(kafka_timestamp) - epoch_us(event_ts) AS us
  FROM raw_ad_events WHERE event_ts IS NOT NULL AND kafka_timestamp IS NOT NULL
)
SELECT topic, CAST(count(*) AS BIGINT) AS "rows",
  count(*) FILTER (WHERE us > 600000000) / count(*) AS late_10m_share,
  count(*) FILTER (WHERE us > 900000000) / count(*) AS late_15m_share,
  count(*) FILTER (WHERE us > 3600000000) / count(*) AS late_1h_share,
  count(*) FILTER (WHERE us > 86400000000) / count(*) AS late_1d_share,
  max(us) / 1000000.0 AS max_delay_s
FROM t GROUP BY topic
"""

REFRESH_FUNNEL_MART_DATES_SQL = f"""
WITH {STAGED_CTE}, {FUNNEL_CTE},
valid_parsed AS (
  SELECT event_id, ingested_at,
    CAST(CASE WHEN regexp_matches("timestamp", '{_STRICT_TS}')
      THEN timezone('UTC', TRY_CAST("timestamp" AS TIMESTAMPTZ)) END AS DATE) AS d
  FROM valid
),
touched AS (SELECT DISTINCT event_id FROM valid_parsed WHERE ingested_at >= TIMESTAMPTZ '2025-05-25 00:00:00+00'),
dates AS (SELECT DISTINCT d FROM valid_parsed WHERE event_id IN (SELECT event_id FROM touched))
SELECT *, current_timestamp AS built_at FROM funnel
WHERE event_date IN (SELECT d FROM dates WHERE d IS NOT NULL)
   OR (event_date IS NULL AND EXISTS (SELECT 1 FROM dates WHERE d IS NULL))
"""

BUDGET_PACING_SQL = f"""
WITH u AS ({BUDGET_UTILIZATION_SQL}),
p AS (
  SELECT *, CASE WHEN budget_usd > 0
    THEN {_money('budget_usd')} * (datediff('day', DATE '2025-05-01', event_date) + 1) / 31 END AS expected
  FROM u
),
q AS (SELECT *, {_round_ratio(_money('cumulative_spend'), 'expected', 4)} AS pace FROM p)
SELECT campaign_id, event_date, cumulative_spend, budget_usd,
  {_round_ratio('expected', '1', 2)} AS expected_spend, pace,
  CASE WHEN pace IS NULL THEN NULL WHEN pace > 1.1 THEN 'over' WHEN pace < 0.9 THEN 'under' ELSE 'on track' END AS pacing_status
FROM q
"""
