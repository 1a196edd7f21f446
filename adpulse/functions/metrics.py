"""Campaign efficiency metrics over summed measures.

ROAS = revenue / spend; CTR = clicks / impressions; CVR = conversions / clicks;
CPM = 1000 x spend / impressions; CPC = spend / clicks; CPA = spend / conversions.
All are ratios of sums, never averages of per-row ratios.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.ratios import ratio_or_null

def efficiency_metrics(
    impressions: str = "total_impressions",
    clicks: str = "total_clicks",
    conversions: str = "total_conversions",
    spend: str = "total_spend_usd",
    revenue: str = "total_revenue_usd",
    dp: int = 4,
) -> dict[str, Column]:
    """The six ratios from exact (unrounded) sums; NULL on a zero denominator."""
    i, c, v = F.col(impressions), F.col(clicks), F.col(conversions)
    s, r = F.col(spend), F.col(revenue)
    return {
        "ctr": ratio_or_null(c, i, dp),
        "cvr": ratio_or_null(v, c, dp),
        "roas": ratio_or_null(r, s, dp),
        "cpm": ratio_or_null(s * F.lit(1000), i, dp),
        "cpc": ratio_or_null(s, c, dp),
        "cpa": ratio_or_null(s, v, dp),
    }


def with_efficiency_metrics(sums, dp: int = 4, **columns):
    """Add ``ctr, cvr, roas, cpm, cpc, cpa`` to a DataFrame of sums at any grain."""
    return sums.withColumns(efficiency_metrics(dp=dp, **columns))


def meets_target(roas: Column | str, target: float) -> Column:
    """``roas >= target``; NULL when ROAS is NULL."""
    col = F.col(roas) if isinstance(roas, str) else roas
    return col >= F.lit(float(target))


def target_label(flag: Column | str) -> Column:
    """'On Target' for a true flag, 'Below Target' otherwise (NULL included)."""
    col = F.col(flag) if isinstance(flag, str) else flag
    return F.when(col, F.lit("On Target")).otherwise(F.lit("Below Target"))
