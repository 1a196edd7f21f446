"""Display text for exported reports, computed on the executors.

Values are rounded half away from zero on their exact decimal value first, and
only then rendered, so ``format_number``'s own half-even rounding never applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names of the platform codes producers send.
PLATFORM_LABELS = {
    "meta": "Meta",
    "google": "Google",
    "tiktok": "TikTok",
    "snapchat": "Snapchat",
    "pinterest": "Pinterest",
}

_EXACT = "decimal(38,12)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def platform_label(c) -> Column:
    """Display name of a platform code, or the code itself when it has none."""
    labels = F.create_map(*[F.lit(x) for kv in PLATFORM_LABELS.items() for x in kv])
    col = _col(c)
    return F.coalesce(labels[col], col)


def usd_text(c, dp: int = 2) -> Column:
    """'$1,234.50'; negatives as '-$1,234.50'."""
    v = F.round(_col(c).cast(_EXACT), dp)
    body = F.format_number(F.abs(v), dp)
    return F.concat(F.when(v < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$"), body)


def grouped_int(c) -> Column:
    """Integer with comma thousands separators, e.g. '12,345'."""
    return F.format_number(F.round(_col(c).cast(_EXACT), 0), 0)


def percent_text(ratio, dp: int = 1) -> Column:
    """100 x ratio with ``dp`` decimals and '%', e.g. '2.5%'."""
    v = F.round(_col(ratio).cast(_EXACT) * F.lit(100), dp)
    return F.concat(v.cast("string"), F.lit("%"))


def multiple_text(c, dp: int = 2) -> Column:
    """A multiple such as ROAS: '3.00x'."""
    v = F.round(_col(c).cast(_EXACT), dp)
    return F.concat(v.cast("string"), F.lit("x"))


def signed_change_text(c, dp: int = 1) -> Column:
    """A percentage change with an explicit sign: '+4.2%', '-1.0%'."""
    v = F.round(_col(c).cast(_EXACT), dp)
    return F.concat(F.when(v >= 0, F.lit("+")).otherwise(F.lit("")), v.cast("string"), F.lit("%"))


def clamp(c, low: float, high: float) -> Column:
    """``c`` limited to [low, high]; NULL stays NULL."""
    col = _col(c)
    return F.when(col.isNull(), col).otherwise(F.least(F.greatest(col, F.lit(low)), F.lit(high)))
