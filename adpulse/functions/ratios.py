"""Ratio and rounding rules.

Campaign reports use four different rules for a zero or missing denominator, and
they give different answers, so each has its own function:

- ``ratio_or_null``: NULL when the denominator is 0 or NULL (the marts).
- ``safe_ratio``: a default when the denominator is 0 or NULL.
- ``ratio_if_positive``: 0 unless the denominator is > 0 (stream aggregates, funnel totals).
- ``ratio_floored``: divide by ``max(denominator, floor)`` (campaign roll-ups).

Money is summed exactly: each value is taken to the nearest millionth and the
integer millionths are summed as ``bigint`` (a plain long add in generated code,
no per-row decimal objects), so totals do not depend on row order or
partitioning. Sums come back as ``decimal(38,6)``. Rounded figures use
half-away-from-zero on the exact decimal value, which ``round`` on a decimal
does; ratios are divided as decimals with 14 fractional digits before rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,6)"
# Operands of a rounded ratio. decimal(24,6) / decimal(24,6) keeps 14 fractional
# digits, enough to round any ratio to 6 places without double rounding in practice.
RATIO_OPERAND = "decimal(24,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """A money value taken to 6 decimals (NaN becomes NULL)."""
    return _col(c).try_cast(MONEY_TYPE)


def micros(c) -> Column:
    """A money value as integer millionths (nearest); NaN and infinities become NULL.

    Raises for an amount beyond 9.2e12, which a sum of such integers could not hold.
    """
    value = F.rint(_col(c).cast("double") * F.lit(1_000_000.0))
    unknown = value.isNull() | F.isnan(value) | (F.abs(value) == float("inf"))
    return F.when(F.abs(value) < 9.2e18, value.cast("bigint")).when(~unknown, F.raise_error(F.lit("money value beyond 9.2e12")))


def from_micros(total: Column) -> Column:
    """Integer millionths back to an exact ``decimal(38,6)``."""
    return total.cast("decimal(38,0)") / F.lit(1_000_000)


def exact_sum(c) -> Column:
    """Exact sum of a money column as ``decimal(38,6)``; NULL when every value is NULL."""
    return from_micros(F.sum(micros(c)))


def exact_avg(c) -> Column:
    """Mean of the non-NULL values of a money column (from the exact sum), as double."""
    return F.sum(micros(c)).cast("double") / F.count(micros(c)) / F.lit(1_000_000.0)


def round_half_away(c, dp: int) -> Column:
    """Round a decimal (or exact) value to ``dp`` places, ties away from zero, as double."""
    return F.round(_col(c).cast(RATIO_OPERAND), dp).cast("double")


def ratio_or_null(n, d, dp: int | None = None) -> Column:
    """``n / d``, NULL when ``d`` is 0 or NULL; rounded half away from zero when ``dp`` is given."""
    q = F.try_divide(_col(n).cast(RATIO_OPERAND), _col(d).cast(RATIO_OPERAND))
    if dp is None:
        return q.cast("double")
    return F.round(q, dp).cast("double")


def safe_ratio(n, d, default: float = 0.0) -> Column:
    """``default`` when ``d`` is 0 or NULL, else ``n / d`` (a NULL ``n`` stays NULL)."""
    n, d = _col(n), _col(d)
    return F.when(d.isNull() | (d == 0), F.lit(default)).otherwise(n.cast("double") / d.cast("double"))


def ratio_if_positive(n, d) -> Column:
    """``n / d`` when ``d > 0`` (NULL for a NULL ``n``), else 0: a zero, negative or NULL ``d`` gives 0."""
    n, d = _col(n), _col(d)
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def ratio_if_positive_or_zero(n, d) -> Column:
    """``n / d`` when ``d > 0``, else 0 (a NULL numerator counts as 0)."""
    n, d = _col(n), _col(d)
    return F.when(d > 0, F.coalesce(n.cast("double"), F.lit(0.0)) / d.cast("double")).otherwise(F.lit(0.0))


def ratio_floored(n, d, floor: float) -> Column:
    """``n / max(d, floor)``: a guard against tiny denominators in roll-ups."""
    return _col(n).cast("double") / F.greatest(_col(d).cast("double"), F.lit(float(floor)))


def pct_change(current, previous, dp: int = 2) -> Column:
    """``100 * (current - previous) / previous``, rounded; NULL when previous is 0 or NULL."""
    cur = _col(current).cast(RATIO_OPERAND)
    prev = _col(previous).cast(RATIO_OPERAND)
    return F.round(F.try_divide((cur - prev) * F.lit(100), prev), dp).cast("double")
