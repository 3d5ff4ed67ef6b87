"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen.

Rounding: ``F.round`` rounds half away from zero on the value's decimal form, so
``r0(-12304.5) == -12305`` and ``r2(2.675) == 2.68``.

Division: the session may run in ANSI mode, where ``x / 0`` raises. Every ratio goes
through ``try_divide`` and is NULL when the divisor is 0 or NULL.

Display text: ``format_number`` rounds the binary double correctly with ties to even,
the way a printf-style ``%.1f`` does, and groups thousands with ','.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct_of(num: ColumnLike, den: ColumnLike) -> Column:
    """num * 100 / den (multiply first), NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double") * 100.0, col(den).cast("double"))


def ratio_pct(num: ColumnLike, den: ColumnLike) -> Column:
    """num / den * 100 (divide first), NULL when den is 0 or NULL."""
    return ratio(num, den) * 100.0


def change_pct(cur: ColumnLike, base: ColumnLike) -> Column:
    """(cur - base) * 100 / base."""
    return pct_of(col(cur) - col(base), base)


def change_ratio_pct(cur: ColumnLike, base: ColumnLike) -> Column:
    """(cur - base) / base * 100."""
    return ratio_pct(col(cur) - col(base), base)


def r0(c: ColumnLike) -> Column:
    return F.round(col(c), 0)


def r2(c: ColumnLike) -> Column:
    return F.round(col(c), 2)


def trunc_long(c: ColumnLike) -> Column:
    """Cut a double toward zero into a BIGINT."""
    return col(c).cast("long")


def at_least_one(c: ColumnLike) -> Column:
    return F.greatest(col(c), F.lit(1))


def exact_mean_2dp(c: ColumnLike) -> Column:
    """Mean of a 2-decimal column that does not depend on partitioning or input order.

    The values are summed as decimals, which is exact, and divided once at the end.
    NULLs are skipped; the mean of no values is NULL.
    """
    total = F.sum(col(c).cast("decimal(30,2)")).cast("double")
    return F.try_divide(total, F.count(col(c)).cast("double"))


def tier(value: ColumnLike, high: float, medium: float, labels=("High", "Medium", "Low")) -> Column:
    """> high -> labels[0], > medium -> labels[1], else (NULL included) labels[2]."""
    v = col(value)
    return F.when(v > high, labels[0]).when(v > medium, labels[1]).otherwise(labels[2])


def plan_status(pct: ColumnLike, tolerance: float) -> Column:
    """Plan status from an unrounded variance percentage; NULL counts as Below Plan."""
    v = col(pct)
    return (
        F.when(v >= tolerance, "Above Plan")
        .when(v >= -tolerance, "On Plan")
        .otherwise("Below Plan")
    )


def strictly_up(cur: ColumnLike, prev: ColumnLike) -> Column:
    """cur > prev; equal values count as down; NULL if either side is NULL."""
    return col(cur) > col(prev)


def normalized(c: ColumnLike) -> Column:
    """Trimmed and upper-cased label; case and outer spaces never matter."""
    return F.upper(F.trim(col(c)))


def days_from_epoch_to_ts(days: ColumnLike) -> Column:
    """Midnight UTC of a day number, independent of the session time zone."""
    return F.timestamp_seconds(col(days).cast("long") * 86400)


def date_plus_days_utc(d: ColumnLike, days: int) -> Column:
    """Midnight UTC of date + days, as a TIMESTAMP, independent of the session time zone."""
    return days_from_epoch_to_ts(F.unix_date(col(d)) + days)


# ---------------------------------------------------------------- display text

def _plain(c: ColumnLike) -> Column:
    # Adding 0.0 turns a negative zero into zero before formatting.
    return col(c).cast("double") + 0.0


def grouped(c: ColumnLike, decimals: int) -> Column:
    """Fixed decimals with ',' between thousands: 1,234,567.1."""
    return F.format_number(_plain(c), decimals)


def fixed(c: ColumnLike, decimals: int) -> Column:
    """Fixed decimals with no thousands separator: 1234567.1."""
    return F.regexp_replace(F.format_number(_plain(c), decimals), ",", "")


def signed(c: ColumnLike, decimals: int) -> Column:
    """Fixed decimals with the sign always shown: +1.5, -0.3."""
    v = _plain(c)
    return F.concat(F.when(v >= 0, F.lit("+")).otherwise(F.lit("")), fixed(v, decimals))


def percent_text(c: ColumnLike, decimals: int, sign: bool = False) -> Column:
    body = signed(c, decimals) if sign else fixed(c, decimals)
    return F.concat(body, F.lit("%"))


def millions_text(c: ColumnLike, decimals: int, thousands: bool = False) -> Column:
    """Rupees in millions: ₹1234.5M, or ₹1,234.5M with ``thousands``."""
    body = grouped if thousands else fixed
    return F.concat(F.lit("₹"), body(_plain(c) / 1e6, decimals), F.lit("M"))


def rupees_text(c: ColumnLike, decimals: int) -> Column:
    """Rupee amount with fixed decimals and no grouping: ₹47.8."""
    return F.concat(F.lit("₹"), fixed(c, decimals))


def count_text(c: ColumnLike) -> Column:
    """Integer with ',' between thousands: 1,234,567."""
    return F.format_number(col(c).cast("long"), 0)
