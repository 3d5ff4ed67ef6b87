"""Company-level weekly KPIs over the week-by-region facts.

Every operator first aggregates to one row per week (at most 104 rows), so the windows that
follow have no partition key and still run on a tiny input. With ``by`` columns (a region,
a unit type, any grouping carried by the facts) the same tables are produced per group:
the weekly aggregate keeps the group, and windows and "latest" work within it.

Several tables look alike and differ on purpose:

* ``weekly_kpi_master`` and ``weekly_summary`` multiply by 100 before dividing;
  ``weekly_report_base`` divides first. The rounded values can differ in the last place.
* Revenue per head divides company revenue by the *mean* regional headcount.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.config import DEFAULT_THRESHOLDS
from opsledger.functions.expressions import (
    change_pct,
    change_ratio_pct,
    pct_of,
    plan_status,
    r0,
    r2,
    ratio,
    ratio_pct,
    strictly_up,
)
from opsledger.functions import sqltext as sql
from opsledger.functions.windows import previous, trailing
from opsledger.operators.facts import WEEKLY_FACTS_SQL


def keep_latest_week(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` in its highest week (per ``by`` group).

    Used on week-by-region or weekly rows (at most 104 weeks times the regions), so an
    unpartitioned window is small; unlike a scalar subquery it does not compute ``df``
    a second time.
    """
    last = F.max("week_num").over(Window.partitionBy(*by))
    return df.withColumn("_last_week", last).where(F.col("week_num") == F.col("_last_week")).drop("_last_week")


def latest_period(facts: DataFrame) -> DataFrame:
    """Fact rows of the highest week over all rows; a region without a row then is absent."""
    return keep_latest_week(facts).select(
        "week_num", "region", "revenue", "orders", "gpm_pct", "cost_per_order", "budget_var_pct"
    )


def budget_variance(
    facts: DataFrame,
    tolerance: float = DEFAULT_THRESHOLDS.budget_tolerance_pct,
    by: Sequence[str] = (),
) -> DataFrame:
    """Weekly company revenue against budget with a three-way plan status."""
    weekly = facts.groupBy("week_num", *by).agg(
        F.min("week_start").alias("week_start"),
        F.sum("revenue").alias("actual_revenue"),
        F.sum("budget_revenue").alias("budget_revenue"),
    )
    variance = F.col("actual_revenue") - F.col("budget_revenue")
    pct = pct_of(variance, "budget_revenue")
    return weekly.select(
        "week_num",
        *by,
        "week_start",
        "actual_revenue",
        "budget_revenue",
        variance.alias("variance_inr"),
        r2(pct).alias("variance_pct"),
        plan_status(pct, tolerance).alias("status"),
    )


def weekly_kpi_master(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Master weekly KPIs: sums, ratios of sums, revenue per mean regional head."""
    w = facts.groupBy("week_num", *by).agg(
        F.min("week_start").alias("week_start"),
        F.sum("revenue").alias("revenue"),
        F.sum("budget_revenue").alias("budget"),
        F.sum("gross_profit").alias("gross_profit"),
        F.sum("ebitda").alias("ebitda"),
        F.sum("opex").alias("_opex"),
        F.sum("orders").alias("total_orders"),
        F.sum("fulfillment_cost").alias("_fulfillment"),
        F.avg("headcount").alias("_mean_headcount"),
    )
    return w.select(
        "week_num",
        *by,
        "week_start",
        "revenue",
        "budget",
        r2(change_pct("revenue", "budget")).alias("budget_var_pct"),
        "gross_profit",
        r2(pct_of("gross_profit", "revenue")).alias("gpm_pct"),
        "ebitda",
        r2(pct_of("ebitda", "revenue")).alias("ebitda_margin_pct"),
        r2(pct_of("_opex", "revenue")).alias("opex_pct"),
        "total_orders",
        r2(ratio("_fulfillment", "total_orders")).alias("cost_per_order"),
        r0(ratio("revenue", "_mean_headcount")).alias("rev_per_headcount"),
        r2(ratio("revenue", "total_orders")).alias("avg_order_value"),
    )


def weekly_summary(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The weekly summary view: company totals and four ratio KPIs."""
    w = facts.groupBy("week_num", *by).agg(
        F.min("week_start").alias("week_start"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("budget_revenue").alias("total_budget"),
        F.sum("gross_profit").alias("total_gross_profit"),
        F.sum("ebitda").alias("total_ebitda"),
        F.sum("orders").alias("total_orders"),
        F.sum("fulfillment_cost").alias("_fulfillment"),
    )
    return w.select(
        "week_num",
        *by,
        "week_start",
        "total_revenue",
        "total_budget",
        "total_gross_profit",
        "total_ebitda",
        "total_orders",
        r2(pct_of("total_gross_profit", "total_revenue")).alias("gpm_pct"),
        r2(pct_of("total_ebitda", "total_revenue")).alias("ebitda_margin_pct"),
        r2(ratio("_fulfillment", "total_orders")).alias("avg_cost_per_order"),
        r2(change_pct("total_revenue", "total_budget")).alias("budget_var_pct"),
    )


def weekly_summary_head(facts: DataFrame, n: int = 4) -> DataFrame:
    """The first ``n`` weeks of the weekly summary, in week order."""
    return weekly_summary(facts).orderBy("week_num").limit(n)


def weekly_report_base(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Weekly base figures of the management report: seven sums, mean regional headcount
    and six ratios (divide first)."""
    w = facts.groupBy("week_num", *by).agg(
        F.min("week_start").alias("week_start"),
        F.sum("revenue").alias("revenue"),
        F.sum("budget_revenue").alias("budget"),
        F.sum("gross_profit").alias("gross_profit"),
        F.sum("ebitda").alias("ebitda"),
        F.sum("opex").alias("opex"),
        F.sum("orders").alias("total_orders"),
        F.sum("fulfillment_cost").alias("fulfillment_cost"),
        F.avg("headcount").alias("avg_headcount"),
    )
    return w.select(
        "week_num",
        *by, "week_start", "revenue", "budget", "gross_profit", "ebitda", "opex",
        "total_orders", "fulfillment_cost", "avg_headcount",
        r2(ratio_pct("gross_profit", "revenue")).alias("gpm_pct"),
        r2(ratio_pct("ebitda", "revenue")).alias("ebitda_pct"),
        r2(ratio_pct("opex", "revenue")).alias("opex_pct"),
        r2(change_ratio_pct("revenue", "budget")).alias("budget_var_pct"),
        r2(ratio("fulfillment_cost", "total_orders")).alias("cpo"),
        r0(ratio("revenue", "avg_headcount")).alias("rev_per_hc"),
    )


def _weekly_revenue(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return facts.groupBy("week_num", *by).agg(
        F.min("week_start").alias("week_start"), F.sum("revenue").alias("revenue")
    )


def wow_revenue_growth(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Week-over-week change in company revenue against the nearest earlier week present."""
    w = _weekly_revenue(facts, by).withColumn("prev_week_rev", previous("revenue", by=by))
    change = F.col("revenue") - F.col("prev_week_rev")
    return w.select(
        "week_num",
        *by,
        "week_start",
        F.col("revenue").alias("total_rev"),
        "prev_week_rev",
        change.alias("wow_change"),
        r2(pct_of(change, "prev_week_rev")).alias("wow_growth_pct"),
    )


def rolling_revenue(facts: DataFrame, n: int = 4, by: Sequence[str] = ()) -> DataFrame:
    """Weekly company revenue with its trailing n-row mean and the deviation from it."""
    w = _weekly_revenue(facts, by).withColumn("_mean", F.avg("revenue").over(trailing(n, by=by)))
    return w.select(
        "week_num",
        *by,
        "week_start",
        F.col("revenue").alias("actual_revenue"),
        r0("_mean").alias("rolling_4wk_avg"),
        r0(F.col("revenue") - F.col("_mean")).alias("deviation_from_avg"),
    )


def ebitda_margin_trend(facts: DataFrame, n: int = 4, by: Sequence[str] = ()) -> DataFrame:
    """Weekly EBITDA margin and the trailing mean of the unrounded weekly fractions."""
    w = facts.groupBy("week_num", *by).agg(
        F.min("week_start").alias("week_start"),
        F.sum("revenue").alias("revenue"),
        F.sum("ebitda").alias("ebitda"),
    )
    frac = ratio("ebitda", "revenue")
    return w.select(
        "week_num",
        *by,
        "week_start",
        "revenue",
        "ebitda",
        r2(pct_of("ebitda", "revenue")).alias("ebitda_margin_pct"),
        r2(F.avg(frac).over(trailing(n, by=by)) * 100.0).alias("rolling_ebitda_margin"),
    )


def latest_vs_previous(
    base: DataFrame, keep: tuple[str, ...] = (), by: Sequence[str] = ()
) -> DataFrame:
    """The highest week of the report base against the nearest earlier week present.

    Directions use strict >, so an unchanged figure counts as down. With a single week the
    previous values, changes and directions are NULL. ``keep`` carries more base columns
    of the latest week along.
    """
    w = base.select(
        *keep,
        *by,
        "week_num",
        "revenue",
        previous("revenue", by=by).alias("prev_revenue"),
        "ebitda_pct",
        previous("ebitda_pct", by=by).alias("prev_ebitda_pct"),
        "total_orders",
        previous("total_orders", by=by).alias("prev_total_orders"),
    )
    return keep_latest_week(w, by).select(
        *keep,
        *by,
        "week_num",
        "revenue",
        "prev_revenue",
        change_pct("revenue", "prev_revenue").alias("revenue_change_pct"),
        "ebitda_pct",
        "prev_ebitda_pct",
        (F.col("ebitda_pct") - F.col("prev_ebitda_pct")).alias("ebitda_change_pts"),
        "total_orders",
        "prev_total_orders",
        strictly_up("revenue", "prev_revenue").alias("revenue_up"),
        strictly_up("ebitda_pct", "prev_ebitda_pct").alias("ebitda_up"),
        strictly_up("total_orders", "prev_total_orders").alias("orders_up"),
    )


def ops_profile(facts: DataFrame) -> DataFrame:
    """One-row profile: span, regions, size, weekly averages, total EBITDA and the latest
    week's snapshot. Nothing is rounded.

    One pass: rows are first reduced to one per week, then the week rows to one row; the
    latest week's figures are picked with ``max_by`` on the week number.
    """
    per_week = facts.groupBy("week_num").agg(
        F.min("week_start").alias("week_start"),
        F.count(F.lit(1)).alias("rows"),
        F.collect_set("region").alias("regions"),
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("ebitda").alias("ebitda"),
        F.avg("gpm_pct").alias("gpm_pct"),
        F.avg("cost_per_order").alias("cost_per_order"),
        F.avg("budget_var_pct").alias("budget_var_pct"),
    )
    latest = F.max_by(
        F.struct("revenue", "gpm_pct", "cost_per_order", "budget_var_pct"), F.col("week_num")
    )
    profile = per_week.agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.array_join(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("regions")))), ", "
        ).alias("regions"),
        F.sum("rows").alias("n_rows"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.avg("revenue").alias("avg_weekly_revenue"),
        F.avg("orders").alias("avg_weekly_orders"),
        F.avg("gpm_pct").alias("avg_gpm_pct"),
        F.sum("ebitda").alias("total_ebitda"),
        latest.alias("latest"),
    )
    return profile.select(
        "n_weeks", "regions", "n_rows", "first_week", "last_week", "avg_weekly_revenue",
        "avg_weekly_orders", "avg_gpm_pct", "total_ebitda",
        F.col("latest.revenue").alias("latest_revenue"),
        F.col("latest.gpm_pct").alias("latest_gpm_pct"),
        F.col("latest.cost_per_order").alias("latest_cost_per_order"),
        F.col("latest.budget_var_pct").alias("latest_budget_var_pct"),
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables stating the same results; see opsledger.functions.sqltext.

_W = "WITH " + WEEKLY_FACTS_SQL


def _with(select: str, *ctes: str) -> str:
    return _W + "".join(",\n" + c for c in ctes) + "\n" + select


BUDGET_VARIANCE_SQL = _with(f"""SELECT week_num, week_start, actual_revenue, budget_revenue,
  actual_revenue - budget_revenue AS variance_inr,
  {sql.r(sql.pct('actual_revenue - budget_revenue', 'budget_revenue'), 2)} AS variance_pct,
  {sql.status(sql.pct('actual_revenue - budget_revenue', 'budget_revenue'))} AS status
FROM bv""", """bv AS (
  SELECT week_num, min(week_start) AS week_start, sum(revenue) AS actual_revenue,
    sum(budget_revenue) AS budget_revenue
  FROM weekly_facts GROUP BY week_num)""")

_MASTER_CTE = """m AS (
  SELECT week_num, min(week_start) AS week_start, sum(revenue) AS revenue,
    sum(budget_revenue) AS budget, sum(gross_profit) AS gross_profit, sum(ebitda) AS ebitda,
    sum(opex) AS opex, CAST(sum(orders) AS BIGINT) AS total_orders,
    sum(fulfillment_cost) AS fulfillment_cost, avg(headcount) AS avg_headcount
  FROM weekly_facts GROUP BY week_num)"""

WEEKLY_KPI_MASTER_SQL = _with(f"""SELECT week_num, week_start, revenue, budget,
  {sql.r(sql.pct('revenue - budget', 'budget'), 2)} AS budget_var_pct,
  gross_profit, {sql.r(sql.pct('gross_profit', 'revenue'), 2)} AS gpm_pct,
  ebitda, {sql.r(sql.pct('ebitda', 'revenue'), 2)} AS ebitda_margin_pct,
  {sql.r(sql.pct('opex', 'revenue'), 2)} AS opex_pct, total_orders,
  {sql.r(sql.div('fulfillment_cost', 'total_orders'), 2)} AS cost_per_order,
  {sql.r(sql.div('revenue', 'avg_headcount'), 0)} AS rev_per_headcount,
  {sql.r(sql.div('revenue', 'total_orders'), 2)} AS avg_order_value
FROM m""", _MASTER_CTE)

_SUMMARY_SELECT = f"""SELECT week_num, week_start, revenue AS total_revenue, budget AS total_budget,
  gross_profit AS total_gross_profit, ebitda AS total_ebitda, total_orders,
  {sql.r(sql.pct('gross_profit', 'revenue'), 2)} AS gpm_pct,
  {sql.r(sql.pct('ebitda', 'revenue'), 2)} AS ebitda_margin_pct,
  {sql.r(sql.div('fulfillment_cost', 'total_orders'), 2)} AS avg_cost_per_order,
  {sql.r(sql.pct('revenue - budget', 'budget'), 2)} AS budget_var_pct
FROM m"""

WEEKLY_SUMMARY_SQL = _with(_SUMMARY_SELECT, _MASTER_CTE)
WEEKLY_SUMMARY_HEAD_SQL = _with(_SUMMARY_SELECT + "\nORDER BY week_num LIMIT 4", _MASTER_CTE)

REPORT_BASE_CTE = _MASTER_CTE.replace("m AS (", "m_base AS (", 1) + f""",
report_base AS (
  SELECT week_num, week_start, revenue, budget, gross_profit, ebitda, opex, total_orders,
    fulfillment_cost, avg_headcount,
    {sql.r(sql.ratio_pct('gross_profit', 'revenue'), 2)} AS gpm_pct,
    {sql.r(sql.ratio_pct('ebitda', 'revenue'), 2)} AS ebitda_pct,
    {sql.r(sql.ratio_pct('opex', 'revenue'), 2)} AS opex_pct,
    {sql.r(sql.ratio_pct('revenue - budget', 'budget'), 2)} AS budget_var_pct,
    {sql.r(sql.div('fulfillment_cost', 'total_orders'), 2)} AS cpo,
    {sql.r(sql.div('revenue', 'avg_headcount'), 0)} AS rev_per_hc
  FROM m_base)"""

WEEKLY_REPORT_BASE_SQL = _with("SELECT * FROM report_base", REPORT_BASE_CTE)

LATEST_PERIOD_SQL = _with("""SELECT week_num, region, revenue, orders, gpm_pct, cost_per_order, budget_var_pct
FROM weekly_facts WHERE week_num = (SELECT max(week_num) FROM weekly_facts)""")

_REV_CTE = """wr AS (SELECT week_num, min(week_start) AS week_start, sum(revenue) AS revenue
  FROM weekly_facts GROUP BY week_num)"""

WOW_REVENUE_GROWTH_SQL = _with(f"""SELECT week_num, week_start, revenue AS total_rev, prev AS prev_week_rev,
  revenue - prev AS wow_change, {sql.r(sql.pct('revenue - prev', 'prev'), 2)} AS wow_growth_pct
FROM (SELECT *, lag(revenue) OVER (ORDER BY week_num) AS prev FROM wr)""", _REV_CTE)

ROLLING_REVENUE_SQL = _with(f"""SELECT week_num, week_start, revenue AS actual_revenue,
  {sql.r('mean4', 0)} AS rolling_4wk_avg, {sql.r('revenue - mean4', 0)} AS deviation_from_avg
FROM (SELECT *, avg(revenue) OVER (ORDER BY week_num ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS mean4
      FROM wr)""", _REV_CTE)

EBITDA_MARGIN_TREND_SQL = _with(f"""SELECT week_num, week_start, revenue, ebitda,
  {sql.r(sql.pct('ebitda', 'revenue'), 2)} AS ebitda_margin_pct,
  {sql.r('avg(' + sql.div('ebitda', 'revenue') + ') OVER (ORDER BY week_num ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) * 100.0', 2)} AS rolling_ebitda_margin
FROM (SELECT week_num, min(week_start) AS week_start, sum(revenue) AS revenue, sum(ebitda) AS ebitda
      FROM weekly_facts GROUP BY week_num)""")

LATEST_VS_PREVIOUS_SQL = _with(f"""SELECT week_num, revenue, prev_revenue,
  {sql.pct('revenue - prev_revenue', 'prev_revenue')} AS revenue_change_pct,
  ebitda_pct, prev_ebitda_pct, ebitda_pct - prev_ebitda_pct AS ebitda_change_pts,
  total_orders, prev_total_orders,
  revenue > prev_revenue AS revenue_up, ebitda_pct > prev_ebitda_pct AS ebitda_up,
  total_orders > prev_total_orders AS orders_up
FROM (SELECT week_num, revenue, lag(revenue) OVER w AS prev_revenue, ebitda_pct,
        lag(ebitda_pct) OVER w AS prev_ebitda_pct, total_orders, lag(total_orders) OVER w AS prev_total_orders
      FROM report_base WINDOW w AS (ORDER BY week_num))
WHERE week_num = (SELECT max(week_num) FROM report_base)""", REPORT_BASE_CTE)

OPS_PROFILE_SQL = _with("""SELECT
  (SELECT count(DISTINCT week_num) FROM weekly_facts) AS n_weeks,
  (SELECT string_agg(region, ', ' ORDER BY region) FROM (SELECT DISTINCT region FROM weekly_facts)) AS regions,
  (SELECT count(*) FROM weekly_facts) AS n_rows,
  (SELECT min(week_start) FROM weekly_facts) AS first_week,
  (SELECT max(week_start) FROM weekly_facts) AS last_week,
  (SELECT avg(rev) FROM pw) AS avg_weekly_revenue,
  (SELECT avg(ord) FROM pw) AS avg_weekly_orders,
  (SELECT avg(gpm) FROM pw) AS avg_gpm_pct,
  (SELECT sum(ebitda) FROM weekly_facts) AS total_ebitda,
  (SELECT sum(revenue) FROM latest) AS latest_revenue,
  (SELECT avg(gpm_pct) FROM latest) AS latest_gpm_pct,
  (SELECT avg(cost_per_order) FROM latest) AS latest_cost_per_order,
  (SELECT avg(budget_var_pct) FROM latest) AS latest_budget_var_pct""",
    """pw AS (SELECT week_num, sum(revenue) AS rev, sum(orders) AS ord, avg(gpm_pct) AS gpm
  FROM weekly_facts GROUP BY week_num)""",
    """latest AS (SELECT * FROM weekly_facts WHERE week_num = (SELECT max(week_num) FROM weekly_facts))""")
