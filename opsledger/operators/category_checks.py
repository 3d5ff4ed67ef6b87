"""Category lines against the unit reports and the standard return rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.config import DEFAULT_RETURN_RATE
from opsledger.functions import sqltext as sql
from opsledger.functions.expressions import normalized, pct_of, r2
from opsledger.functions.joins import checked_broadcast
from opsledger.operators.ingest import CURRENT_FACTS_SQL, CURRENT_LINES_SQL

AGREES = "agrees"


def reconcile_reports(current: DataFrame, lines: DataFrame, tolerance_pct: float = 2.0) -> DataFrame:
    """Each unit-week's report beside the sum of its category lines.

    Status: missing_report, missing_categories, agrees (revenue within the tolerance) or
    differs. Every report and every line counts in exactly one row.
    """
    reports = current.select("unit_id", "week_num", F.col("revenue").alias("report_revenue"), F.col("orders").alias("report_orders"))
    sums = lines.groupBy("unit_id", "week_num").agg(F.sum("revenue").alias("category_revenue"), F.sum("orders").alias("category_orders"))
    gap = F.col("report_revenue") - F.col("category_revenue")
    status = (
        F.when(F.col("report_revenue").isNull(), "missing_report")
        .when(F.col("category_revenue").isNull(), "missing_categories")
        .when(100 * F.abs(gap) <= tolerance_pct * F.col("report_revenue"), AGREES)
        .otherwise("differs")
    )
    return reports.join(sums, ["unit_id", "week_num"], "full_outer").select(
        "unit_id",
        "week_num",
        "report_revenue",
        "category_revenue",
        gap.alias("revenue_gap"),
        "report_orders",
        "category_orders",
        (F.col("report_orders") - F.col("category_orders")).alias("orders_gap"),
        status.alias("status"),
    )


def return_hotspots(
    lines: DataFrame, params: DataFrame, limit: float = 3.0, default_rate: float = DEFAULT_RETURN_RATE
) -> DataFrame:
    """Units whose returns in a category exceed the standard rate by more than ``limit``
    standard deviations of a binomial count. Lines without returns are left out."""
    rates = checked_broadcast(params.select(normalized("category").alias("category"), F.col("return_rate").alias("_rate")))
    sums = lines.where("returns IS NOT NULL").groupBy("unit_id", "category").agg(
        F.sum("orders").alias("orders"), F.sum("returns").alias("returns")
    )
    rate = F.coalesce("_rate", F.lit(default_rate))
    expected = F.col("orders") * rate
    z_score = F.try_divide(F.col("returns") - expected, F.sqrt(expected * (1 - rate)))
    return sums.join(rates, "category", "left").select(
        "unit_id",
        "category",
        "orders",
        "returns",
        r2(pct_of("returns", "orders")).alias("return_rate_pct"),
        expected.alias("expected_returns"),
        z_score.alias("z_score"),
    ).where(F.col("z_score") > limit)


def returns_margin_impact(current: DataFrame, lines: DataFrame) -> DataFrame:
    """Points of gross margin that each category loses to returned orders.

    A line earns the margin of its unit's report. Returned goods count as lost, so a refund
    lowers profit in full. Lines without orders or without a report with revenue are left out.
    """
    margins = current.where("revenue <> 0").select("unit_id", "week_num", (F.col("gross_profit") / F.col("revenue")).alias("_margin"))
    returned = F.least(F.coalesce("returns", F.lit(0)), F.col("orders"))
    sums = (
        lines.where("orders > 0")
        .join(margins, ["unit_id", "week_num"])
        .groupBy("category")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum(F.col("revenue") * returned / F.col("orders")).alias("refunds"),
            F.sum(F.col("revenue") * F.col("_margin")).alias("gross_profit"),
        )
    )
    before = pct_of("gross_profit", "revenue")
    after = pct_of(F.col("gross_profit") - F.col("refunds"), F.col("revenue") - F.col("refunds"))
    return sums.withColumns(
        {"gpm_pct": r2(before), "gpm_after_refunds_pct": r2(after), "points_lost": r2(before - after)}
    )


# ------------------------------------------------------------------ reference SQL

_BOTH = "WITH " + CURRENT_FACTS_SQL + ",\n" + CURRENT_LINES_SQL

RECONCILE_REPORTS_SQL = _BOTH + """,
sums AS (
  SELECT unit_id, week_num, sum(revenue) AS category_revenue, CAST(sum(orders) AS BIGINT) AS category_orders
  FROM current_lines GROUP BY unit_id, week_num
)
SELECT unit_id, week_num, f.revenue AS report_revenue, category_revenue, f.revenue - category_revenue AS revenue_gap,
  f.orders AS report_orders, category_orders, f.orders - category_orders AS orders_gap,
  CASE WHEN f.revenue IS NULL THEN 'missing_report' WHEN category_revenue IS NULL THEN 'missing_categories'
       WHEN 100 * abs(f.revenue - category_revenue) <= 2 * f.revenue THEN 'agrees' ELSE 'differs' END AS status
FROM current_facts f FULL JOIN sums USING (unit_id, week_num)"""

RETURN_HOTSPOTS_SQL = "WITH " + CURRENT_LINES_SQL + f""",
sums AS (
  SELECT unit_id, category, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(returns) AS BIGINT) AS returns
  FROM current_lines WHERE returns IS NOT NULL GROUP BY unit_id, category
),
rated AS (
  SELECT s.*, coalesce(p.return_rate, {sql.d(DEFAULT_RETURN_RATE)}) AS rate
  FROM sums s LEFT JOIN category_params p ON upper(trim(p.category)) = s.category
)
SELECT unit_id, category, orders, returns, {sql.r(sql.pct("returns", "orders"), 2)} AS return_rate_pct,
  orders * rate AS expected_returns, (returns - orders * rate) / nullif(sqrt(orders * rate * (1 - rate)), 0) AS z_score
FROM rated WHERE (returns - orders * rate) / nullif(sqrt(orders * rate * (1 - rate)), 0) > 3"""

RETURNS_MARGIN_IMPACT_SQL = _BOTH + f""",
sums AS (
  SELECT l.category, sum(l.revenue) AS revenue,
    sum(l.revenue * least(coalesce(l.returns, 0), l.orders) / l.orders) AS refunds,
    sum(l.revenue * (f.gross_profit / f.revenue)) AS gross_profit
  FROM current_lines l JOIN current_facts f USING (unit_id, week_num)
  WHERE l.orders > 0 AND f.revenue <> 0 GROUP BY l.category
),
margins AS (
  SELECT *, {sql.pct("gross_profit", "revenue")} AS before,
    {sql.pct("gross_profit - refunds", "revenue - refunds")} AS after
  FROM sums
)
SELECT category, revenue, refunds, gross_profit, {sql.r("before", 2)} AS gpm_pct,
  {sql.r("after", 2)} AS gpm_after_refunds_pct, {sql.r("before - after", 2)} AS points_lost
FROM margins"""
