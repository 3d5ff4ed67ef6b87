"""Week-by-region and week-by-region-by-category fact tables.

Both are hash aggregates with a partial (map-side) step, so a hot region is summed where it
is read and only one partial row per group and task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.functions.expressions import at_least_one, r2, ratio, ratio_pct
from opsledger.functions import sqltext as sql
from opsledger.operators.ingest import (
    CURRENT_FACTS_SQL,
    CURRENT_LINES_SQL,
    FACT_KPIS_SQL,
    add_fact_kpis,
)

SUMMED_FACTS = (
    "revenue", "net_revenue", "budget_revenue", "cogs", "gross_profit", "opex",
    "marketing_spend", "fulfillment_cost", "ebitda", "orders", "budget_orders", "headcount",
)

WEEKLY_FACT_COLUMNS = (
    "week_num", "region", "week_start", *SUMMED_FACTS, "avg_order_value", "cost_per_order",
    "gpm_pct", "ebitda_margin_pct", "opex_pct", "budget_var_pct", "rev_per_headcount",
)


def build_weekly_ops(current: DataFrame) -> DataFrame:
    """Roll current unit-weeks up to one row per (week_num, region) with sums and KPIs on
    the sums."""
    sums = current.groupBy("week_num", "region").agg(
        F.min("week_start").alias("week_start"),
        *[F.sum(c).alias(c) for c in SUMMED_FACTS],
    )
    return add_fact_kpis(sums).select(*WEEKLY_FACT_COLUMNS)


PRODUCT_FACT_COLUMNS = (
    "week_num", "region", "category", "week_start", "revenue", "orders", "returns",
    "net_orders", "return_rate_pct", "avg_order_value",
)


def add_category_kpis(df: DataFrame) -> DataFrame:
    """Net orders, return rate and order value; the divisor is at least one order."""
    return df.withColumns(
        {
            "net_orders": F.col("orders") - F.col("returns"),
            "return_rate_pct": r2(ratio_pct("returns", at_least_one("orders"))),
            "avg_order_value": r2(ratio("revenue", at_least_one("orders"))),
        }
    )


def build_product_data(lines: DataFrame) -> DataFrame:
    """Roll current category lines up to one row per (week_num, region, category)."""
    sums = lines.groupBy("week_num", "region", "category").agg(
        F.min("week_start").alias("week_start"),
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("returns").alias("returns"),
    )
    return add_category_kpis(sums).select(*PRODUCT_FACT_COLUMNS)


# ------------------------------------------------------------------ reference SQL


WEEKLY_FACTS_SQL = CURRENT_FACTS_SQL + """,
weekly_sums AS (
  SELECT week_num, region, min(week_start) AS week_start,
    sum(revenue) AS revenue, sum(net_revenue) AS net_revenue, sum(budget_revenue) AS budget_revenue,
    sum(cogs) AS cogs, sum(gross_profit) AS gross_profit, sum(opex) AS opex,
    sum(marketing_spend) AS marketing_spend, sum(fulfillment_cost) AS fulfillment_cost,
    sum(ebitda) AS ebitda, CAST(sum(orders) AS BIGINT) AS orders,
    CAST(sum(budget_orders) AS BIGINT) AS budget_orders, CAST(sum(headcount) AS BIGINT) AS headcount
  FROM current_facts GROUP BY week_num, region
),
weekly_facts AS (
  SELECT *,
    """ + FACT_KPIS_SQL + """
  FROM weekly_sums
)"""

BUILD_WEEKLY_OPS_SQL = "WITH " + WEEKLY_FACTS_SQL + "\nSELECT * FROM weekly_facts"

CATEGORY_KPIS_SQL = ",\n    ".join([
    "orders - returns AS net_orders",
    f"{sql.r(sql.ratio_pct('returns', 'greatest(orders, 1)'), 2)} AS return_rate_pct",
    f"{sql.r(sql.div('revenue', 'greatest(orders, 1)'), 2)} AS avg_order_value",
])

PRODUCT_FACTS_SQL = CURRENT_LINES_SQL + """,
product_sums AS (
  SELECT week_num, region, category, min(week_start) AS week_start, sum(revenue) AS revenue,
    CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(returns) AS BIGINT) AS returns
  FROM current_lines GROUP BY week_num, region, category
),
product_facts AS (
  SELECT *,
    """ + CATEGORY_KPIS_SQL + """
  FROM product_sums
)"""

BUILD_PRODUCT_DATA_SQL = "WITH " + PRODUCT_FACTS_SQL + "\nSELECT * FROM product_facts"
