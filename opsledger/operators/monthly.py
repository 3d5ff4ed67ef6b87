"""Monthly profit and loss statement from the week-by-region facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.functions import sqltext as sql
from opsledger.functions.expressions import change_pct, pct_of, r0, r2
from opsledger.operators.facts import WEEKLY_FACTS_SQL
from opsledger.operators.plan import week_start_of

COMPANY = "ALL"

AMOUNTS = (
    "revenue", "net_revenue", "budget_revenue", "cogs", "gross_profit", "opex", "ebitda",
    "marketing_spend", "fulfillment_cost",
)


def monthly_pnl(weekly: DataFrame) -> DataFrame:
    """P&L per calendar month and region, and for the company as region 'ALL'.

    A week that crosses a month end is split by days, a seventh of every amount each.
    Amounts are multiplied by days and divided by seven once at the end, so whole rupees are
    summed exactly. NULL amounts are skipped.
    """
    levels = weekly.withColumn("region", F.explode(F.array("region", F.lit(COMPANY))))
    weeks = levels.groupBy("week_num", "region").agg(*[F.sum(c).alias(c) for c in AMOUNTS])
    monday = week_start_of(F.col("week_num"))
    month, next_month = F.trunc(monday, "month"), F.trunc(F.date_add(monday, 6), "month")
    before = F.when(month == next_month, 7).otherwise(F.date_diff(next_month, monday))
    parts = F.array(
        F.struct(month.alias("month"), before.alias("days")),
        F.struct(next_month.alias("month"), (7 - before).alias("days")),
    )
    split = weeks.select("region", *AMOUNTS, F.inline(parts)).where("days > 0")
    sums = split.groupBy("month", "region").agg(
        F.sum("days").alias("days_covered"), *[(F.sum(F.col(c) * F.col("days")) / 7).alias(c) for c in AMOUNTS]
    )
    costs = F.coalesce("marketing_spend", F.lit(0.0)) + F.coalesce("fulfillment_cost", F.lit(0.0))
    full = sums.withColumn("operating_profit", F.col("ebitda") - costs)
    return full.select(
        "month",
        "region",
        "days_covered",
        *[r0(c).alias(c) for c in (*AMOUNTS, "operating_profit")],
        r2(pct_of("gross_profit", "revenue")).alias("gpm_pct"),
        r2(pct_of("ebitda", "revenue")).alias("ebitda_margin_pct"),
        r2(pct_of("operating_profit", "revenue")).alias("operating_margin_pct"),
        r2(change_pct("revenue", "budget_revenue")).alias("budget_var_pct"),
    )


# ------------------------------------------------------------------ reference SQL
# Stated day by day: each of a week's seven days carries a seventh of its amounts.

MONTHLY_PNL_SQL = "WITH " + WEEKLY_FACTS_SQL + f""",
days AS (
  SELECT CAST(date_trunc('month', DATE '2024-01-01' + CAST(7 * (f.week_num - 1) + d.d AS INTEGER)) AS DATE) AS month,
    DATE '2024-01-01' + CAST(7 * (f.week_num - 1) + d.d AS INTEGER) AS day, f.*
  FROM weekly_facts f, (SELECT unnest(range(7)) AS d) d
),
levels AS (SELECT * FROM days UNION ALL SELECT * REPLACE ('{COMPANY}' AS region) FROM days),
sums AS (
  SELECT month, region, count(DISTINCT day) AS days_covered,
    {", ".join(f"sum({c}) / 7 AS {c}" for c in AMOUNTS)}
  FROM levels GROUP BY month, region
),
profits AS (
  SELECT *, ebitda - coalesce(marketing_spend, 0) - coalesce(fulfillment_cost, 0) AS operating_profit FROM sums
)
SELECT month, region, days_covered,
  {", ".join(f"{sql.r(c, 0)} AS {c}" for c in (*AMOUNTS, "operating_profit"))},
  {sql.r(sql.pct("gross_profit", "revenue"), 2)} AS gpm_pct,
  {sql.r(sql.pct("ebitda", "revenue"), 2)} AS ebitda_margin_pct,
  {sql.r(sql.pct("operating_profit", "revenue"), 2)} AS operating_margin_pct,
  {sql.r(sql.pct("revenue - budget_revenue", "budget_revenue"), 2)} AS budget_var_pct
FROM profits"""
