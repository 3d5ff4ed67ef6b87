"""From raw submissions to current facts.

Raw weekly reports arrive with revisions, exact repeats, late rows and spelling variants.
The current fact for a unit-week is its latest valid report: latest ``submitted_at``, ties
to the higher ``report_id``. Exact repeats share a ``report_id`` and collapse to one.

The latest-per-key step is ``row_number() == 1`` over the key. Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so repeated copies are dropped on the map side and
a hot group of copies never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.config import DEFAULT_PLAN, FIRST_WEEK, LAST_WEEK, PlanSettings
from opsledger.functions.expressions import normalized, r0, r2, ratio, ratio_pct, trunc_long
from opsledger.functions import sqltext as sql

OPS_MEASURES = ("revenue", "cogs", "opex", "fulfillment_cost", "orders")

CURRENT_FACT_COLUMNS = (
    "unit_id", "week_num", "report_id", "region", "week_start", "revenue", "net_revenue",
    "budget_revenue", "cogs", "gross_profit", "opex", "marketing_spend", "fulfillment_cost",
    "ebitda", "orders", "budget_orders", "headcount", "avg_order_value", "cost_per_order",
    "gpm_pct", "ebitda_margin_pct", "opex_pct", "budget_var_pct", "rev_per_headcount",
)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of every key under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# ------------------------------------------------------------------ weekly reports

def ops_rejection_reason() -> Column:
    """First validation rule a raw weekly report breaks, NULL for a valid report."""
    week_ok = F.col("week_num").between(FIRST_WEEK, LAST_WEEK)
    missing = F.lit(False)
    negative = F.lit(False)
    for m in OPS_MEASURES:
        missing = missing | F.col(m).isNull()
        negative = negative | (F.col(m) < 0)
    return (
        F.when(~week_ok | F.col("week_num").isNull(), "week_out_of_range")
        .when(missing, "missing_measure")
        .when(negative, "negative_measure")
    )


def ops_report_is_valid() -> Column:
    """The validation rules as one conjunction of simple comparisons, which Spark pushes
    down to the Parquet scan. NULL measures fail because ``NULL >= 0`` is not true."""
    cond = F.col("week_num").between(FIRST_WEEK, LAST_WEEK)
    for m in OPS_MEASURES:
        cond = cond & (F.col(m) >= 0)
    return cond


def valid_ops_reports(raw: DataFrame) -> DataFrame:
    return raw.where(ops_report_is_valid())


def quarantine_ops_reports(raw: DataFrame) -> DataFrame:
    """One row per distinct invalid report with the first rule it breaks."""
    return (
        raw.withColumn("reason", ops_rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("report_id", "unit_id", "week_num", "submitted_at", "reason")
        .dropDuplicates(["report_id"])
    )


def current_ops_reports(raw: DataFrame) -> DataFrame:
    """The winning valid raw report of every (unit_id, week_num)."""
    return latest_per_key(
        valid_ops_reports(raw),
        ["unit_id", "week_num"],
        [F.desc("submitted_at"), F.desc("report_id")],
    )


def plan_growth(week_num: Column, plan: PlanSettings = DEFAULT_PLAN) -> Column:
    """Linear plan growth g = 1 + rate * (week_num - 1)."""
    return F.lit(1.0) + (week_num - 1) * plan.growth_rate


def add_fact_kpis(df: DataFrame) -> DataFrame:
    """Unit KPIs on a row: order value, cost per order, margins, budget variance, revenue
    per head. Ratios divide first and are NULL for a zero or NULL divisor."""
    return df.withColumns(
        {
            "avg_order_value": r2(ratio("revenue", "orders")),
            "cost_per_order": r2(ratio("fulfillment_cost", "orders")),
            "gpm_pct": r2(ratio_pct("gross_profit", "revenue")),
            "ebitda_margin_pct": r2(ratio_pct("ebitda", "revenue")),
            "opex_pct": r2(ratio_pct("opex", "revenue")),
            "budget_var_pct": r2(
                ratio_pct(F.col("revenue") - F.col("budget_revenue"), "budget_revenue")
            ),
            "rev_per_headcount": r0(ratio("revenue", "headcount")),
        }
    )


def planned_revenue(plan: PlanSettings = DEFAULT_PLAN) -> Column:
    """Plan revenue of a row with its unit's ``base_rev`` and a ``week_num``."""
    return r0(F.col("base_rev") * plan_growth(F.col("week_num"), plan) * plan.plan_factor)


def enrich_ops_reports(
    current: DataFrame,
    units: DataFrame | None,
    plan: PlanSettings = DEFAULT_PLAN,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Add P&L, the unit's plan and unit KPIs to current raw reports.

    The join to ``ops_units`` carries three columns; Spark broadcasts it when its size
    estimate is under the broadcast threshold and shuffles both sides otherwise. Without
    ``units`` there is no join and the plan columns are NULL.
    """
    g = plan_growth(F.col("week_num"), plan)
    if units is None:
        planned = current.withColumns({"base_rev": F.lit(None).cast("double"), "base_orders": F.lit(None).cast("long")})
    else:
        planned = current.join(units.select("unit_id", "base_rev", "base_orders"), "unit_id", "left")
    df = planned.withColumns(
        {
            "region": normalized("region"),
            "net_revenue": F.col("revenue") - r0(F.coalesce(F.col("discount"), F.lit(0.0))),
            "gross_profit": F.col("revenue") - F.col("cogs"),
            "ebitda": F.col("revenue") - F.col("cogs") - F.col("opex"),
            "budget_revenue": planned_revenue(plan),
            "budget_orders": trunc_long(F.col("base_orders") * g * plan.plan_factor),
        }
    )
    return add_fact_kpis(df).select(*CURRENT_FACT_COLUMNS, *extra_columns)


def ingest_ops_reports(
    raw: DataFrame,
    units: DataFrame | None,
    plan: PlanSettings = DEFAULT_PLAN,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Current facts: one enriched row per unit-week from its latest valid report.

    ``extra_columns`` keeps more raw columns, e.g. ``submitted_at`` for a table that is
    later merged with newer reports.
    """
    return enrich_ops_reports(current_ops_reports(raw), units, plan, extra_columns)


def reports_as_of(raw: DataFrame, as_of: Column) -> DataFrame:
    """Raw reports that had arrived by ``as_of``."""
    return raw.where(F.col("submitted_at") <= as_of)


# ------------------------------------------------------------------ category lines

CATEGORY_LINE_COLUMNS = (
    "unit_id", "week_num", "category", "line_id", "region", "week_start", "revenue",
    "orders", "returns",
)


def category_rejection_reason() -> Column:
    """First validation rule a raw category line breaks, NULL for a valid line."""
    cat = F.trim(F.col("category"))
    return (
        F.when(F.col("category").isNull() | (cat == ""), "missing_category")
        .when(F.col("revenue").isNull(), "missing_revenue")
        .when((F.col("revenue") < 0) | (F.col("orders") < 0) | F.col("orders").isNull(),
              "negative_measure")
    )


def quarantine_category_lines(raw: DataFrame) -> DataFrame:
    return (
        raw.withColumn("reason", category_rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("line_id", "unit_id", "week_num", "category", "submitted_at", "reason")
        .dropDuplicates(["line_id"])
    )


def ingest_category_reports(raw: DataFrame) -> DataFrame:
    """Current category lines: the latest valid line per (unit, week, category), with
    category and region trimmed and upper-cased. Unknown categories are kept."""
    is_valid = (
        F.col("category").isNotNull()
        & (F.trim(F.col("category")) != "")
        & (F.col("revenue") >= 0)
        & (F.col("orders") >= 0)
    )
    valid = raw.where(is_valid).withColumns(
        {"category": normalized("category"), "region": normalized("region")}
    )
    current = latest_per_key(
        valid,
        ["unit_id", "week_num", "category"],
        [F.desc("submitted_at"), F.desc("line_id")],
    )
    return current.select(*CATEGORY_LINE_COLUMNS)


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables stating the same results; see opsledger.functions.sqltext.

FACT_KPIS_SQL = ",\n    ".join([
    f"{sql.r(sql.div('revenue', 'orders'), 2)} AS avg_order_value",
    f"{sql.r(sql.div('fulfillment_cost', 'orders'), 2)} AS cost_per_order",
    f"{sql.r(sql.ratio_pct('gross_profit', 'revenue'), 2)} AS gpm_pct",
    f"{sql.r(sql.ratio_pct('ebitda', 'revenue'), 2)} AS ebitda_margin_pct",
    f"{sql.r(sql.ratio_pct('opex', 'revenue'), 2)} AS opex_pct",
    f"{sql.r(sql.ratio_pct('revenue - budget_revenue', 'budget_revenue'), 2)} AS budget_var_pct",
    f"{sql.r(sql.div('revenue', 'headcount'), 0)} AS rev_per_headcount",
])

_GROWTH_SQL = f"(1.0 + (c.week_num - 1) * {sql.d(DEFAULT_PLAN.growth_rate)})"

VALID_REPORTS_SQL = f"""valid_reports AS (
  SELECT * FROM weekly_ops
  WHERE week_num BETWEEN {FIRST_WEEK} AND {LAST_WEEK}
    AND revenue >= 0 AND cogs >= 0 AND opex >= 0 AND fulfillment_cost >= 0 AND orders >= 0
)"""

CURRENT_REPORTS_SQL = VALID_REPORTS_SQL + """,
current_reports AS (
  SELECT * FROM valid_reports
  QUALIFY row_number() OVER (
    PARTITION BY unit_id, week_num ORDER BY submitted_at DESC, report_id DESC) = 1
)"""

CURRENT_FACTS_SQL = CURRENT_REPORTS_SQL + f""",
current_base AS (
  SELECT c.unit_id, c.week_num, c.report_id, upper(trim(c.region)) AS region, c.week_start,
    c.revenue,
    c.revenue - {sql.r('coalesce(c.discount, 0.0)', 0)} AS net_revenue,
    {sql.r(f'u.base_rev * {_GROWTH_SQL} * {sql.d(DEFAULT_PLAN.plan_factor)}', 0)} AS budget_revenue,
    c.cogs, c.revenue - c.cogs AS gross_profit, c.opex, c.marketing_spend, c.fulfillment_cost,
    c.revenue - c.cogs - c.opex AS ebitda, c.orders,
    CAST(trunc(u.base_orders * {_GROWTH_SQL} * {sql.d(DEFAULT_PLAN.plan_factor)}) AS BIGINT) AS budget_orders,
    c.headcount, c.submitted_at
  FROM current_reports c LEFT JOIN ops_units u ON c.unit_id = u.unit_id
),
current_facts AS (
  SELECT *,
    {FACT_KPIS_SQL}
  FROM current_base
)"""

INGEST_OPS_REPORTS_SQL = "WITH " + CURRENT_FACTS_SQL + "\nSELECT " + ", ".join(CURRENT_FACT_COLUMNS) + " FROM current_facts"

QUARANTINE_OPS_REPORTS_SQL = f"""SELECT DISTINCT report_id, unit_id, week_num, submitted_at,
  CASE WHEN week_num IS NULL OR week_num NOT BETWEEN {FIRST_WEEK} AND {LAST_WEEK} THEN 'week_out_of_range'
       WHEN revenue IS NULL OR cogs IS NULL OR opex IS NULL OR fulfillment_cost IS NULL OR orders IS NULL
         THEN 'missing_measure'
       WHEN revenue < 0 OR cogs < 0 OR opex < 0 OR fulfillment_cost < 0 OR orders < 0 THEN 'negative_measure'
  END AS reason
FROM weekly_ops
WHERE week_num IS NULL OR week_num NOT BETWEEN {FIRST_WEEK} AND {LAST_WEEK}
   OR revenue IS NULL OR cogs IS NULL OR opex IS NULL OR fulfillment_cost IS NULL OR orders IS NULL
   OR revenue < 0 OR cogs < 0 OR opex < 0 OR fulfillment_cost < 0 OR orders < 0"""

CURRENT_LINES_SQL = """valid_lines AS (
  SELECT line_id, unit_id, upper(trim(region)) AS region, week_num, week_start,
    upper(trim(category)) AS category, revenue, orders, returns, submitted_at
  FROM category_ops
  WHERE category IS NOT NULL AND trim(category) <> '' AND revenue >= 0 AND orders >= 0
),
current_lines AS (
  SELECT unit_id, week_num, category, line_id, region, week_start, revenue, orders, returns
  FROM valid_lines
  QUALIFY row_number() OVER (
    PARTITION BY unit_id, week_num, category ORDER BY submitted_at DESC, line_id DESC) = 1
)"""

INGEST_CATEGORY_REPORTS_SQL = "WITH " + CURRENT_LINES_SQL + "\nSELECT * FROM current_lines"
