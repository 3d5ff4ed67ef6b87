"""Report tables: headline cards, display tables and chart series.

Each table keeps its numbers beside the display strings, and cell colours become boolean
flag columns, so any reporting tool can render them. Rules test the stored 2-decimal values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.config import DEFAULT_THRESHOLDS, Thresholds
from opsledger.functions.expressions import (
    count_text,
    fixed,
    millions_text,
    pct_of,
    percent_text,
    r2,
    rupees_text,
    tier,
)
from opsledger.functions import sqltext as sql
from opsledger.functions.windows import previous
from opsledger.operators.categories import CATEGORY_SUMMARY_SQL
from opsledger.operators.regional import REGION_SCORECARD_ALL_PERIOD_SQL
from opsledger.operators.weekly import WEEKLY_REPORT_BASE_SQL, latest_vs_previous


def _num(x: float) -> str:
    return f"{x:g}"


def week_label(with_date: bool = False) -> Column:
    label = F.concat(F.lit("W"), F.col("week_num").cast("string"))
    if with_date:
        label = F.concat(label, F.lit("  "), F.col("week_start").cast("string"))
    return label


def _direction(up: Column) -> Column:
    return F.when(up, F.lit("Up")).when(~up, F.lit("Down"))


def kpi_cards(base: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Six headline cards for the latest week of the report base.

    Revenue, EBITDA margin and orders are judged against the previous week present; with a
    single week their tone is NULL.
    """
    latest = latest_vs_previous(base, keep=("gpm_pct", "budget_var_pct", "cpo"))
    no_prev = F.lit("No previous week")
    rev_note = F.coalesce(
        F.concat(_direction(F.col("revenue_up")), F.lit(" "),
                 fixed(F.abs("revenue_change_pct"), 1), F.lit("% vs previous week")),
        no_prev,
    )
    band_ok = F.col("gpm_pct").between(th.margin_low, th.margin_high)
    gpm_note = F.concat(
        F.when(band_ok, F.lit("Within")).otherwise(F.lit("Outside")),
        F.lit(f" target band {_num(th.margin_low)}–{_num(th.margin_high)}%"),
    )
    ebitda_note = F.coalesce(
        F.concat(_direction(F.col("ebitda_up")), F.lit(" "),
                 fixed(F.abs("ebitda_change_pts"), 1), F.lit(" pts vs previous week")),
        no_prev,
    )
    budget_good = F.col("budget_var_pct") >= 0
    budget_note = F.when(budget_good, F.lit("Above plan")).otherwise(F.lit("Below plan"))
    cost_good = F.col("cpo") <= th.cost_limit
    cost_note = F.concat(
        F.when(cost_good, F.lit("Within")).otherwise(F.lit("Above")),
        F.lit(f" ₹{_num(th.cost_limit)} limit"),
    )
    orders_note = F.coalesce(
        F.concat(_direction(F.col("orders_up")), F.lit(" vs previous week")), no_prev
    )

    def card(pos: int, kpi: str, value: Column, text: Column, note: Column, good: Column) -> Column:
        return F.struct(
            F.lit(pos).alias("position"),
            F.lit(kpi).alias("kpi"),
            value.cast("double").alias("value"),
            text.alias("value_text"),
            note.alias("note"),
            good.alias("is_good"),
        )

    cards = F.array(
        card(1, "Revenue", F.col("revenue"), millions_text("revenue", 1), rev_note, F.col("revenue_up")),
        card(2, "Gross margin", F.col("gpm_pct"), percent_text("gpm_pct", 1), gpm_note, band_ok),
        card(3, "EBITDA margin", F.col("ebitda_pct"), percent_text("ebitda_pct", 1), ebitda_note, F.col("ebitda_up")),
        card(4, "Versus budget", F.col("budget_var_pct"), percent_text("budget_var_pct", 1, sign=True), budget_note, budget_good),
        card(5, "Cost per order", F.col("cpo"), rupees_text("cpo", 1), cost_note, cost_good),
        card(6, "Orders", F.col("total_orders"), count_text("total_orders"), orders_note, F.col("orders_up")),
    )
    return latest.select(F.inline(cards))


def weekly_kpi_table(base: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The dashboard's weekly KPI table as display text, with budget and cost flags."""
    return base.select(
        "week_num",
        week_label(with_date=True).alias("week_label"),
        millions_text("revenue", 2).alias("revenue_text"),
        percent_text("budget_var_pct", 2, sign=True).alias("budget_var_text"),
        percent_text("gpm_pct", 1).alias("gpm_text"),
        percent_text("ebitda_pct", 1).alias("ebitda_text"),
        rupees_text("cpo", 1).alias("cpo_text"),
        count_text("total_orders").alias("orders_text"),
        (F.col("budget_var_pct") >= 0).alias("budget_ok"),
        (F.col("cpo") > th.cost_limit).alias("cost_breach"),
    )


def revenue_vs_budget_series(base: DataFrame) -> DataFrame:
    """Chart data: weekly actual and budget revenue in millions, week-over-week growth."""
    prev = previous("revenue")
    return base.select(
        "week_num",
        week_label().alias("week_label"),
        r2(F.col("revenue") / 1e6).alias("actual_m"),
        r2(F.col("budget") / 1e6).alias("budget_m"),
        r2(pct_of(F.col("revenue") - prev, prev)).alias("wow_growth_pct"),
    )


def margin_trend_series(base: DataFrame) -> DataFrame:
    """Chart data: weekly gross, EBITDA and opex percentages."""
    return base.select("week_num", week_label().alias("week_label"), "gpm_pct", "ebitda_pct", "opex_pct")


def region_scorecard_table(scorecard: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The all-period regional scorecard as display text beside the numbers."""
    return scorecard.select(
        "region", "revenue", "gpm_pct", "ebitda_pct", "orders", "cost_per_order", "budget_var",
        millions_text("revenue", 1).alias("revenue_text"),
        percent_text("gpm_pct", 1).alias("gpm_text"),
        percent_text("ebitda_pct", 1).alias("ebitda_text"),
        count_text("orders").alias("orders_text"),
        rupees_text("cost_per_order", 1).alias("cpo_text"),
        percent_text("budget_var", 1, sign=True).alias("budget_var_text"),
        (F.col("budget_var") >= 0).alias("budget_ok"),
        (F.col("cost_per_order") > th.cost_limit).alias("cost_breach"),
    )


def category_risk_table(
    summary: DataFrame,
    high: float = DEFAULT_THRESHOLDS.risk_high,
    medium: float = DEFAULT_THRESHOLDS.risk_medium,
) -> DataFrame:
    """Category return-risk table: counts, rate and revenue as text, with a risk tier."""
    return summary.select(
        "category", "orders", "returns", "return_rate_pct", "revenue",
        count_text("orders").alias("orders_text"),
        count_text("returns").alias("returns_text"),
        percent_text("return_rate_pct", 2).alias("return_rate_text"),
        millions_text("revenue", 1, thousands=True).alias("revenue_text"),
        tier("return_rate_pct", high, medium, ("high", "medium", "low")).alias("risk"),
    )



# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables stating the same results; see opsledger.functions.sqltext.
# DuckDB's format() rounds the binary double correctly with ties to even, like
# format_number.


def _from(source_sql: str, select: str) -> str:
    """Run ``select`` over the rows of another reference query, named ``src``."""
    return "WITH src AS (\n" + source_sql + "\n)\n" + select


WEEKLY_KPI_TABLE_SQL = _from(WEEKLY_REPORT_BASE_SQL, f"""SELECT week_num,
  'W' || CAST(week_num AS VARCHAR) || '  ' || strftime(week_start, '%Y-%m-%d') AS week_label,
  '₹' || format('{{:.2f}}', revenue / 1e6) || 'M' AS revenue_text,
  format('{{:+.2f}}', budget_var_pct) || '%' AS budget_var_text,
  format('{{:.1f}}', gpm_pct) || '%' AS gpm_text,
  format('{{:.1f}}', ebitda_pct) || '%' AS ebitda_text,
  '₹' || format('{{:.1f}}', cpo) AS cpo_text,
  format('{{:,d}}', total_orders) AS orders_text,
  budget_var_pct >= 0 AS budget_ok, cpo > {sql.d(52.0)} AS cost_breach
FROM src""")

REVENUE_VS_BUDGET_SERIES_SQL = _from(WEEKLY_REPORT_BASE_SQL, f"""SELECT week_num,
  'W' || CAST(week_num AS VARCHAR) AS week_label,
  {sql.r('revenue / 1e6', 2)} AS actual_m, {sql.r('budget / 1e6', 2)} AS budget_m,
  {sql.r(sql.pct('revenue - lag(revenue) OVER (ORDER BY week_num)', 'lag(revenue) OVER (ORDER BY week_num)'), 2)} AS wow_growth_pct
FROM src""")

MARGIN_TREND_SERIES_SQL = _from(WEEKLY_REPORT_BASE_SQL, """SELECT week_num,
  'W' || CAST(week_num AS VARCHAR) AS week_label, gpm_pct, ebitda_pct, opex_pct
FROM src""")

REGION_SCORECARD_TABLE_SQL = _from(REGION_SCORECARD_ALL_PERIOD_SQL, f"""SELECT region, revenue, gpm_pct,
  ebitda_pct, orders, cost_per_order, budget_var,
  '₹' || format('{{:.1f}}', revenue / 1e6) || 'M' AS revenue_text,
  format('{{:.1f}}', gpm_pct) || '%' AS gpm_text,
  format('{{:.1f}}', ebitda_pct) || '%' AS ebitda_text,
  format('{{:,d}}', orders) AS orders_text,
  '₹' || format('{{:.1f}}', cost_per_order) AS cpo_text,
  format('{{:+.1f}}', budget_var) || '%' AS budget_var_text,
  budget_var >= 0 AS budget_ok, cost_per_order > {sql.d(52.0)} AS cost_breach
FROM src""")

CATEGORY_RISK_TABLE_SQL = _from(CATEGORY_SUMMARY_SQL, f"""SELECT category, orders, returns,
  return_rate_pct, revenue,
  format('{{:,d}}', orders) AS orders_text, format('{{:,d}}', returns) AS returns_text,
  format('{{:.2f}}', return_rate_pct) || '%' AS return_rate_text,
  '₹' || format('{{:,.1f}}', revenue / 1e6) || 'M' AS revenue_text,
  {sql.tier('return_rate_pct', 10.0, 5.0, ('high', 'medium', 'low'))} AS risk
FROM src""")


def _direction_sql(up: str) -> str:
    return f"CASE WHEN {up} THEN 'Up' WHEN NOT {up} THEN 'Down' END"


KPI_CARDS_SQL = "WITH base AS (\n" + WEEKLY_REPORT_BASE_SQL + "\n),\n" + f"""lv AS (
  SELECT *, lag(revenue) OVER w AS prev_revenue, lag(ebitda_pct) OVER w AS prev_ebitda_pct,
    lag(total_orders) OVER w AS prev_total_orders
  FROM base WINDOW w AS (ORDER BY week_num)),
c AS (
  SELECT *, revenue > prev_revenue AS revenue_up, ebitda_pct > prev_ebitda_pct AS ebitda_up,
    total_orders > prev_total_orders AS orders_up,
    {sql.pct('revenue - prev_revenue', 'prev_revenue')} AS revenue_change_pct,
    ebitda_pct - prev_ebitda_pct AS ebitda_change_pts
  FROM lv WHERE week_num = (SELECT max(week_num) FROM base))
SELECT 1 AS position, 'Revenue' AS kpi, CAST(revenue AS DOUBLE) AS value,
  '₹' || format('{{:.1f}}', revenue / 1e6) || 'M' AS value_text,
  coalesce({_direction_sql('revenue_up')} || ' ' || format('{{:.1f}}', abs(revenue_change_pct)) || '% vs previous week',
           'No previous week') AS note,
  revenue_up AS is_good FROM c
UNION ALL SELECT 2, 'Gross margin', gpm_pct, format('{{:.1f}}', gpm_pct) || '%',
  CASE WHEN gpm_pct BETWEEN 38.0 AND 42.0 THEN 'Within' ELSE 'Outside' END || ' target band 38–42%',
  gpm_pct BETWEEN 38.0 AND 42.0 FROM c
UNION ALL SELECT 3, 'EBITDA margin', ebitda_pct, format('{{:.1f}}', ebitda_pct) || '%',
  coalesce({_direction_sql('ebitda_up')} || ' ' || format('{{:.1f}}', abs(ebitda_change_pts)) || ' pts vs previous week',
           'No previous week'),
  ebitda_up FROM c
UNION ALL SELECT 4, 'Versus budget', budget_var_pct, format('{{:+.1f}}', budget_var_pct) || '%',
  CASE WHEN budget_var_pct >= 0 THEN 'Above plan' ELSE 'Below plan' END, budget_var_pct >= 0 FROM c
UNION ALL SELECT 5, 'Cost per order', cpo, '₹' || format('{{:.1f}}', cpo),
  CASE WHEN cpo <= 52.0 THEN 'Within' ELSE 'Above' END || ' ₹52 limit', cpo <= 52.0 FROM c
UNION ALL SELECT 6, 'Orders', CAST(total_orders AS DOUBLE), format('{{:,d}}', total_orders),
  coalesce({_direction_sql('orders_up')} || ' vs previous week', 'No previous week'), orders_up FROM c"""
