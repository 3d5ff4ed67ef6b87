"""Rule-based management commentary.

Each rule is a column expression over the weekly report base, so it is evaluated for every
week; the management commentary then picks the latest week. Observations state the figures
in fixed decimals; actions follow the branch the rule took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.config import DEFAULT_THRESHOLDS, Thresholds
from opsledger.functions.expressions import fixed
from opsledger.operators.categories import WORST_RETURN_CATEGORY_SQL, worst_return_category
from opsledger.operators.weekly import WEEKLY_REPORT_BASE_SQL, keep_latest_week

def _m(c: str, decimals: int = 2) -> Column:
    """Rupees in millions for a sentence: ₹12.34M."""
    return F.concat(F.lit("₹"), fixed(F.col(c) / 1e6, decimals), F.lit("M"))


def _num(x: float) -> str:
    return f"{x:g}"


def budget_comment() -> Column:
    """Revenue against budget: beat or missed, by how much, actual and plan."""
    value = F.col("budget_var_pct")
    good = F.coalesce(value >= 0, F.lit(False))
    observation = F.concat(
        F.lit("Revenue "),
        F.when(good, F.lit("beat")).otherwise(F.lit("missed")),
        F.lit(" budget by "), fixed(F.abs(value), 1), F.lit("%: actual "), _m("revenue"),
        F.lit(" against a plan of "), _m("budget"), F.lit("."),
    )
    action = F.when(
        good, F.lit("Keep the current course; the plan is being met.")
    ).otherwise(F.lit("Investigate the demand shortfall and review the promotion calendar."))
    return _comment("Revenue vs Budget", value, observation, action, good)


def margin_band(low: float, high: float) -> Column:
    value = F.col("gpm_pct")
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(value < low, F.lit("below"))
        .when(value > high, F.lit("above"))
        .otherwise(F.lit("within"))
    )


def margin_comment(low: float = DEFAULT_THRESHOLDS.margin_low, high: float = DEFAULT_THRESHOLDS.margin_high) -> Column:
    """Gross margin against the target band (bounds inclusive)."""
    value = F.col("gpm_pct")
    band = margin_band(low, high)
    good = F.coalesce(band == "within", F.lit(False))
    observation = F.concat(
        F.lit("Gross margin is "), fixed(value, 1), F.lit("%, "), band,
        F.lit(f" the {_num(low)}–{_num(high)}% band, on gross profit of "), _m("gross_profit"), F.lit("."),
    )
    action = (
        F.when(band == "within", F.lit("Hold current pricing."))
        .when(band == "below", F.lit("Review input costs and supplier terms."))
        .otherwise(F.lit("Check pricing competitiveness and whether the business is underinvesting."))
    )
    return _comment("Gross Profit Margin", value, observation, action, good)


def cost_comment(limit: float = DEFAULT_THRESHOLDS.cost_limit) -> Column:
    """Cost per order (2-decimal value) against the limit."""
    value = F.col("cpo")
    good = F.coalesce(value <= limit, F.lit(False))
    observation = F.concat(
        F.lit("Cost per order is ₹"), fixed(value, 1), F.lit(f" against the ₹{_num(limit)} limit, on fulfilment spend of "),
        _m("fulfillment_cost"), F.lit("."),
    )
    action = F.when(good, F.lit("Keep watching the carrier mix.")).otherwise(
        F.lit("Escalate to the logistics team to bring fulfilment cost back under the limit.")
    )
    return _comment("Cost per Order", value, observation, action, good)


def ebitda_comment(floor: float = DEFAULT_THRESHOLDS.ebitda_floor) -> Column:
    """EBITDA margin against the floor."""
    value = F.col("ebitda_pct")
    good = F.coalesce(value >= floor, F.lit(False))
    observation = F.concat(
        F.lit("EBITDA margin is "), fixed(value, 1), F.lit("% on EBITDA of "), _m("ebitda"),
        F.lit(", with opex at "), fixed(F.col("opex_pct"), 1), F.lit("% of revenue."),
    )
    action = F.when(good, F.lit("Consider reinvesting part of the margin in growth.")).otherwise(
        F.lit("Cut non-essential opex to restore the margin.")
    )
    return _comment("EBITDA Margin", value, observation, action, good)


def _comment(kpi: str, value: Column, observation: Column, action: Column, good: Column) -> Column:
    return F.struct(
        F.lit(kpi).alias("kpi"), value.alias("value"), observation.alias("observation"),
        action.alias("action"), good.alias("is_good"),
    )


def _per_week(base: DataFrame, comment: Column) -> DataFrame:
    return base.select("week_num", comment.alias("_c")).select(
        "week_num", "_c.kpi", "_c.value", "_c.observation", "_c.action", "_c.is_good"
    )


def commentary_budget(base: DataFrame) -> DataFrame:
    """Rule-based comment per week on revenue against budget."""
    return _per_week(base, budget_comment())


def commentary_margin(base: DataFrame, low: float = DEFAULT_THRESHOLDS.margin_low,
                      high: float = DEFAULT_THRESHOLDS.margin_high) -> DataFrame:
    """Rule-based comment per week on gross margin against the band, with the band."""
    return base.select(
        "week_num", margin_comment(low, high).alias("_c"), margin_band(low, high).alias("band")
    ).select("week_num", "_c.kpi", "_c.value", "_c.observation", "_c.action", "_c.is_good", "band")


def commentary_cost(base: DataFrame, limit: float = DEFAULT_THRESHOLDS.cost_limit) -> DataFrame:
    """Rule-based comment per week on cost per order against the limit."""
    return _per_week(base, cost_comment(limit))


def commentary_ebitda(base: DataFrame, floor: float = DEFAULT_THRESHOLDS.ebitda_floor) -> DataFrame:
    """Rule-based comment per week on EBITDA margin against the floor."""
    return _per_week(base, ebitda_comment(floor))


def commentary_returns(product: DataFrame, limit: float = DEFAULT_THRESHOLDS.returns_limit) -> DataFrame:
    """The worst return category over all weeks against the return-rate limit."""
    worst = worst_return_category(product, 1)
    rate = F.col("return_rate_pct")
    observation = F.concat(
        F.col("category"), F.lit(" has the highest return rate at "), fixed(rate, 1), F.lit("%."),
    )
    action = F.concat(F.lit("Ask the "), F.col("category"), F.lit(" team to review product quality."))
    return worst.select(
        F.lit("Category Returns").alias("kpi"),
        "category",
        "return_rate_pct",
        observation.alias("observation"),
        action.alias("action"),
        F.coalesce(rate <= limit, F.lit(False)).alias("is_good"),
    )


def management_commentary(base: DataFrame, product: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Budget, margin, cost and EBITDA comments for the latest week, then the returns
    comment, all stamped with the latest week.

    The four weekly comments come from one pass over the latest base row; the returns row
    is stamped by an unpartitioned window over the five result rows.
    """
    comments = [
        budget_comment(),
        margin_comment(th.margin_low, th.margin_high),
        cost_comment(th.cost_limit),
        ebitda_comment(th.ebitda_floor),
    ]
    rows = F.array(*[
        F.struct(F.lit(pos).alias("position"), c.kpi.alias("kpi"), c.observation.alias("observation"),
                 c.action.alias("action"), c.is_good.alias("is_good"))
        for pos, c in enumerate(comments, start=1)
    ])
    weekly_rows = keep_latest_week(base).select("week_num", "week_start", F.inline(rows))
    returns = commentary_returns(product, th.returns_limit).select(
        F.lit(None).cast("long").alias("week_num"),
        F.lit(None).cast("date").alias("week_start"),
        F.lit(5).alias("position"),
        "kpi", "observation", "action", "is_good",
    )
    everything = Window.partitionBy()
    return weekly_rows.unionByName(returns).select(
        "position",
        F.max("week_num").over(everything).alias("week_num"),
        F.max("week_start").over(everything).alias("week_start"),
        "kpi", "observation", "action", "is_good",
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables stating the same results, sentences included.

def _sql_m(c: str) -> str:
    return f"'₹' || format('{{:.2f}}', {c} / 1e6) || 'M'"


_BAND_SQL = "CASE WHEN gpm_pct IS NULL THEN NULL WHEN gpm_pct < 38.0 THEN 'below' WHEN gpm_pct > 42.0 THEN 'above' ELSE 'within' END"

_BUDGET_SQL = f"""SELECT week_num, 'Revenue vs Budget' AS kpi, budget_var_pct AS value,
  'Revenue ' || CASE WHEN coalesce(budget_var_pct >= 0, FALSE) THEN 'beat' ELSE 'missed' END
    || ' budget by ' || format('{{:.1f}}', abs(budget_var_pct)) || '%: actual ' || {_sql_m('revenue')}
    || ' against a plan of ' || {_sql_m('budget')} || '.' AS observation,
  CASE WHEN coalesce(budget_var_pct >= 0, FALSE) THEN 'Keep the current course; the plan is being met.'
       ELSE 'Investigate the demand shortfall and review the promotion calendar.' END AS action,
  coalesce(budget_var_pct >= 0, FALSE) AS is_good
FROM src"""

_MARGIN_SQL = f"""SELECT week_num, 'Gross Profit Margin' AS kpi, gpm_pct AS value,
  'Gross margin is ' || format('{{:.1f}}', gpm_pct) || '%, ' || ({_BAND_SQL})
    || ' the 38–42% band, on gross profit of ' || {_sql_m('gross_profit')} || '.' AS observation,
  CASE ({_BAND_SQL}) WHEN 'within' THEN 'Hold current pricing.'
       WHEN 'below' THEN 'Review input costs and supplier terms.'
       ELSE 'Check pricing competitiveness and whether the business is underinvesting.' END AS action,
  coalesce(({_BAND_SQL}) = 'within', FALSE) AS is_good,
  ({_BAND_SQL}) AS band
FROM src"""

_COST_SQL = f"""SELECT week_num, 'Cost per Order' AS kpi, cpo AS value,
  'Cost per order is ₹' || format('{{:.1f}}', cpo) || ' against the ₹52 limit, on fulfilment spend of '
    || {_sql_m('fulfillment_cost')} || '.' AS observation,
  CASE WHEN coalesce(cpo <= 52.0, FALSE) THEN 'Keep watching the carrier mix.'
       ELSE 'Escalate to the logistics team to bring fulfilment cost back under the limit.' END AS action,
  coalesce(cpo <= 52.0, FALSE) AS is_good
FROM src"""

_EBITDA_SQL = f"""SELECT week_num, 'EBITDA Margin' AS kpi, ebitda_pct AS value,
  'EBITDA margin is ' || format('{{:.1f}}', ebitda_pct) || '% on EBITDA of ' || {_sql_m('ebitda')}
    || ', with opex at ' || format('{{:.1f}}', opex_pct) || '% of revenue.' AS observation,
  CASE WHEN coalesce(ebitda_pct >= 15.0, FALSE) THEN 'Consider reinvesting part of the margin in growth.'
       ELSE 'Cut non-essential opex to restore the margin.' END AS action,
  coalesce(ebitda_pct >= 15.0, FALSE) AS is_good
FROM src"""


def _over_base(select: str) -> str:
    return "WITH src AS (\n" + WEEKLY_REPORT_BASE_SQL + "\n)\n" + select


COMMENTARY_BUDGET_SQL = _over_base(_BUDGET_SQL)
COMMENTARY_MARGIN_SQL = _over_base(_MARGIN_SQL)
COMMENTARY_COST_SQL = _over_base(_COST_SQL)
COMMENTARY_EBITDA_SQL = _over_base(_EBITDA_SQL)

_RETURNS_SQL = """SELECT 'Category Returns' AS kpi, category, return_rate_pct,
  category || ' has the highest return rate at ' || format('{:.1f}', return_rate_pct) || '%.' AS observation,
  'Ask the ' || category || ' team to review product quality.' AS action,
  coalesce(return_rate_pct <= 10.0, FALSE) AS is_good
FROM worst"""

COMMENTARY_RETURNS_SQL = "WITH worst AS (\n" + WORST_RETURN_CATEGORY_SQL + "\n)\n" + _RETURNS_SQL

MANAGEMENT_COMMENTARY_SQL = (
    "WITH base AS (\n" + WEEKLY_REPORT_BASE_SQL + "\n),\n"
    "src AS (SELECT * FROM base WHERE week_num = (SELECT max(week_num) FROM base)),\n"
    "worst AS (\n" + WORST_RETURN_CATEGORY_SQL + "\n),\n"
    "comments AS (\n"
    "  SELECT 1 AS position, kpi, observation, action, is_good FROM (" + _BUDGET_SQL + ")\n"
    "  UNION ALL SELECT 2, kpi, observation, action, is_good FROM (" + _MARGIN_SQL + ")\n"
    "  UNION ALL SELECT 3, kpi, observation, action, is_good FROM (" + _COST_SQL + ")\n"
    "  UNION ALL SELECT 4, kpi, observation, action, is_good FROM (" + _EBITDA_SQL + ")\n"
    "  UNION ALL SELECT 5, kpi, observation, action, is_good FROM (" + _RETURNS_SQL + "))\n"
    "SELECT CAST(c.position AS INTEGER) AS position, s.week_num, s.week_start, c.kpi, c.observation,\n"
    "  c.action, c.is_good\n"
    "FROM comments c CROSS JOIN (SELECT week_num, week_start FROM src) s"
)
