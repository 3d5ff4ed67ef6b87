"""Regional KPIs over the week-by-region facts.

These windows are partitioned by region or by week over the week-by-region table, whose
groups hold at most 104 weeks or one row per region, so no task holds a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.config import DEFAULT_THRESHOLDS, LAST_WEEK, YEAR_WEEKS
from opsledger.functions.expressions import (
    change_pct,
    exact_mean_2dp,
    pct_of,
    plan_status,
    r0,
    r2,
    ratio,
    strictly_up,
    tier,
)
from opsledger.functions import sqltext as sql
from opsledger.functions.windows import ordered, previous, trailing
from opsledger.operators.facts import WEEKLY_FACTS_SQL
from opsledger.operators.ingest import CURRENT_FACTS_SQL
from opsledger.operators.weekly import keep_latest_week

BY_REGION = ("region",)


def rolling_gpm_by_region(facts: DataFrame, n: int = 4) -> DataFrame:
    """Gross margin per region and week with its trailing n-row mean of unrounded ratios."""
    margin = pct_of("gross_profit", "revenue")
    return facts.select(
        "week_num",
        "region",
        "week_start",
        r2(margin).alias("gpm_pct"),
        r2(F.avg(margin).over(trailing(n, by=BY_REGION))).alias("rolling_4wk_gpm"),
    )


def revenue_per_headcount(facts: DataFrame, n: int = 4) -> DataFrame:
    """Revenue per head per region and week with its trailing n-row mean."""
    per_head = ratio("revenue", "headcount")
    return facts.select(
        "week_num",
        "region",
        "week_start",
        "revenue",
        "headcount",
        r0(per_head).alias("rev_per_hc"),
        r0(F.avg(per_head).over(trailing(n, by=BY_REGION))).alias("rolling_rev_per_hc"),
    )


def region_rolling_revenue(facts: DataFrame, n: int = 4) -> DataFrame:
    """Each region's weekly revenue, its trailing n-row mean and the deviation from it."""
    mean = F.avg("revenue").over(trailing(n, by=BY_REGION))
    return facts.select(
        "week_num",
        "region",
        "revenue",
        r0(mean).alias("rolling_4wk_avg"),
        r0(F.col("revenue") - mean).alias("deviation_from_avg"),
    )


def cost_per_order_rank(
    facts: DataFrame,
    high: float = DEFAULT_THRESHOLDS.cost_high,
    medium: float = DEFAULT_THRESHOLDS.cost_medium,
) -> DataFrame:
    """Regions ranked within each week by unrounded cost per order, dearest first.

    Ties share a rank and leave gaps; a NULL cost ranks last and is flagged Low.
    """
    x = ratio("fulfillment_cost", "orders")
    with_x = facts.withColumn("_x", x)
    rank = F.rank().over(Window.partitionBy("week_num").orderBy(F.desc_nulls_last("_x")))
    return with_x.select(
        "week_num",
        "region",
        "week_start",
        "orders",
        "fulfillment_cost",
        r2("_x").alias("cost_per_order"),
        rank.alias("cost_rank"),
        tier("_x", high, medium).alias("cost_flag"),
    )


def region_scorecard_latest(facts: DataFrame) -> DataFrame:
    """The latest week's regional snapshot, ranked by revenue and by stored gross margin."""
    latest = keep_latest_week(facts)
    by_rev = Window.orderBy(F.desc_nulls_last("revenue"))
    by_gpm = Window.orderBy(F.desc_nulls_last("gpm_pct"))
    return latest.select(
        "region",
        "revenue",
        "gpm_pct",
        "ebitda_margin_pct",
        "orders",
        "cost_per_order",
        F.col("budget_var_pct").alias("vs_budget_pct"),
        F.rank().over(by_rev).alias("revenue_rank"),
        F.rank().over(by_gpm).alias("profitability_rank"),
    )


def region_revenue_ranking(facts: DataFrame) -> DataFrame:
    """All regions ranked by total revenue over every week; no limit."""
    totals = facts.groupBy("region").agg(F.sum("revenue").alias("revenue"))
    return totals.select(
        "region",
        "revenue",
        F.rank().over(Window.orderBy(F.desc_nulls_last("revenue"))).alias("revenue_rank"),
    )


def region_scorecard_all_period(facts: DataFrame) -> DataFrame:
    """Per region over all weeks: total revenue and orders, and plain means of the stored
    weekly margins, cost per order and budget variance (means of rounded values)."""
    return facts.groupBy("region").agg(
        F.sum("revenue").alias("revenue"),
        r2(exact_mean_2dp("gpm_pct")).alias("gpm_pct"),
        r2(exact_mean_2dp("ebitda_margin_pct")).alias("ebitda_pct"),
        F.sum("orders").alias("orders"),
        r2(exact_mean_2dp("cost_per_order")).alias("cost_per_order"),
        r2(exact_mean_2dp("budget_var_pct")).alias("budget_var"),
    )


def region_budget_variance(
    facts: DataFrame, tolerance: float = DEFAULT_THRESHOLDS.budget_tolerance_pct
) -> DataFrame:
    """Revenue against budget per region and week with the company plan status."""
    variance = F.col("revenue") - F.col("budget_revenue")
    pct = pct_of(variance, "budget_revenue")
    return facts.select(
        "week_num",
        "region",
        F.col("revenue").alias("actual_revenue"),
        "budget_revenue",
        variance.alias("variance_inr"),
        r2(pct).alias("variance_pct"),
        plan_status(pct, tolerance).alias("status"),
    )


def region_latest_vs_previous(facts: DataFrame) -> DataFrame:
    """Each region's own latest week against its nearest earlier row."""
    w = facts.select(
        "region",
        "week_num",
        "revenue",
        previous("revenue", by=BY_REGION).alias("prev_revenue"),
        "ebitda_margin_pct",
        previous("ebitda_margin_pct", by=BY_REGION).alias("prev_ebitda_margin_pct"),
        "orders",
        previous("orders", by=BY_REGION).alias("prev_orders"),
        F.max("week_num").over(Window.partitionBy("region")).alias("_last"),
    )
    return w.where(F.col("week_num") == F.col("_last")).select(
        "region",
        "week_num",
        "revenue",
        "prev_revenue",
        change_pct("revenue", "prev_revenue").alias("revenue_change_pct"),
        "ebitda_margin_pct",
        "prev_ebitda_margin_pct",
        (F.col("ebitda_margin_pct") - F.col("prev_ebitda_margin_pct")).alias("ebitda_change_pts"),
        "orders",
        "prev_orders",
        strictly_up("revenue", "prev_revenue").alias("revenue_up"),
        strictly_up("ebitda_margin_pct", "prev_ebitda_margin_pct").alias("ebitda_up"),
        strictly_up("orders", "prev_orders").alias("orders_up"),
    )


def yoy_revenue_growth(facts: DataFrame, year_weeks: int = 52) -> DataFrame:
    """Each week of the second year against the same region's week a year before."""
    same_week_last_year = Window.partitionBy("region").orderBy("week_num").rangeBetween(
        -year_weeks, -year_weeks
    )
    w = facts.select(
        "week_num",
        "region",
        "revenue",
        F.first("revenue").over(same_week_last_year).alias("prior_year_revenue"),
    )
    return w.where(F.col("week_num") > year_weeks).select(
        "week_num",
        "region",
        "revenue",
        "prior_year_revenue",
        r2(change_pct("revenue", "prior_year_revenue")).alias("yoy_pct"),
    )


def region_change_contribution(facts: DataFrame) -> DataFrame:
    """Each region's share of the latest week-over-week change in company revenue."""
    # Week-by-region rows are few (weeks x regions), so one unpartitioned window numbers
    # the weeks from the latest down without computing the facts twice.
    pos = F.dense_rank().over(Window.orderBy(F.desc("week_num")))
    pair = facts.withColumn("_pos", pos).where(F.col("_pos") <= 2)
    by_region = pair.groupBy("region").agg(
        F.coalesce(F.sum(F.when(F.col("_pos") == 1, F.col("revenue"))), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("_pos") == 2, F.col("revenue"))), F.lit(0.0)).alias("prev_revenue"),
    )
    change = F.col("revenue") - F.col("prev_revenue")
    total = F.sum(change).over(Window.partitionBy())
    return by_region.select(
        "region",
        "revenue",
        "prev_revenue",
        change.alias("change"),
        r2(pct_of(change, total)).alias("contribution_pct"),
    )


def ewma_revenue_by_region(facts: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed weekly revenue per region, starting from the first row.

    The recursion ewma = alpha * revenue + (1 - alpha) * previous ewma is folded over the
    region's rows up to each week (at most 104 per region), in week order.
    """
    upto = ordered(by=BY_REGION).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history = F.collect_list("revenue").over(upto)
    ewma = F.aggregate(
        F.slice(history, 2, F.size(history)),
        F.element_at(history, 1),
        lambda acc, x: F.lit(alpha) * x + F.lit(1.0 - alpha) * acc,
    )
    return facts.select("week_num", "region", "revenue", ewma.alias("ewma"))


def like_for_like_growth(current: DataFrame) -> DataFrame:
    """Yearly revenue growth per week and region of the units that reported in both years, and
    the revenue won or lost through other units.

    A unit that changed its region counts as new in one and as lost in the other. Each
    unit-week is set beside the one a year before by grouping, so no join is needed.
    """
    def side(name: str, shift: int) -> DataFrame:
        rows = current.select("unit_id", (F.col("week_num") + shift).alias("week_num"), F.struct("region", "revenue").alias(name))
        return rows.where(F.col("week_num").between(YEAR_WEEKS + 1, LAST_WEEK))

    pairs = side("now", 0).unionByName(side("before", YEAR_WEEKS), allowMissingColumns=True).groupBy("unit_id", "week_num").agg(
        F.max("now").alias("now"), F.max("before").alias("before")
    )
    same = F.coalesce(F.col("now.region") == F.col("before.region"), F.lit(False))
    none = F.lit(None).cast("double")

    def part(region, revenue, prior, added, lost):
        values = {"region": region, "revenue": revenue, "prior_revenue": prior, "added_revenue": added, "lost_revenue": lost}
        return F.struct(*[c.alias(name) for name, c in values.items()])

    now, before = F.col("now.revenue"), F.col("before.revenue")
    parts = F.when(same, F.array(part(F.col("now.region"), now, before, none, none))).otherwise(F.array(
        F.when(F.col("now").isNotNull(), part(F.col("now.region"), none, none, now, none)),
        F.when(F.col("before").isNotNull(), part(F.col("before.region"), none, none, none, before)),
    ))
    sums = pairs.select("week_num", F.explode(parts).alias("_p")).where("_p IS NOT NULL").select("week_num", "_p.*").groupBy("week_num", "region").agg(
        F.count("revenue").alias("comparable_units"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("revenue", "prior_revenue", "added_revenue", "lost_revenue")],
    )
    return sums.select(
        "week_num", "region", "comparable_units", "revenue", "prior_revenue",
        r2(change_pct("revenue", "prior_revenue")).alias("growth_pct"), "added_revenue", "lost_revenue",
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables stating the same results; see opsledger.functions.sqltext.

_W = "WITH " + WEEKLY_FACTS_SQL + "\n"
_TRAIL = "OVER (PARTITION BY region ORDER BY week_num ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"

ROLLING_GPM_BY_REGION_SQL = _W + f"""SELECT week_num, region, week_start,
  {sql.r(sql.pct('gross_profit', 'revenue'), 2)} AS gpm_pct,
  {sql.r('avg(' + sql.pct('gross_profit', 'revenue') + ') ' + _TRAIL, 2)} AS rolling_4wk_gpm
FROM weekly_facts"""

REVENUE_PER_HEADCOUNT_SQL = _W + f"""SELECT week_num, region, week_start, revenue, headcount,
  {sql.r(sql.div('revenue', 'headcount'), 0)} AS rev_per_hc,
  {sql.r('avg(' + sql.div('revenue', 'headcount') + ') ' + _TRAIL, 0)} AS rolling_rev_per_hc
FROM weekly_facts"""

REGION_ROLLING_REVENUE_SQL = _W + f"""SELECT week_num, region, revenue,
  {sql.r('avg(revenue) ' + _TRAIL, 0)} AS rolling_4wk_avg,
  {sql.r('revenue - avg(revenue) ' + _TRAIL, 0)} AS deviation_from_avg
FROM weekly_facts"""

COST_PER_ORDER_RANK_SQL = _W + f"""SELECT week_num, region, week_start, orders, fulfillment_cost,
  {sql.r('x', 2)} AS cost_per_order,
  CAST(rank() OVER (PARTITION BY week_num ORDER BY x DESC NULLS LAST) AS INTEGER) AS cost_rank,
  {sql.tier('x', 52.0, 46.0)} AS cost_flag
FROM (SELECT *, {sql.div('fulfillment_cost', 'orders')} AS x FROM weekly_facts)"""

REGION_SCORECARD_LATEST_SQL = _W + """SELECT region, revenue, gpm_pct, ebitda_margin_pct, orders,
  cost_per_order, budget_var_pct AS vs_budget_pct,
  CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
  CAST(rank() OVER (ORDER BY gpm_pct DESC NULLS LAST) AS INTEGER) AS profitability_rank
FROM weekly_facts WHERE week_num = (SELECT max(week_num) FROM weekly_facts)"""

REGION_REVENUE_RANKING_SQL = _W + """SELECT region, revenue,
  CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (SELECT region, sum(revenue) AS revenue FROM weekly_facts GROUP BY region)"""

REGION_SCORECARD_ALL_PERIOD_SQL = _W + f"""SELECT region, sum(revenue) AS revenue,
  {sql.r(sql.mean_2dp('gpm_pct'), 2)} AS gpm_pct,
  {sql.r(sql.mean_2dp('ebitda_margin_pct'), 2)} AS ebitda_pct,
  CAST(sum(orders) AS BIGINT) AS orders,
  {sql.r(sql.mean_2dp('cost_per_order'), 2)} AS cost_per_order,
  {sql.r(sql.mean_2dp('budget_var_pct'), 2)} AS budget_var
FROM weekly_facts GROUP BY region"""

REGION_BUDGET_VARIANCE_SQL = _W + f"""SELECT week_num, region, revenue AS actual_revenue, budget_revenue,
  revenue - budget_revenue AS variance_inr,
  {sql.r(sql.pct('revenue - budget_revenue', 'budget_revenue'), 2)} AS variance_pct,
  {sql.status(sql.pct('revenue - budget_revenue', 'budget_revenue'))} AS status
FROM weekly_facts"""

REGION_LATEST_VS_PREVIOUS_SQL = _W + f"""SELECT region, week_num, revenue, prev_revenue,
  {sql.pct('revenue - prev_revenue', 'prev_revenue')} AS revenue_change_pct,
  ebitda_margin_pct, prev_ebitda_margin_pct,
  ebitda_margin_pct - prev_ebitda_margin_pct AS ebitda_change_pts, orders, prev_orders,
  revenue > prev_revenue AS revenue_up, ebitda_margin_pct > prev_ebitda_margin_pct AS ebitda_up,
  orders > prev_orders AS orders_up
FROM (SELECT region, week_num, revenue, lag(revenue) OVER w AS prev_revenue, ebitda_margin_pct,
        lag(ebitda_margin_pct) OVER w AS prev_ebitda_margin_pct, orders, lag(orders) OVER w AS prev_orders,
        max(week_num) OVER (PARTITION BY region) AS last_week
      FROM weekly_facts WINDOW w AS (PARTITION BY region ORDER BY week_num))
WHERE week_num = last_week"""

YOY_REVENUE_GROWTH_SQL = _W + f"""SELECT c.week_num, c.region, c.revenue, p.revenue AS prior_year_revenue,
  {sql.r(sql.pct('c.revenue - p.revenue', 'p.revenue'), 2)} AS yoy_pct
FROM weekly_facts c LEFT JOIN weekly_facts p ON p.region = c.region AND p.week_num = c.week_num - 52
WHERE c.week_num > 52"""

REGION_CHANGE_CONTRIBUTION_SQL = _W + f"""SELECT region, revenue, prev_revenue, revenue - prev_revenue AS change,
  {sql.r(sql.pct('revenue - prev_revenue', 'sum(revenue - prev_revenue) OVER ()'), 2)} AS contribution_pct
FROM (
  SELECT region,
    coalesce(sum(CASE WHEN week_num = (SELECT max(week_num) FROM weekly_facts) THEN revenue END), 0.0) AS revenue,
    coalesce(sum(CASE WHEN week_num = (SELECT max(week_num) FROM weekly_facts
                                       WHERE week_num < (SELECT max(week_num) FROM weekly_facts))
                      THEN revenue END), 0.0) AS prev_revenue
  FROM weekly_facts
  WHERE week_num >= (SELECT coalesce(max(week_num), -1) FROM weekly_facts
                     WHERE week_num < (SELECT max(week_num) FROM weekly_facts))
  GROUP BY region)"""

EWMA_REVENUE_BY_REGION_SQL = "WITH RECURSIVE " + WEEKLY_FACTS_SQL + f""",
ordered_rows AS (
  SELECT region, week_num, revenue, row_number() OVER (PARTITION BY region ORDER BY week_num) AS rn
  FROM weekly_facts),
smoothed AS (
  SELECT region, week_num, revenue, rn, revenue AS ewma FROM ordered_rows WHERE rn = 1
  UNION ALL
  SELECT o.region, o.week_num, o.revenue, o.rn, {sql.d(0.3)} * o.revenue + {sql.d(1.0 - 0.3)} * s.ewma
  FROM ordered_rows o JOIN smoothed s ON o.region = s.region AND o.rn = s.rn + 1)
SELECT week_num, region, revenue, ewma FROM smoothed"""

LIKE_FOR_LIKE_GROWTH_SQL = "WITH " + CURRENT_FACTS_SQL + f""",
pairs AS (
  SELECT coalesce(n.week_num, b.week_num + 52) AS week_num, n.region AS now_region, b.region AS before_region,
    n.revenue AS now, b.revenue AS before
  FROM current_facts n FULL JOIN current_facts b ON n.unit_id = b.unit_id AND n.week_num = b.week_num + 52
),
parts AS (
  SELECT week_num, now_region AS region, now AS revenue, before AS prior, 0.0 AS added, 0.0 AS lost, 1 AS units
  FROM pairs WHERE now_region = before_region
  UNION ALL SELECT week_num, now_region, 0, 0, now, 0, 0 FROM pairs WHERE now_region IS NOT NULL AND now_region IS DISTINCT FROM before_region
  UNION ALL SELECT week_num, before_region, 0, 0, 0, before, 0 FROM pairs WHERE before_region IS NOT NULL AND now_region IS DISTINCT FROM before_region
)
SELECT week_num, region, CAST(sum(units) AS BIGINT) AS comparable_units, sum(revenue) AS revenue, sum(prior) AS prior_revenue,
  {sql.r(sql.pct("sum(revenue) - sum(prior)", "sum(prior)"), 2)} AS growth_pct, sum(added) AS added_revenue, sum(lost) AS lost_revenue
FROM parts WHERE week_num BETWEEN 53 AND 104 GROUP BY week_num, region"""
