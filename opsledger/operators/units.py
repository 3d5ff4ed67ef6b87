"""Unit-level analytics over the current unit-week facts.

Windows here are partitioned by ``unit_id`` (at most 104 current rows per unit), except the
rankings inside a region, which can be very large groups: they use the range-split ranking
of ``opsledger.functions.ranking`` or a rank filter that Spark limits before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.config import DEFAULT_PLAN, DEFAULT_THRESHOLDS, PlanSettings
from opsledger.functions.expressions import change_pct, pct_of, r2, ratio, tier
from opsledger.functions.ranking import count_larger, rank_desc
from opsledger.functions import sqltext as sql
from opsledger.functions.windows import ordered, preceding
from opsledger.operators.ingest import CURRENT_FACTS_SQL
from opsledger.operators.plan import target_columns
from opsledger.sources.sinks import checkpointed


def unit_scorecard(current: DataFrame, units: DataFrame) -> DataFrame:
    """All-period scorecard per unit; ratios of sums, not means of ratios."""
    agg = current.groupBy("unit_id").agg(
        F.min("region").alias("region"),
        F.count(F.lit(1)).alias("weeks_reported"),
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("gross_profit").alias("_gp"),
        F.sum("ebitda").alias("_ebitda"),
        F.sum("fulfillment_cost").alias("_fc"),
        F.sum("budget_revenue").alias("_budget"),
    )
    names = units.select("unit_id", F.trim("unit_name").alias("unit_name"), "unit_type")
    return agg.join(names, "unit_id", "left").select(
        "unit_id",
        "unit_name",
        "unit_type",
        "region",
        "weeks_reported",
        "revenue",
        "orders",
        r2(pct_of("_gp", "revenue")).alias("gpm_pct"),
        r2(pct_of("_ebitda", "revenue")).alias("ebitda_margin_pct"),
        r2(ratio("_fc", "orders")).alias("cost_per_order"),
        r2(change_pct("revenue", "_budget")).alias("budget_var_pct"),
    )


def unit_cost_rank_in_region(
    current: DataFrame,
    high: float = DEFAULT_THRESHOLDS.cost_high,
    medium: float = DEFAULT_THRESHOLDS.cost_medium,
) -> DataFrame:
    """Units ranked within each region and week by unrounded cost per order, dearest
    first; ties share a rank, NULL ranks last. A region-week can hold a large share of all
    units, so the rank is computed by value ranges rather than one window per group."""
    with_x = current.select(
        "unit_id", "week_num", "region", ratio("fulfillment_cost", "orders").alias("_x")
    )
    ranked = rank_desc(with_x, ["region", "week_num"], "_x", "cost_rank")
    return ranked.select(
        "unit_id",
        "week_num",
        "region",
        r2("_x").alias("cost_per_order"),
        "cost_rank",
        tier("_x", high, medium).alias("cost_flag"),
    )


def _runs(flagged: DataFrame) -> DataFrame:
    """Maximal runs of consecutive week numbers among flagged unit-weeks.

    Within a unit, week_num minus the row's position among flagged rows is constant along a
    run of consecutive weeks and changes at every gap.
    """
    pos = F.row_number().over(ordered(by=("unit_id",)))
    return (
        flagged.withColumn("_run", F.col("week_num") - pos)
        .groupBy("unit_id", "_run")
        .agg(
            F.min("week_num").alias("start_week"),
            F.max("week_num").alias("end_week"),
            F.count(F.lit(1)).alias("weeks"),
            F.max("cost_per_order").alias("max_cost_per_order"),
        )
    )


def below_plan(tolerance: float = DEFAULT_THRESHOLDS.budget_tolerance_pct):
    """A unit-week misses plan when its unrounded variance is below -tolerance percent."""
    return change_pct("revenue", "budget_revenue") < -tolerance


def budget_miss_streaks(
    current: DataFrame, tolerance: float = DEFAULT_THRESHOLDS.budget_tolerance_pct
) -> DataFrame:
    """Every unit's longest run of consecutive weeks below plan (earliest if tied).

    Along a run, week_num minus the number of misses so far is constant. Weeks on plan form a
    group without a run, which keeps units that never missed.
    """
    missed = F.coalesce(below_plan(tolerance), F.lit(False))
    misses = F.count_if(missed).over(ordered(by=("unit_id",)))
    runs = (
        current.select("unit_id", "week_num", F.when(missed, F.col("week_num") - misses).alias("_run"))
        .groupBy("unit_id", "_run")
        .agg(F.count(F.lit(1)).alias("weeks"), (-F.min("week_num")).alias("_neg_start"), F.max("week_num").alias("end_week"))
    )
    best = F.max(F.when(F.col("_run").isNotNull(), F.struct("weeks", "_neg_start", "end_week")))
    return runs.groupBy("unit_id").agg(best.alias("_best")).select(
        "unit_id",
        F.coalesce(F.col("_best.weeks"), F.lit(0)).cast("long").alias("longest_streak"),
        (-F.col("_best._neg_start")).alias("streak_start_week"),
        F.col("_best.end_week").alias("streak_end_week"),
    )


def cost_breach_streaks(
    current: DataFrame,
    units: DataFrame,
    min_weeks: int = 3,
    plan: PlanSettings = DEFAULT_PLAN,
) -> DataFrame:
    """Runs of at least ``min_weeks`` consecutive weeks with cost per order above the
    unit's own target r2(cpo_base * cost_factor)."""
    target = units.select("unit_id", r2(F.col("cost_factor") * plan.cpo_base).alias("_target"))
    breaches = (
        current.join(target, "unit_id")
        .where(F.col("cost_per_order") > F.col("_target"))
        .select("unit_id", "week_num", "cost_per_order")
    )
    return _runs(breaches).where(F.col("weeks") >= min_weeks).select(
        "unit_id", "start_week", "end_week", "weeks", "max_cost_per_order"
    )


def targets_vs_actuals(current: DataFrame, units: DataFrame, plan: PlanSettings = DEFAULT_PLAN) -> DataFrame:
    """Every unit-week against its plan targets.

    The targets are a function of the unit's parameters and the week, so they are computed
    on the joined row (units are the small side) instead of joining a unit-by-week target
    table; unit-weeks of units without parameters have no targets and are left out.
    """
    params = units.select("unit_id", "base_rev", "base_orders", "cost_factor")
    j = current.join(params, "unit_id").withColumns(target_columns(plan))
    meets = (
        (F.col("revenue") >= F.col("revenue_target"))
        & (F.col("gpm_pct") >= F.col("gpm_target_pct"))
        & (F.col("cost_per_order") <= F.col("cpo_target"))
        & (F.col("ebitda_margin_pct") >= F.col("ebitda_target_pct"))
    )
    return j.select(
        "unit_id",
        "week_num",
        r2(change_pct("revenue", "revenue_target")).alias("revenue_gap_pct"),
        r2(change_pct("orders", "orders_target")).alias("orders_gap_pct"),
        r2(F.col("gpm_pct") - F.col("gpm_target_pct")).alias("gpm_gap_pts"),
        r2(F.col("cost_per_order") - F.col("cpo_target")).alias("cpo_gap"),
        r2(F.col("ebitda_margin_pct") - F.col("ebitda_target_pct")).alias("ebitda_gap_pts"),
        F.coalesce(meets, F.lit(False)).alias("meets_all"),
    )


def _unit_revenue(current: DataFrame) -> DataFrame:
    return current.groupBy("unit_id").agg(
        F.min("region").alias("region"), F.sum("revenue").alias("revenue")
    )


def top_units_by_revenue(current: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-revenue units of each region over all weeks; ties at the boundary are
    all kept. Spark applies the rank limit before the shuffle, so a region with very many
    units sends at most k rows (plus ties) per task."""
    per_unit = _unit_revenue(current)
    rank = F.rank().over(Window.partitionBy("region").orderBy(F.desc_nulls_last("revenue")))
    return (
        per_unit.withColumn("revenue_rank", rank)
        .where(F.col("revenue_rank") <= k)
        .select("region", "unit_id", "revenue", "revenue_rank")
    )


def revenue_concentration(
    current: DataFrame,
    top_fraction_of: int = 10,
) -> DataFrame:
    """Share of each region's revenue earned by its top tenth of units
    (ceil(units / top_fraction_of)). Ties do not change the sum.

    A region's units are not ordered in one task: for every distinct unit revenue the number
    of the region's units above it is computed by value ranges, and each value contributes
    min(copies, max(0, top_units - larger)) times. The revenue per unit is stored once, as
    counting and summing both read it.
    """
    per_unit = checkpointed(_unit_revenue(current))
    regions = per_unit.groupBy("region").agg(
        F.count(F.lit(1)).alias("units"), F.sum("revenue").alias("revenue")
    ).withColumn("top_units", F.ceil(F.col("units") / top_fraction_of).cast("long"))
    larger = count_larger(per_unit, ["region"], "revenue")
    taken = F.least(F.col("n"), F.greatest(F.col("top_units") - F.col("n_larger"), F.lit(0)))
    top = (
        larger.join(regions.select("region", "top_units"), "region")
        .groupBy("region")
        .agg(F.sum(F.col("revenue") * taken).alias("_top"))
    )
    return regions.join(top, "region", "left").select(
        "region",
        "units",
        "revenue",
        "top_units",
        r2(pct_of(F.coalesce(F.col("_top"), F.lit(0.0)), "revenue")).alias("top_share_pct"),
    )


def kpi_rollup_by_unit_type(current: DataFrame, units: DataFrame) -> DataFrame:
    """Revenue, EBITDA margin, orders and cost per order by region and unit type, with
    region subtotals and a grand total labelled 'ALL'. Unit-weeks are summed by region and type
    before the subtotals multiply the rows."""
    typed = current.join(units.select("unit_id", "unit_type"), "unit_id", "left")
    sums = ("revenue", "ebitda", "orders", "fulfillment_cost")
    by_type = typed.groupBy("region", "unit_type").agg(*[F.sum(c).alias(c) for c in sums])
    agg = by_type.rollup("region", "unit_type").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.grouping("region").alias("_gr"),
        F.grouping("unit_type").alias("_gt"),
    )
    return agg.select(
        F.when(F.col("_gr") == 1, F.lit("ALL")).otherwise(F.col("region")).alias("region"),
        F.when(F.col("_gt") == 1, F.lit("ALL")).otherwise(F.col("unit_type")).alias("unit_type"),
        "revenue",
        "ebitda",
        r2(pct_of("ebitda", "revenue")).alias("ebitda_margin_pct"),
        "orders",
        r2(ratio("fulfillment_cost", "orders")).alias("cost_per_order"),
    )


def unit_revenue_anomalies(current: DataFrame, baseline_rows: int = 8, z_limit: float = 3.0) -> DataFrame:
    """Unit-weeks whose revenue is more than ``z_limit`` sample standard deviations from
    the mean of the unit's previous ``baseline_rows`` unit-weeks."""
    base = preceding(baseline_rows, by=("unit_id",))
    w = current.select(
        "unit_id",
        "week_num",
        "revenue",
        F.count("revenue").over(base).alias("_n"),
        F.avg("revenue").over(base).alias("baseline_mean"),
        F.stddev_samp("revenue").over(base).alias("baseline_std"),
    )
    z = F.try_divide(F.col("revenue") - F.col("baseline_mean"), F.col("baseline_std"))
    return (
        w.where((F.col("_n") == baseline_rows) & (F.col("baseline_std") > 0))
        .withColumn("z_score", z)
        .where(F.abs("z_score") > z_limit)
        .select("unit_id", "week_num", "revenue", "baseline_mean", "baseline_std", "z_score")
    )


def unit_growth_fit(current: DataFrame) -> DataFrame:
    """Least-squares line revenue = intercept + slope * week_num per unit, and the slope
    as a percentage of the unit's mean weekly revenue."""
    agg = current.groupBy("unit_id").agg(
        # Current facts hold one row per unit-week, so the row count is the number of
        # distinct weeks.
        F.count(F.lit(1)).alias("weeks"),
        F.covar_samp("week_num", "revenue").alias("_cov"),
        F.var_samp("week_num").alias("_var"),
        F.avg("week_num").alias("_mx"),
        F.avg("revenue").alias("_my"),
    )
    fit = F.col("weeks") >= 2
    slope = F.when(fit, F.try_divide(F.col("_cov"), F.col("_var")))
    return agg.select(
        "unit_id",
        "weeks",
        slope.alias("slope"),
        F.when(fit, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(fit, pct_of(slope, "_my")).alias("growth_pct"),
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables stating the same results; see opsledger.functions.sqltext.

_C = "WITH " + CURRENT_FACTS_SQL + "\n"

UNIT_SCORECARD_SQL = _C + f"""SELECT a.unit_id, trim(u.unit_name) AS unit_name, u.unit_type, a.region,
  a.weeks_reported, a.revenue, a.orders,
  {sql.r(sql.pct('a.gp', 'a.revenue'), 2)} AS gpm_pct,
  {sql.r(sql.pct('a.ebitda', 'a.revenue'), 2)} AS ebitda_margin_pct,
  {sql.r(sql.div('a.fc', 'a.orders'), 2)} AS cost_per_order,
  {sql.r(sql.pct('a.revenue - a.budget', 'a.budget'), 2)} AS budget_var_pct
FROM (SELECT unit_id, min(region) AS region, count(*) AS weeks_reported, sum(revenue) AS revenue,
        CAST(sum(orders) AS BIGINT) AS orders, sum(gross_profit) AS gp, sum(ebitda) AS ebitda,
        sum(fulfillment_cost) AS fc, sum(budget_revenue) AS budget
      FROM current_facts GROUP BY unit_id) a
LEFT JOIN ops_units u ON a.unit_id = u.unit_id"""

UNIT_COST_RANK_IN_REGION_SQL = _C + f"""SELECT unit_id, week_num, region, {sql.r('x', 2)} AS cost_per_order,
  CAST(rank() OVER (PARTITION BY region, week_num ORDER BY x DESC NULLS LAST) AS INTEGER) AS cost_rank,
  {sql.tier('x', 52.0, 46.0)} AS cost_flag
FROM (SELECT *, {sql.div('fulfillment_cost', 'orders')} AS x FROM current_facts)"""

_MISS = f"{sql.pct('revenue - budget_revenue', 'budget_revenue')} < {sql.d(-2.0)}"

BUDGET_MISS_STREAKS_SQL = _C + f"""SELECT u.unit_id, coalesce(b.len, 0) AS longest_streak,
  b.start_week AS streak_start_week, b.end_week AS streak_end_week
FROM (SELECT DISTINCT unit_id FROM current_facts) u
LEFT JOIN (
  SELECT unit_id, len, start_week, end_week FROM (
    SELECT unit_id, count(*) AS len, min(week_num) AS start_week, max(week_num) AS end_week
    FROM (SELECT unit_id, week_num,
            week_num - row_number() OVER (PARTITION BY unit_id ORDER BY week_num) AS grp
          FROM current_facts WHERE {_MISS})
    GROUP BY unit_id, grp)
  QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY len DESC, start_week) = 1) b
ON u.unit_id = b.unit_id"""

COST_BREACH_STREAKS_SQL = _C + f"""SELECT unit_id, min(week_num) AS start_week, max(week_num) AS end_week,
  count(*) AS weeks, max(cost_per_order) AS max_cost_per_order
FROM (SELECT f.unit_id, f.week_num, f.cost_per_order,
        f.week_num - row_number() OVER (PARTITION BY f.unit_id ORDER BY f.week_num) AS grp
      FROM current_facts f JOIN ops_units u ON f.unit_id = u.unit_id
      WHERE f.cost_per_order > {sql.r('u.cost_factor * ' + sql.d(48.0), 2)})
GROUP BY unit_id, grp HAVING count(*) >= 3"""

TARGETS_VS_ACTUALS_SQL = _C + f""",
targets AS (
  SELECT u.unit_id, w.week_num,
    {sql.r(f'u.base_rev * (1.0 + (w.week_num - 1) * {sql.d(0.007)}) * {sql.d(0.98)}', 0)} AS revenue_target,
    CAST(trunc(u.base_orders * (1.0 + (w.week_num - 1) * {sql.d(0.007)}) * {sql.d(0.98)}) AS BIGINT) AS orders_target,
    {sql.d(38.5)} AS gpm_target_pct, {sql.r(sql.d(48.0) + ' * u.cost_factor', 2)} AS cpo_target,
    {sql.d(15.0)} AS ebitda_target_pct
  FROM ops_units u JOIN (SELECT range AS week_num FROM range(1, 105)) w ON TRUE)
SELECT f.unit_id, f.week_num,
  {sql.r(sql.pct('f.revenue - t.revenue_target', 't.revenue_target'), 2)} AS revenue_gap_pct,
  {sql.r(sql.pct('f.orders - t.orders_target', 't.orders_target'), 2)} AS orders_gap_pct,
  {sql.r('f.gpm_pct - t.gpm_target_pct', 2)} AS gpm_gap_pts,
  {sql.r('f.cost_per_order - t.cpo_target', 2)} AS cpo_gap,
  {sql.r('f.ebitda_margin_pct - t.ebitda_target_pct', 2)} AS ebitda_gap_pts,
  coalesce(f.revenue >= t.revenue_target AND f.gpm_pct >= t.gpm_target_pct
    AND f.cost_per_order <= t.cpo_target AND f.ebitda_margin_pct >= t.ebitda_target_pct, FALSE) AS meets_all
FROM current_facts f JOIN targets t ON f.unit_id = t.unit_id AND f.week_num = t.week_num""".replace(
    "WITH " + CURRENT_FACTS_SQL + "\n,", "WITH " + CURRENT_FACTS_SQL + ",", 1)

_UNIT_REVENUE = "(SELECT unit_id, min(region) AS region, sum(revenue) AS revenue FROM current_facts GROUP BY unit_id)"

TOP_UNITS_BY_REVENUE_SQL = _C + f"""SELECT region, unit_id, revenue, revenue_rank FROM (
  SELECT region, unit_id, revenue,
    CAST(rank() OVER (PARTITION BY region ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
  FROM {_UNIT_REVENUE}) WHERE revenue_rank <= 10"""

REVENUE_CONCENTRATION_SQL = _C + f"""SELECT region, count(*) AS units, sum(revenue) AS revenue,
  CAST(ceil(count(*) / 10.0) AS BIGINT) AS top_units,
  {sql.r(sql.pct('sum(CASE WHEN pos <= ceil(n / 10.0) THEN revenue ELSE 0.0 END)', 'sum(revenue)'), 2)} AS top_share_pct
FROM (SELECT region, revenue, row_number() OVER (PARTITION BY region ORDER BY revenue DESC) AS pos,
        count(*) OVER (PARTITION BY region) AS n FROM {_UNIT_REVENUE})
GROUP BY region"""

KPI_ROLLUP_BY_UNIT_TYPE_SQL = _C + f"""SELECT
  CASE WHEN grouping(f.region) = 1 THEN 'ALL' ELSE f.region END AS region,
  CASE WHEN grouping(u.unit_type) = 1 THEN 'ALL' ELSE u.unit_type END AS unit_type,
  sum(f.revenue) AS revenue, sum(f.ebitda) AS ebitda,
  {sql.r(sql.pct('sum(f.ebitda)', 'sum(f.revenue)'), 2)} AS ebitda_margin_pct,
  CAST(sum(f.orders) AS BIGINT) AS orders,
  {sql.r(sql.div('sum(f.fulfillment_cost)', 'sum(f.orders)'), 2)} AS cost_per_order
FROM current_facts f LEFT JOIN ops_units u ON f.unit_id = u.unit_id
GROUP BY ROLLUP (f.region, u.unit_type)"""

UNIT_REVENUE_ANOMALIES_SQL = _C + """SELECT unit_id, week_num, revenue, baseline_mean, baseline_std,
  (revenue - baseline_mean) / baseline_std AS z_score
FROM (SELECT unit_id, week_num, revenue,
        count(revenue) OVER w AS n, avg(revenue) OVER w AS baseline_mean, stddev_samp(revenue) OVER w AS baseline_std
      FROM current_facts
      WINDOW w AS (PARTITION BY unit_id ORDER BY week_num ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
WHERE n = 8 AND baseline_std > 0 AND abs((revenue - baseline_mean) / baseline_std) > 3"""

UNIT_GROWTH_FIT_SQL = _C + """SELECT unit_id, count(*) AS weeks,
  CASE WHEN count(DISTINCT week_num) >= 2 THEN regr_slope(revenue, week_num) END AS slope,
  CASE WHEN count(DISTINCT week_num) >= 2 THEN regr_intercept(revenue, week_num) END AS intercept,
  CASE WHEN count(DISTINCT week_num) >= 2 THEN regr_slope(revenue, week_num) * 100.0 / avg(revenue) END AS growth_pct
FROM current_facts GROUP BY unit_id"""
