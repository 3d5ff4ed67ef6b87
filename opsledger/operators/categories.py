"""Category views: return rates, mix, plan weights and the weight-based category split.

Category labels are compared trimmed and upper-cased. The parameter table is a small
dimension; it is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.config import DEFAULT_RETURN_RATE
from opsledger.functions.expressions import exact_mean_2dp, normalized, pct_of, r0, r2, trunc_long
from opsledger.functions.joins import checked_broadcast
from opsledger.functions import sqltext as sql
from opsledger.functions.windows import previous, trailing
from opsledger.operators.facts import (
    CATEGORY_KPIS_SQL,
    PRODUCT_FACT_COLUMNS,
    PRODUCT_FACTS_SQL,
    WEEKLY_FACTS_SQL,
    add_category_kpis,
)


def _params(params: DataFrame) -> DataFrame:
    return params.select(normalized("category").alias("category"), "weight", "return_rate")


def category_returns(product: DataFrame) -> DataFrame:
    """Per category over all weeks and regions; highest return rate first, then name."""
    agg = product.groupBy("category").agg(
        F.sum("orders").alias("total_orders"),
        F.sum("returns").alias("total_returns"),
        F.sum("revenue").alias("total_revenue"),
        r2(exact_mean_2dp("avg_order_value")).alias("avg_order_value"),
    )
    return agg.select(
        "category",
        "total_orders",
        "total_returns",
        r2(pct_of("total_returns", "total_orders")).alias("return_rate_pct"),
        "total_revenue",
        "avg_order_value",
    ).orderBy(F.desc_nulls_last("return_rate_pct"), "category")


def region_category_returns(product: DataFrame) -> DataFrame:
    """Return rate analysis per (region, category) over all weeks."""
    agg = product.groupBy("region", "category").agg(
        F.sum("orders").alias("total_orders"),
        F.sum("returns").alias("total_returns"),
        F.sum("revenue").alias("total_revenue"),
        r2(exact_mean_2dp("avg_order_value")).alias("avg_order_value"),
    )
    return agg.select(
        "region",
        "category",
        "total_orders",
        "total_returns",
        r2(pct_of("total_returns", "total_orders")).alias("return_rate_pct"),
        "total_revenue",
        "avg_order_value",
    )


def category_summary(product: DataFrame) -> DataFrame:
    """Category totals of the report: orders, returns, return rate and revenue."""
    agg = product.groupBy("category").agg(
        F.sum("orders").alias("orders"),
        F.sum("returns").alias("returns"),
        F.sum("revenue").alias("revenue"),
    )
    return agg.select(
        "category",
        "orders",
        "returns",
        r2(pct_of("returns", "orders")).alias("return_rate_pct"),
        "revenue",
    )


def worst_return_category(product: DataFrame, k: int = 1) -> DataFrame:
    """The k categories with the highest 2-decimal return rate; ties by name; NULL last."""
    return (
        category_summary(product)
        .orderBy(F.desc_nulls_last("return_rate_pct"), F.asc("category"))
        .limit(k)
    )


def category_return_trend(product: DataFrame, n: int = 4) -> DataFrame:
    """Weekly return rate per category and the rate over its trailing n weeks present."""
    weekly = product.groupBy("category", "week_num").agg(
        F.sum("orders").alias("orders"), F.sum("returns").alias("returns")
    )
    frame = trailing(n, by=("category",))
    return weekly.select(
        "category",
        "week_num",
        "orders",
        "returns",
        r2(pct_of("returns", "orders")).alias("return_rate_pct"),
        r2(pct_of(F.sum("returns").over(frame), F.sum("orders").over(frame))).alias(
            "rolling_4wk_rate_pct"
        ),
    )


def category_mix_shift(product: DataFrame) -> DataFrame:
    """Each category's share of weekly revenue and its move since its previous week."""
    weekly = product.groupBy("week_num", "category").agg(F.sum("revenue").alias("revenue"))
    share = weekly.withColumn(
        "share_pct", r2(pct_of("revenue", F.sum("revenue").over(Window.partitionBy("week_num"))))
    )
    return share.select(
        "week_num",
        "category",
        "revenue",
        "share_pct",
        (F.col("share_pct") - previous("share_pct", by=("category",))).alias("share_change_pts"),
    )


def category_mix_vs_plan(product: DataFrame, params: DataFrame) -> DataFrame:
    """Actual share of revenue over all weeks against the planned weight per category."""
    actual = product.groupBy("category").agg(F.sum("revenue").alias("_rev"))
    actual = actual.withColumn("_total", F.sum("_rev").over(Window.partitionBy()))
    plan = _params(params).groupBy("category").agg(F.sum("weight").alias("_w"))
    plan = plan.withColumn("_wt", F.sum("_w").over(Window.partitionBy()))
    both = actual.join(plan, "category", "full_outer")
    actual_share = F.coalesce(r2(pct_of("_rev", "_total")), F.when(F.col("_rev").isNull(), F.lit(0.0)))
    plan_share = r2(pct_of("_w", "_wt"))
    return both.select(
        "category",
        actual_share.alias("actual_share_pct"),
        plan_share.alias("plan_share_pct"),
        (actual_share - plan_share).alias("gap_pts"),
    )


def expected_returns(
    product: DataFrame, params: DataFrame, default_rate: float = DEFAULT_RETURN_RATE
) -> DataFrame:
    """Expected returns from the category's standard rate beside the actual returns."""
    rates = checked_broadcast(_params(params).select("category", F.col("return_rate").alias("_rate")))
    rate = F.coalesce(F.col("_rate"), F.lit(default_rate))
    expected = trunc_long(F.col("orders") * rate)
    return product.join(rates, "category", "left").select(
        "week_num",
        "region",
        "category",
        "orders",
        rate.alias("rate"),
        expected.alias("expected_returns"),
        "returns",
        (F.col("returns") - expected).alias("returns_gap"),
    )


def allocate_categories(facts: DataFrame, params: DataFrame) -> DataFrame:
    """Split every week-by-region revenue and order total over the plan's categories.

    share = weight / total weight; revenue = r0(revenue * share); orders =
    trunc(orders * share); returns = trunc(orders * return rate). Parts are rounded one
    by one, so they need not add up to the parent.

    The category plan is attached to every row as one small array (a scalar subquery,
    computed once) and exploded, so the split needs no join.
    """
    p = _params(params)
    shares = p.withColumn(
        "share", F.try_divide(F.col("weight"), F.sum("weight").over(Window.partitionBy()))
    )
    plan = shares.select(
        F.sort_array(
            F.collect_list(F.struct("category", "share", "return_rate"))
        )
    ).scalar()
    split = facts.select(
        "week_num", "region", "week_start",
        F.col("revenue").alias("_rev"), F.col("orders").alias("_ord"),
        F.explode(plan).alias("_c"),
    )
    orders = trunc_long(F.col("_ord") * F.col("_c.share"))
    rows = split.select(
        "week_num",
        "region",
        F.col("_c.category").alias("category"),
        "week_start",
        r0(F.col("_rev") * F.col("_c.share")).alias("revenue"),
        orders.alias("orders"),
        trunc_long(orders * F.col("_c.return_rate")).alias("returns"),
    )
    return add_category_kpis(rows).select(*PRODUCT_FACT_COLUMNS)


def allocation_reconciliation(facts: DataFrame, allocated: DataFrame) -> DataFrame:
    """How far the category split misses each region-week's parent totals."""
    parts = allocated.groupBy("week_num", "region").agg(
        F.sum("revenue").alias("allocated_revenue"), F.sum("orders").alias("allocated_orders")
    )
    return facts.select(
        "week_num", "region",
        F.col("revenue").alias("parent_revenue"), F.col("orders").alias("parent_orders"),
    ).join(parts, ["week_num", "region"], "left").select(
        "week_num",
        "region",
        "parent_revenue",
        "allocated_revenue",
        (F.col("parent_revenue") - F.col("allocated_revenue")).alias("revenue_gap"),
        "parent_orders",
        "allocated_orders",
        (F.col("parent_orders") - F.col("allocated_orders")).alias("orders_gap"),
    )


def category_plan(region_plan: DataFrame, params: DataFrame) -> DataFrame:
    """Split each region's weekly plan over the categories in whole amounts that add up exactly.

    A category first gets its share rounded down. What is left, less than one per category, goes
    one by one to those with the largest fractions, ties to the first name. Weights of equal
    names are added.
    """
    weights = params.groupBy(normalized("category").alias("category")).agg(F.sum("weight").alias("weight"))
    # One small array on every row, as in the split of actual figures.
    plan = weights.agg(F.sort_array(F.collect_list(F.struct("category", "weight")))).scalar()
    total = weights.agg(F.sum("weight")).scalar()
    split = region_plan.select("week_num", "region", "week_start", "revenue_target", "orders_target", F.explode(plan).alias("_c")).select(
        "*", F.col("_c.category").alias("category"), F.try_divide(F.col("_c.weight"), total).alias("_share")
    )

    def whole(target: str):
        exact = F.col(target) * F.col("_share")
        group = Window.partitionBy("week_num", "region")
        left = F.round(F.col(target) - F.sum(F.floor(exact)).over(group))
        place = F.row_number().over(group.orderBy(F.desc(exact - F.floor(exact)), "category"))
        return F.floor(exact) + F.when(place <= left, 1).otherwise(0)

    return split.select(
        "week_num", "region", "category", "week_start",
        whole("revenue_target").cast("double").alias("revenue_target"), whole("orders_target").cast("long").alias("orders_target"),
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables stating the same results; see opsledger.functions.sqltext.

_P = "WITH " + PRODUCT_FACTS_SQL + "\n"
_PARAMS_CTE = """params AS (SELECT upper(trim(category)) AS category, weight, return_rate
  FROM category_params)"""

_CATEGORY_RETURNS_SELECT = f"""SELECT {{keys}}, CAST(sum(orders) AS BIGINT) AS total_orders,
  CAST(sum(returns) AS BIGINT) AS total_returns,
  {sql.r(sql.pct('sum(returns)', 'sum(orders)'), 2)} AS return_rate_pct,
  sum(revenue) AS total_revenue,
  {sql.r(sql.mean_2dp('avg_order_value'), 2)} AS avg_order_value
FROM product_facts GROUP BY {{keys}}"""

CATEGORY_RETURNS_SQL = _P + _CATEGORY_RETURNS_SELECT.format(keys="category") + "\nORDER BY return_rate_pct DESC NULLS LAST, category"
REGION_CATEGORY_RETURNS_SQL = _P + _CATEGORY_RETURNS_SELECT.format(keys="region, category")

_SUMMARY_SELECT = f"""SELECT category, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(returns) AS BIGINT) AS returns,
  {sql.r(sql.pct('sum(returns)', 'sum(orders)'), 2)} AS return_rate_pct, sum(revenue) AS revenue
FROM product_facts GROUP BY category"""

CATEGORY_SUMMARY_CTE = "category_summary AS (\n" + _SUMMARY_SELECT + ")"
CATEGORY_SUMMARY_SQL = _P + _SUMMARY_SELECT
WORST_RETURN_CATEGORY_SQL = _P + _SUMMARY_SELECT + "\nORDER BY return_rate_pct DESC NULLS LAST, category LIMIT 1"

CATEGORY_RETURN_TREND_SQL = _P + f"""SELECT category, week_num, orders, returns,
  {sql.r(sql.pct('returns', 'orders'), 2)} AS return_rate_pct,
  {sql.r(sql.pct('sum(returns) OVER w', 'sum(orders) OVER w'), 2)} AS rolling_4wk_rate_pct
FROM (SELECT category, week_num, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(returns) AS BIGINT) AS returns
      FROM product_facts GROUP BY category, week_num)
WINDOW w AS (PARTITION BY category ORDER BY week_num ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"""

CATEGORY_MIX_SHIFT_SQL = _P + f"""SELECT week_num, category, revenue, share_pct,
  share_pct - lag(share_pct) OVER (PARTITION BY category ORDER BY week_num) AS share_change_pts
FROM (SELECT week_num, category, revenue,
        {sql.r(sql.pct('revenue', 'sum(revenue) OVER (PARTITION BY week_num)'), 2)} AS share_pct
      FROM (SELECT week_num, category, sum(revenue) AS revenue FROM product_facts GROUP BY week_num, category))"""

CATEGORY_MIX_VS_PLAN_SQL = _P[:-1] + ",\n" + _PARAMS_CTE + f"""
SELECT coalesce(a.category, p.category) AS category,
  CASE WHEN a.category IS NULL THEN 0.0 ELSE {sql.r(sql.pct('a.revenue', 'a.total'), 2)} END AS actual_share_pct,
  {sql.r(sql.pct('p.weight', 'p.total_weight'), 2)} AS plan_share_pct,
  (CASE WHEN a.category IS NULL THEN 0.0 ELSE {sql.r(sql.pct('a.revenue', 'a.total'), 2)} END)
    - {sql.r(sql.pct('p.weight', 'p.total_weight'), 2)} AS gap_pts
FROM (SELECT category, sum(revenue) AS revenue, sum(sum(revenue)) OVER () AS total
      FROM product_facts GROUP BY category) a
FULL OUTER JOIN (SELECT category, sum(weight) AS weight, sum(sum(weight)) OVER () AS total_weight
                 FROM params GROUP BY category) p
  ON a.category = p.category"""

EXPECTED_RETURNS_SQL = _P[:-1] + ",\n" + _PARAMS_CTE + """
SELECT f.week_num, f.region, f.category, f.orders, coalesce(p.return_rate, CAST(0.05 AS DOUBLE)) AS rate,
  CAST(trunc(f.orders * coalesce(p.return_rate, CAST(0.05 AS DOUBLE))) AS BIGINT) AS expected_returns,
  f.returns,
  f.returns - CAST(trunc(f.orders * coalesce(p.return_rate, CAST(0.05 AS DOUBLE))) AS BIGINT) AS returns_gap
FROM product_facts f LEFT JOIN params p ON f.category = p.category"""

_ALLOCATION_CTE = _PARAMS_CTE + f""",
shares AS (SELECT category, weight / sum(weight) OVER () AS share, return_rate FROM params),
alloc_base AS (
  SELECT w.week_num, w.region, s.category, w.week_start,
    {sql.r('w.revenue * s.share', 0)} AS revenue,
    CAST(trunc(w.orders * s.share) AS BIGINT) AS orders, s.return_rate
  FROM weekly_facts w JOIN shares s ON TRUE),
allocated AS (
  SELECT week_num, region, category, week_start, revenue, orders,
    CAST(trunc(orders * return_rate) AS BIGINT) AS returns
  FROM alloc_base),
allocated_facts AS (
  SELECT *,
    {CATEGORY_KPIS_SQL}
  FROM allocated)"""

ALLOCATE_CATEGORIES_SQL = "WITH " + WEEKLY_FACTS_SQL + ",\n" + _ALLOCATION_CTE + """
SELECT week_num, region, category, week_start, revenue, orders, returns, net_orders,
  return_rate_pct, avg_order_value FROM allocated_facts"""

ALLOCATION_RECONCILIATION_SQL = "WITH " + WEEKLY_FACTS_SQL + ",\n" + _ALLOCATION_CTE + """
SELECT w.week_num, w.region, w.revenue AS parent_revenue, a.allocated_revenue,
  w.revenue - a.allocated_revenue AS revenue_gap, w.orders AS parent_orders, a.allocated_orders,
  w.orders - a.allocated_orders AS orders_gap
FROM weekly_facts w LEFT JOIN (
  SELECT week_num, region, sum(revenue) AS allocated_revenue, CAST(sum(orders) AS BIGINT) AS allocated_orders
  FROM allocated_facts GROUP BY week_num, region) a
ON w.week_num = a.week_num AND w.region = a.region"""
