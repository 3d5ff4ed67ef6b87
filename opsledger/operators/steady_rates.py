"""Return rates per unit and category that small numbers of orders cannot distort.

Units of a category differ in their true return rate by some spread, and each observed rate
adds chance on top. The spread is estimated per category from how much the observed rates vary
beyond chance. A unit's rate then keeps the weight that its number of orders supports, and the
category's rate gets the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.functions.expressions import ratio
from opsledger.operators.ingest import CURRENT_LINES_SQL
from opsledger.sources.sinks import checkpointed


def steady_return_rates(lines: DataFrame) -> DataFrame:
    """One row per unit and category with its own, the category's and the steady return rate.

    Lines without returns are left out; returns count at least 0 and at most the line's orders.
    A pair without orders has no rate of its own and takes the category's, which is NULL if the
    whole category has no orders.
    """
    returned = F.least(F.greatest(F.col("returns"), F.lit(0)), F.col("orders"))
    # Read twice: for the categories, and to hold each unit against its category.
    totals = checkpointed(
        lines.where(F.col("returns").isNotNull())
        .groupBy("unit_id", "category")
        .agg(F.sum("orders").alias("orders"), F.sum(returned).alias("returns"))
    )
    n = F.col("orders").cast("double")
    categories = (
        totals.where(F.col("orders") > 0)
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("_units"),
            F.sum(n).alias("_orders"),
            F.sum(n * n).alias("_squared"),
            ratio(F.sum("returns"), F.sum("orders")).alias("category_rate"),
        )
    )
    own = totals.join(categories.select("category", "category_rate"), "category", "left").withColumn("return_rate", ratio("returns", "orders"))
    distance = F.col("return_rate") - F.col("category_rate")
    variation = own.where(F.col("orders") > 0).groupBy("category").agg(F.sum(n * distance * distance).alias("_variation"))

    chance = F.col("category_rate") * (1 - F.col("category_rate"))
    beyond_chance = ratio("_variation", chance) - (F.col("_units") - 1)
    spread = ratio(beyond_chance, F.col("_orders") - F.col("_squared") / F.col("_orders") - (F.col("_units") - 1))
    spreads = categories.join(variation, "category").select(
        "category", F.coalesce(F.least(F.greatest(spread, F.lit(0.0)), F.lit(1.0)), F.lit(0.0)).alias("_spread")
    )
    weight = n * F.col("_spread") / (1 + (n - 1) * F.col("_spread"))
    steady = F.when(F.col("orders") > 0, F.col("category_rate") + weight * distance).otherwise(F.col("category_rate"))
    return own.join(spreads, "category", "left").select(
        "unit_id", "category", "orders", "returns", "return_rate", "category_rate", steady.alias("steady_rate")
    )


# ------------------------------------------------------------------ reference SQL

STEADY_RETURN_RATES_SQL = "WITH " + CURRENT_LINES_SQL + """,
sums AS (
  SELECT unit_id, category, CAST(sum(orders) AS BIGINT) AS orders,
    CAST(sum(least(greatest(returns, 0), orders)) AS BIGINT) AS returns
  FROM current_lines WHERE returns IS NOT NULL GROUP BY unit_id, category
),
rates AS (
  SELECT category, count(*) AS k, sum(orders) AS n, CAST(sum(returns) AS DOUBLE) / sum(orders) AS p,
    sum(orders) - sum(CAST(orders AS DOUBLE) * orders) / sum(orders) - (count(*) - 1) AS d
  FROM sums WHERE orders > 0 GROUP BY category
),
variation AS (
  SELECT category, sum(orders * power(CAST(returns AS DOUBLE) / orders - p, 2)) / nullif(any_value(p * (1 - p)), 0) AS x
  FROM sums JOIN rates USING (category) WHERE orders > 0 GROUP BY category
),
spreads AS (
  SELECT category, p, coalesce(least(greatest((x - (k - 1)) / nullif(d, 0), 0), 1), 0) AS spread
  FROM rates JOIN variation USING (category)
)
SELECT unit_id, category, orders, returns, CAST(returns AS DOUBLE) / nullif(orders, 0) AS return_rate, p AS category_rate,
  CASE WHEN orders > 0 THEN p + orders * spread / (1 + (orders - 1) * spread) * (CAST(returns AS DOUBLE) / orders - p)
       ELSE p END AS steady_rate
FROM sums LEFT JOIN spreads USING (category)"""
