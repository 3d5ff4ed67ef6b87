"""Exact ranking inside groups that may be very large.

``Window.partitionBy(group).orderBy(value)`` sends a whole group to one task. When one
region holds a third of all units, that task holds a third of the data. The helpers here
rank without that:

1. equal values are collapsed first with a partial aggregate, so a hot value costs one row;
2. every group's distinct values are cut into value ranges at approximate quantiles;
3. the number of values above each range comes from a tiny (group, range) table;
4. only the values of one range are ordered together in a task.

The result is exact: cut points only decide how work is split, never the answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def count_larger(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *,
    ranges: int = 64,
    accuracy: int = 10000,
) -> DataFrame:
    """Distinct (group, value) pairs with how many rows carry them and how many rows of the
    group carry a strictly larger value.

    Returns ``group_cols + [value_col, "n", "n_larger"]``. NULL values are dropped; a caller
    that ranks NULLs last gives them ``n_larger`` = the group's non-NULL row count.
    """
    g = list(group_cols)
    vals = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*g, value_col)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    fractions = [i / ranges for i in range(1, ranges)]
    cuts = vals.groupBy(*g).agg(
        F.percentile_approx(value_col, fractions, accuracy).alias("_cuts")
    )
    # Range 0 holds the largest values: count the cut points strictly above the value.
    ranged = vals.join(cuts, g, "left").withColumn(
        "_range",
        F.size(F.filter(F.col("_cuts"), lambda c: c > F.col(value_col))),
    ).drop("_cuts")
    range_rows = ranged.groupBy(*g, "_range").agg(F.sum("n").alias("_range_n"))
    above_range = range_rows.withColumn(
        "_above",
        F.coalesce(
            F.sum("_range_n").over(
                Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_range_n")
    within = Window.partitionBy(*g, "_range").orderBy(F.desc(value_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        ranged.join(above_range, g + ["_range"], "left")
        .withColumn("n_larger", F.col("_above") + F.coalesce(F.sum("n").over(within), F.lit(0)))
        .select(*g, value_col, "n", "n_larger")
    )


def rank_desc(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_col: str = "rank",
    *,
    ranges: int = 64,
) -> DataFrame:
    """Adds ``rank_col`` = 1 + rows of the same group with a larger value (ties share a rank
    and leave gaps). Rows with a NULL value rank after all others, tied with each other.
    The rank is an INT, like ``rank()``.
    """
    g = list(group_cols)
    larger = count_larger(df, g, value_col, ranges=ranges).select(*g, value_col, "n_larger")
    non_null = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*g)
        .agg(F.count(F.lit(1)).alias("_non_null"))
    )
    ranked = (
        df.join(larger, g + [value_col], "left")
        .join(non_null, g, "left")
        .withColumn(
            rank_col,
            (
                F.when(F.col(value_col).isNull(), F.coalesce(F.col("_non_null"), F.lit(0)))
                .otherwise(F.col("n_larger"))
                + 1
            ).cast("int"),
        )
    )
    return ranked.drop("n_larger", "_non_null")
