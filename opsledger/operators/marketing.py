"""How much revenue moves with marketing spend, apart from units and weeks.

The model is revenue = a level for the unit + a level for the week + effect * spend, fitted by
least squares. Unit levels go first, by taking each unit's means off its own rows. What is left
is a regression on the weeks and the spend, whose sums of products are added up over all tasks.
Their number depends on the weeks alone, so units never meet in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.config import FIRST_WEEK, LAST_WEEK

WEEKS = LAST_WEEK - FIRST_WEEK + 1
# Columns of the regression: one per week, then spend and revenue.
SPEND, REVENUE, COLUMNS = WEEKS, WEEKS + 1, WEEKS + 2

# Spend counts as explained by the levels if less than this share of its variation is left.
EXPLAINED = 1e-10
# The same, against the spend itself: what rounding leaves of constant spend.
ROUNDING = 1e-24


def marketing_effect(current: DataFrame, units: DataFrame) -> DataFrame:
    """Rupees of revenue per rupee of marketing spend, for each type of unit.

    Rows without a spend figure and units missing in ``units`` are left out; units without a type
    are a group of their own. ``effect`` is NULL if the levels alone explain the spend.
    """
    per_unit = (
        current.where(F.col("marketing_spend").isNotNull())
        .select("unit_id", "week_num", "marketing_spend", "revenue")
        .join(units.select("unit_id", "unit_type"), "unit_id")
        .groupBy("unit_type", "unit_id")
        .agg(F.collect_list(F.struct("week_num", "marketing_spend", "revenue")).alias("rows"))
        .select("unit_type", *[F.col(f"rows.{c}").alias(c) for c in ("week_num", "marketing_spend", "revenue")])
    )
    sums = (
        per_unit.mapInPandas(_add_products, "unit_type string, sums array<double>")
        .select("unit_type", F.posexplode("sums").alias("at", "value"))
        .groupBy("unit_type", "at")
        .agg(F.sum("value").alias("value"))
    )
    # A fixed number of sums for each type.
    return sums.groupBy("unit_type").applyInPandas(_solve, "unit_type string, units long, unit_weeks long, effect double")


def _add_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per type of unit: the sums of products of all columns less their unit's means, followed by
    the sum of squared spend and the numbers of units and rows."""
    sums: dict[str | None, np.ndarray] = {}
    for batch in batches:
        for unit_type, group in batch.groupby("unit_type", dropna=False):
            key = unit_type if isinstance(unit_type, str) else None
            total = sums.setdefault(key, np.zeros(COLUMNS * COLUMNS + 3))
            total += _products(group)
    yield pd.DataFrame({"unit_type": list(sums), "sums": list(sums.values())}, columns=["unit_type", "sums"])


def _products(group: pd.DataFrame) -> np.ndarray:
    counts = group.week_num.map(len).to_numpy()
    unit = np.repeat(np.arange(len(group)), counts)
    week = np.concatenate(group.week_num.to_list()) - FIRST_WEEK
    spend = np.concatenate(group.marketing_spend.to_list())
    revenue = np.concatenate(group.revenue.to_list())

    present = np.zeros((len(group), WEEKS))
    present[unit, week] = 1.0
    products = np.zeros((COLUMNS, COLUMNS))
    products[:WEEKS, :WEEKS] = np.diag(present.sum(axis=0)) - (present / counts[:, None]).T @ present
    left = []
    for column, values in ((SPEND, spend), (REVENUE, revenue)):
        means = np.bincount(unit, values, len(group)) / counts
        left.append(values - means[unit])
        products[:WEEKS, column] = products[column, :WEEKS] = np.bincount(week, left[-1], WEEKS)
    products[SPEND:, SPEND:] = np.array(left) @ np.array(left).T
    return np.concatenate([products.ravel(), [spend @ spend, len(group), counts.sum()]])


def _solve(sums: pd.DataFrame) -> pd.DataFrame:
    """Take the week levels off spend and revenue, and divide what is left."""
    values = sums.sort_values("at").value.to_numpy()
    products, (squared_spend, units, rows) = values[:-3].reshape(COLUMNS, COLUMNS), values[-3:]
    weeks, with_spend = products[:WEEKS, :WEEKS], products[:WEEKS, SPEND]
    # Adding the same amount to all weeks changes nothing, so the least-norm solution is taken.
    levels = np.linalg.lstsq(weeks, with_spend, rcond=1e-12)[0]
    spend_left = products[SPEND, SPEND] - levels @ with_spend
    revenue_left = products[SPEND, REVENUE] - levels @ products[:WEEKS, REVENUE]
    explained = spend_left <= max(EXPLAINED * products[SPEND, SPEND], ROUNDING * squared_spend)
    effect = None if explained else revenue_left / spend_left
    return pd.DataFrame({
        "unit_type": [sums.unit_type.iloc[0]], "units": [int(units)], "unit_weeks": [int(rows)],
        "effect": pd.array([effect], dtype="Float64"),
    })
