"""Margin levels, marketing effect, forecasts that add up and unit overlap, held against plain
calculations on rows made up for the test, and against exact counts and held-out weeks."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsledger.operators import change_points, forecasts, marketing
from opsledger.operators.ingest import valid_ops_reports
from opsledger.plans import models, publish
from opsledger.plans.common import current_facts, inputs

FACTS = "unit_id long, week_num long, revenue double, gross_profit double"


def plain_cuts(values, min_rows, penalty):
    """The best cuts by trying all of them, from few to many and from early to late."""
    best, chosen = np.inf, []
    for number in range(len(values) // min_rows):
        for cuts in itertools.combinations(range(1, len(values)), number):
            bounds = [0, *cuts, len(values)]
            runs = [values[a:b] for a, b in zip(bounds, bounds[1:])]
            if min(map(len, runs)) < min_rows:
                continue
            total = penalty * number + sum(np.sum((run - np.mean(run)) ** 2) for run in runs)
            if total < best - 1e-9:
                best, chosen = total, list(cuts)
    return chosen


def test_cuts_equal_trying_all(spark):
    rng = np.random.default_rng(5)
    series = [np.round(rng.normal(40, 4, size) + rng.choice([0, 9], 1) * (np.arange(size) > size / 2), 1) for size in [*range(1, 15)] * 4]
    # Equal totals: the middle value fits both runs, or a cut saves exactly its penalty.
    series += [np.array([1.0] * 4 + [6.0] + [11.0] * 4), np.array([0.0] * 4 + [np.sqrt(20.0)] * 4), np.full(12, 0.1)]
    for penalty, min_rows in ((40.0, 4), (5.0, 2), (10.0, 1)):
        short = [s for s in series if len(s) <= 12]
        assert change_points.best_cuts(short, min_rows, penalty) == [plain_cuts(s, min_rows, penalty) for s in short]
    assert change_points.best_cuts([], 4, 40.0) == []


def test_change_points_of_units(spark):
    rows = [(1, week, 100.0, 40.0 if week < 20 else 30.0) for week in range(10, 30) if week != 15]
    rows += [(1, 40, 0.0, 0.0)]  # No revenue, so no margin.
    rows += [(2, week, 100.0, 40.0) for week in range(1, 30)]
    rows += [(3, week, 100.0, 90.0 * (week > 3)) for week in range(1, 8)]  # Too short for two runs.
    found = change_points.unit_margin_change_points(spark.createDataFrame(rows, FACTS))
    assert [tuple(r) for r in found.collect()] == [(1, 20, 40.0, 30.0, -10.0)]
    assert change_points.unit_margin_change_points(spark.createDataFrame([], FACTS)).count() == 0


def test_marketing_effect_equals_dense_least_squares(spark):
    rng = np.random.default_rng(2)
    rows, types = [], {1: "hub", 2: "hub", 3: "hub", 4: "store", 5: None, 6: None, 7: "kiosk", 8: "kiosk"}
    for unit in [*types, 99]:
        for week in sorted(rng.choice(np.arange(1, 105), 12 if unit < 7 else 30, replace=False)):
            spend = float(7.1 * unit + week if unit in (7, 8) else rng.integers(0, 900))
            rows.append((unit, int(week), spend, float(1e6 * unit + 1e4 * week + 3.5 * spend + rng.normal(0, 50))))
    rows.append((1, 104, None, 5.0))
    schema = "unit_id long, week_num long, marketing_spend double, revenue double"
    units = spark.createDataFrame(list(types.items()), "unit_id long, unit_type string")
    found = {r.unit_type: r for r in marketing.marketing_effect(spark.createDataFrame(rows, schema).repartition(5), units).collect()}
    assert set(found) == {"hub", "store", None, "kiosk"}
    assert found["store"].effect is None  # One unit: its weeks explain everything.
    assert found["kiosk"].effect is None  # Spend is a level for the unit plus one for the week.
    for unit_type in ("hub", None):
        own = [r for r in rows if r[0] in types and types[r[0]] == unit_type and r[2] is not None]
        design = np.array([[r[2], *(r[0] == u for u in types), *(r[1] == w for w in range(1, 105))] for r in own], dtype=float)
        effect = np.linalg.lstsq(design, np.array([r[3] for r in own]), rcond=None)[0][0]
        assert found[unit_type].effect == pytest.approx(effect, rel=1e-6)
        assert (found[unit_type].units, found[unit_type].unit_weeks) == (len({r[0] for r in own}), len(own))
    assert marketing.marketing_effect(spark.createDataFrame([], schema), units).count() == 0


def test_reconciled_is_the_least_squares_solution(spark):
    rng = random.Random(3)
    units = [(93, region, unit, rng.uniform(50, 900)) for region, numbers in (("A", range(3)), ("B", range(3, 5)), ("C", [5])) for unit in numbers]
    regions = [(93, "A", 1500.0), (93, "B", 700.0)]  # Region C has no forecast of its own.
    company = [(93, 3000.0)]
    found = forecasts.reconcile(
        spark.createDataFrame(units, "week_num long, region string, unit_id long, forecast_revenue double"),
        spark.createDataFrame(regions, "week_num long, region string, forecast_revenue double"),
        spark.createDataFrame(company, "week_num long, forecast_revenue double"),
    )
    got = [r.forecast_revenue for r in found.orderBy("unit_id").collect()]
    base = np.array([u[3] for u in units])
    inside = {name: np.array([u[1] == name for u in units], dtype=float) for name in "ABC"}
    sums = np.vstack([np.eye(len(units)), *inside.values(), np.ones(len(units))])
    own = np.array([*base, 1500.0, 700.0, inside["C"] @ base, 3000.0])
    weight = 1 / np.sqrt(sums @ base)
    assert got == pytest.approx(np.linalg.lstsq(sums * weight[:, None], own * weight, rcond=None)[0])


def test_forecasts_add_up_and_hold_on_later_weeks(spark, sf001):
    found = models.reconciled_forecasts(spark, sf001).toPandas()
    assert not found.duplicated(["level", "series", "week_num"]).any() and (found.forecast_revenue >= 0).all()
    unit, region, company = (found[found.level == level] for level in ("unit", "region", "company"))
    assert set(company.week_num) == set(range(93, 105)) and set(company.series) == {"ALL"}
    assert unit.groupby(["region", "week_num"]).forecast_revenue.sum().to_numpy() == pytest.approx(
        region.set_index(["region", "week_num"]).forecast_revenue.sort_index().to_numpy())
    assert region.groupby("week_num").forecast_revenue.sum().to_numpy() == pytest.approx(company.sort_values("week_num").forecast_revenue.to_numpy())

    actual = current_facts(inputs(spark, sf001)).where("week_num > 92").select("unit_id", "region", "week_num", "revenue", "budget_revenue").toPandas()
    actual["series"] = actual.unit_id.astype(str)
    errors = {}
    for level, key in (("unit", "series"), ("region", "region"), ("company", None)):
        truth = actual.assign(series="ALL" if key is None else actual[key]).groupby(["series", "week_num"])[["revenue", "budget_revenue"]].sum().reset_index()
        both = found[found.level == level].merge(truth, on=["series", "week_num"])
        errors[level] = (both.forecast_revenue - both.revenue).abs().sum() / both.revenue.sum()
        if level == "unit":
            assert errors[level] < (both.budget_revenue - both.revenue).abs().sum() / both.revenue.sum()
    assert max(errors.values()) <= 0.20, errors


def test_forecasts_ignore_later_weeks(spark, sf0001):
    t = inputs(spark, sf0001)
    facts = current_facts(t)
    changed = facts.withColumn("revenue", F.when(F.col("week_num") > 92, F.col("revenue") * 5 + 1).otherwise(F.col("revenue")))
    first, second = ({tuple(r[:3]): r.forecast_revenue for r in forecasts.reconciled_forecasts(f, t.ops_units).collect()} for f in (facts, changed))
    assert first == pytest.approx(second)


def test_overlap_of_all_weeks_is_near_the_exact_numbers(spark, sf001, scratch):
    found = {(r.week_a, r.week_b): r for r in publish.active_unit_overlap(spark, sf001, f"{scratch}/overlap").collect()}
    active = {}
    for r in valid_ops_reports(inputs(spark, sf001).weekly_ops).select("week_num", "unit_id").distinct().collect():
        active.setdefault(r.week_num, set()).add(r.unit_id)
    assert set(found) == set(itertools.combinations(sorted(active), 2))
    for (a, b), r in found.items():
        either = len(active[a] | active[b])
        allowed = 2 if either < 70 else 0.03 * either
        assert abs(r.active_in_either - either) <= allowed and abs(r.active_in_both - len(active[a] & active[b])) <= allowed
