"""Approximate statistics, sampling and models checked against exact answers and held-out
accuracy on the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from opsledger.operators.facts import build_weekly_ops
from opsledger.operators.ingest import valid_ops_reports
from opsledger.operators.models import budget_miss_classifier, revenue_forecast
from opsledger.plans import analytics, models
from opsledger.plans.common import current_facts, inputs, weekly_facts
from opsledger.sources.sinks import checkpointed


def test_percentiles_are_data_values_within_rank_tolerance(spark, sf001):
    got = {r.region: r for r in analytics.approx_unit_revenue_percentiles(spark, sf001).collect()}
    per_region = {}
    for r in current_facts(inputs(spark, sf001)).select("region", "revenue").collect():
        per_region.setdefault(r.region, []).append(r.revenue)
    for region, values in per_region.items():
        values.sort()
        n = len(values)
        row = got[region]
        assert row.unit_weeks == n
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            target = math.ceil(p * n)
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_active_units_within_bound(spark, sf001):
    got = {r.week_num: r.active_units for r in analytics.approx_active_units(spark, sf001).collect()}
    exact = valid_ops_reports(inputs(spark, sf001).weekly_ops).groupBy("week_num").agg(
        F.count_distinct("unit_id").alias("n"))
    for r in exact.collect():
        bound = 2 if r.n < 70 else 0.03 * r.n
        assert abs(got[r.week_num] - r.n) <= bound


def test_audit_sample_size_and_determinism(spark, sf001):
    a = analytics.audit_sample_by_region(spark, sf001)
    b = analytics.audit_sample_by_region(spark, sf001)
    rows_a = sorted((r.unit_id, r.week_num) for r in a.collect())
    assert rows_a == sorted((r.unit_id, r.week_num) for r in b.collect())
    assert len(set(rows_a)) == len(rows_a)
    sizes = {r.region: r["count"] for r in a.groupBy("region").count().collect()}
    totals = {r.region: r["count"] for r in current_facts(inputs(spark, sf001)).groupBy("region").count().collect()}
    assert set(sizes) == set(totals)
    for region, n in totals.items():
        assert sizes[region] >= 1
        if n >= 1000:
            assert 0.8 * 0.01 * n <= sizes[region] <= 1.2 * 0.01 * n
    other = analytics.audit_sample_by_region(spark, sf001, seed=7)
    assert sorted((r.unit_id, r.week_num) for r in other.collect()) != rows_a


def test_forecast_error_on_held_out_weeks(spark, sf001):
    fc = models.revenue_forecast(spark, sf001)
    facts = weekly_facts(inputs(spark, sf001)).select("region", "week_num", "revenue")
    assert fc.where("forecast_revenue < 0").count() == 0
    assert fc.select("week_num").distinct().count() == 12
    j = fc.join(facts, ["region", "week_num"]).agg(
        F.sum(F.abs(F.col("forecast_revenue") - F.col("revenue"))).alias("err"), F.sum("revenue").alias("rev")
    ).first()
    assert j.err / j.rev <= 0.20


def test_miss_classifier_ranks_later_weeks(spark, sf001):
    scored = models.budget_miss_classifier(spark, sf001)
    assert scored.where("miss_probability < 0 OR miss_probability > 1").count() == 0
    assert scored.agg(F.min("week_num"), F.max("week_num")).first() == (79, 104)
    cur = current_facts(inputs(spark, sf001))
    label = cur.select("unit_id", "week_num",
                       ((F.col("revenue") - F.col("budget_revenue")) * 100 / F.col("budget_revenue") < -2)
                       .cast("double").alias("label"))
    j = scored.join(label, ["unit_id", "week_num"]).withColumn("raw", F.col("miss_probability"))
    assert BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label").evaluate(j) >= 0.70
    assert scored.count() == cur.where("week_num BETWEEN 79 AND 104").count()


def test_clusters_cover_every_unit(spark, sf001):
    cl = models.unit_kpi_clusters(spark, sf001)
    units = current_facts(inputs(spark, sf001)).select("unit_id").distinct().count()
    assert cl.count() == units
    assert 2 <= cl.select("cluster").distinct().count() <= 5


def test_models_ignore_later_weeks(spark, sf0001):
    t = inputs(spark, sf0001)
    current = checkpointed(current_facts(t))
    changed = current.withColumn("revenue", F.when(F.col("week_num") > 92, F.col("revenue") * 5 + 1).otherwise(F.col("revenue")))

    def forecast(facts):
        return {(r.region, r.week_num): r.forecast_revenue for r in revenue_forecast(build_weekly_ops(facts)).collect()}

    def scores(facts):
        rows = budget_miss_classifier(facts, t.ops_units).where("week_num <= 93").collect()
        return {(r.unit_id, r.week_num): r.miss_probability for r in rows}

    assert forecast(changed) == pytest.approx(forecast(current))
    assert scores(changed) == pytest.approx(scores(current))
