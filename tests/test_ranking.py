"""The range-split ranking equals a plain window rank, including hot groups, hot values,
ties and NULLs, and the concentration sum equals a brute-force top-k sum."""

from __future__ import annotations

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from opsledger.functions.ranking import count_larger, rank_desc
from opsledger.operators.units import revenue_concentration


def sample_rows(n=5000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of all rows fall in one group; value 7.0 is a hot value inside it.
        g = "HOT" if i % 3 == 0 else f"G{rnd.randint(1, 20)}"
        v = 7.0 if (g == "HOT" and rnd.random() < 0.3) else round(rnd.uniform(0, 100), 1)
        if rnd.random() < 0.02:
            v = None
        rows.append((i, g, v))
    return rows


def test_rank_desc_matches_window_rank(spark):
    df = spark.createDataFrame(sample_rows(), "id bigint, g string, v double")
    ours = {r.id: r.rank for r in rank_desc(df, ["g"], "v", ranges=16).collect()}
    w = Window.partitionBy("g").orderBy(F.desc_nulls_last("v"))
    plain = {r.id: r.rank for r in df.withColumn("rank", F.rank().over(w)).collect()}
    assert ours == plain


def test_count_larger_is_exact_on_a_single_value_group(spark):
    df = spark.createDataFrame([(i, "A", 1.0) for i in range(50)], "id bigint, g string, v double")
    rows = count_larger(df, ["g"], "v", ranges=8).collect()
    assert [(r.n, r.n_larger) for r in rows] == [(50, 0)]


def test_concentration_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for unit in range(300):
        region = "BIG" if unit < 150 else f"R{unit % 7}"
        for week in range(1, 4):
            rows.append((unit, week, region, float(rnd.choice([100, 200, 300, rnd.randint(1, 1000)]))))
    current = spark.createDataFrame(rows, "unit_id bigint, week_num bigint, region string, revenue double")
    got = {r.region: r for r in revenue_concentration(current).collect()}
    per_unit = {}
    for unit, _, region, rev in rows:
        per_unit.setdefault(region, {}).setdefault(unit, 0.0)
        per_unit[region][unit] += rev
    for region, revs in per_unit.items():
        values = sorted(revs.values(), reverse=True)
        k = math.ceil(len(values) / 10)
        assert got[region].units == len(values) and got[region].top_units == k
        assert got[region].top_share_pct == round(sum(values[:k]) * 100 / sum(values) + 1e-12, 2)
