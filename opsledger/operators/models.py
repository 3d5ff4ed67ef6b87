"""Forecasts, miss scoring and peer groups.

* ``revenue_forecast`` is a seasonal forecast built from joins and aggregates: a region's
  week a year earlier, scaled by how the region's recent weeks compare with the same weeks
  a year before.
* ``budget_miss_classifier`` trains Spark ML logistic regression on lagged features of
  earlier unit-weeks only, and scores the later weeks.
* ``unit_kpi_clusters`` groups units with Spark ML k-means on standardised KPI profiles.

Training runs on executors; only model coefficients and cluster centres reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.config import DEFAULT_THRESHOLDS, YEAR_WEEKS
from opsledger.functions.expressions import change_pct, pct_of, ratio
from opsledger.functions.windows import ordered, preceding, previous
from opsledger.operators.units import below_plan, unit_growth_fit
from opsledger.sources.sinks import checkpointed, ensure_checkpoint_dir


def revenue_forecast(
    facts: DataFrame,
    train_until: int = 92,
    horizon: int = 12,
    level_weeks: int = 26,
) -> DataFrame:
    """Forecast each region's weekly revenue for weeks train_until+1 .. train_until+horizon
    from rows with week_num <= train_until only.

    forecast(w) = revenue(w - 52) * level, where level = revenue of the region's last
    ``level_weeks`` training weeks / revenue of the same weeks a year earlier. Without a
    row a year earlier the forecast is the mean of the region's last training weeks. A
    half-year level window keeps the level steady when a region has few units that open or
    close; shorter windows follow recent growth more closely on large regions.
    """
    train = facts.where(F.col("week_num") <= train_until).select(
        "region", "week_num", "revenue", (F.col("week_num") + YEAR_WEEKS).alias("_target")
    )
    recent_lo = train_until - level_weeks + 1
    recent = F.col("week_num").between(recent_lo, train_until)
    year_ago = F.col("week_num").between(recent_lo - YEAR_WEEKS, train_until - YEAR_WEEKS)
    levels = train.groupBy("region").agg(
        F.sum(F.when(recent, F.col("revenue"))).alias("_recent"),
        F.sum(F.when(year_ago, F.col("revenue"))).alias("_year_ago"),
        F.avg(F.when(recent, F.col("revenue"))).alias("_recent_mean"),
        # At most ``horizon`` weeks of a region.
        F.map_from_entries(F.collect_list(F.when(F.col("_target").between(train_until + 1, train_until + horizon), F.struct("_target", "revenue")))).alias("_by_week"),
    )
    targets = levels.select(
        "region", "_recent", "_year_ago", "_recent_mean", "_by_week",
        F.explode(F.sequence(F.lit(train_until + 1).cast("long"), F.lit(train_until + horizon).cast("long"))).alias("week_num"),
    )
    level = F.coalesce(ratio("_recent", "_year_ago"), F.lit(1.0))
    last_year = F.try_element_at("_by_week", F.col("week_num"))
    forecast = F.coalesce(last_year * level, F.col("_recent_mean"), F.lit(0.0))
    return targets.select(
        "region", "week_num", F.greatest(forecast, F.lit(0.0)).alias("forecast_revenue")
    )


MISS_FEATURES = (
    "prev_var", "mean_var_4", "miss_rate_8", "miss_rate_all", "gap_weeks", "var_year_ago",
    "has_year_ago", "season_miss_rate", "has_season", "cost_factor", "weeks_open",
)


def miss_features(current: DataFrame, units: DataFrame, tolerance: float = DEFAULT_THRESHOLDS.budget_tolerance_pct) -> DataFrame:
    """Per unit-week: the miss label and features from the unit's earlier rows only."""
    by_unit = ("unit_id",)
    var = change_pct("revenue", "budget_revenue")
    base = current.select(
        "unit_id", "week_num",
        var.alias("_var"),
        F.when(var.isNotNull(), below_plan(tolerance).cast("double")).alias("label"),
    )
    all_before = ordered(by=by_unit).rowsBetween(Window.unboundedPreceding, -1)
    year_ago = ordered(by=by_unit).rangeBetween(-YEAR_WEEKS, -YEAR_WEEKS)
    feats = base.select(
        "unit_id", "week_num", "label",
        previous("_var", by=by_unit).alias("prev_var"),
        F.avg("_var").over(preceding(4, by=by_unit)).alias("mean_var_4"),
        F.avg("label").over(preceding(8, by=by_unit)).alias("miss_rate_8"),
        F.avg("label").over(all_before).alias("miss_rate_all"),
        (F.col("week_num") - previous("week_num", by=by_unit)).cast("double").alias("gap_weeks"),
        F.first("_var").over(year_ago).alias("var_year_ago"),
    )
    # Seasonality learnt from the data: the share of all units that missed plan in the
    # same week a year earlier (one row per week, so a tiny side of the join).
    season = base.groupBy("week_num").agg(F.avg("label").alias("season_miss_rate")).select(
        (F.col("week_num") + YEAR_WEEKS).alias("week_num"), "season_miss_rate"
    )
    plan = units.select("unit_id", "cost_factor", "opened_week")
    return feats.join(plan, "unit_id", "left").join(season, "week_num", "left").select(
        "unit_id", "week_num", "label",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("prev_var", "mean_var_4", "miss_rate_8", "miss_rate_all")],
        F.coalesce(F.col("gap_weeks"), F.lit(0.0)).alias("gap_weeks"),
        F.coalesce(F.col("var_year_ago"), F.lit(0.0)).alias("var_year_ago"),
        F.col("var_year_ago").isNotNull().cast("double").alias("has_year_ago"),
        F.coalesce(F.col("season_miss_rate"), F.lit(0.0)).alias("season_miss_rate"),
        F.col("season_miss_rate").isNotNull().cast("double").alias("has_season"),
        F.coalesce(F.col("cost_factor"), F.lit(1.0)).alias("cost_factor"),
        F.coalesce(F.col("week_num") - F.col("opened_week"), F.lit(0)).cast("double").alias("weeks_open"),
    )


def budget_miss_classifier(
    current: DataFrame,
    units: DataFrame,
    score_from: int = 79,
    score_to: int = 104,
    reg_param: float = 0.01,
) -> DataFrame:
    """Probability that each unit-week of weeks score_from..score_to falls below plan.

    The model is fitted on unit-weeks before ``score_from`` and every feature of a row
    comes from the unit's earlier rows, the calendar and ``ops_units``.
    """
    # Features feed both the fit and the scoring; a reliable checkpoint computes them once
    # and cuts their lineage.
    ensure_checkpoint_dir(current.sparkSession)
    feats = miss_features(current, units).checkpoint(eager=True)
    assembler = VectorAssembler(inputCols=list(MISS_FEATURES), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    train = feats.where((F.col("week_num") < score_from) & F.col("label").isNotNull())
    model = Pipeline(stages=[assembler, lr]).fit(train)
    scored = model.transform(feats.where(F.col("week_num").between(score_from, score_to)))
    return scored.select(
        "unit_id", "week_num", vector_to_array("probability")[1].alias("miss_probability")
    )


CLUSTER_FEATURES = ("gpm_pct", "cost_per_order", "growth_pct", "log_weekly_revenue")


def unit_kpi_clusters(current: DataFrame, units: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Peer groups of units by margin, cost per order, revenue growth and size.

    Profiles are ratios of sums over all current unit-weeks; features are standardised
    before k-means so no single scale dominates.
    """
    # The profile and the growth fit both read these columns.
    current = checkpointed(
        current.select("unit_id", "week_num", "region", "revenue", "gross_profit", "fulfillment_cost", "orders")
    )
    profile = current.groupBy("unit_id").agg(
        F.min("region").alias("region"),
        F.count(F.lit(1)).alias("weeks"),
        F.sum("revenue").alias("_rev"),
        F.sum("gross_profit").alias("_gp"),
        F.sum("fulfillment_cost").alias("_fc"),
        F.sum("orders").alias("_orders"),
    )
    growth = unit_growth_fit(current).select("unit_id", "growth_pct")
    prof = profile.join(growth, "unit_id", "left").join(
        units.select("unit_id", "unit_type"), "unit_id", "left"
    ).select(
        "unit_id", "region", "unit_type", "weeks",
        pct_of("_gp", "_rev").alias("gpm_pct"),
        ratio("_fc", "_orders").alias("cost_per_order"),
        "growth_pct",
        (F.col("_rev") / F.col("weeks")).alias("avg_weekly_revenue"),
    )
    filled = prof.select(
        "*",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(f"_f_{c}") for c in ("gpm_pct", "cost_per_order", "growth_pct")],
        F.log1p(F.greatest(F.col("avg_weekly_revenue"), F.lit(0.0))).alias("_f_log_weekly_revenue"),
    )
    inputs = [f"_f_{c}" for c in CLUSTER_FEATURES]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
    ])
    filled = checkpointed(filled)
    model = pipeline.fit(filled)
    return model.transform(filled).select(
        "unit_id", "region", "unit_type", "weeks", "gpm_pct", "cost_per_order", "growth_pct",
        "avg_weekly_revenue", F.col("cluster").cast("int").alias("cluster"),
    )
