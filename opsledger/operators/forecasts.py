"""Revenue forecasts of units, regions and the company that add up.

Each level is forecast from its own history first. Units are noisy but know who is open; regions
and the company are steady but know nothing of single units. The least-squares reconciliation
then finds the forecasts that add up and lie closest to all of these. The
variance of a forecast is taken to grow with the revenue that it covers. For a tree of sums the
solution needs no matrix: totals are averaged going up, and the differences shared out going down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.config import YEAR_WEEKS
from opsledger.functions.expressions import normalized, ratio
from opsledger.operators.ingest import planned_revenue
from opsledger.operators.models import revenue_forecast
from opsledger.sources.sinks import checkpointed

COMPANY = "ALL"


def unit_forecasts(current: DataFrame, units: DataFrame, train_until: int = 92, horizon: int = 12, level_weeks: int = 26) -> DataFrame:
    """Revenue of every open unit in the weeks after ``train_until``, from earlier rows only.

    The plan is scaled twice: by how all units together did against it in the same week a
    year before, adjusted to the last ``level_weeks``, and by how the unit did against the others in
    these weeks. Units without rows in them count as average.
    """
    plan = units.select("unit_id", "base_rev")
    past = (
        current.where(F.col("week_num") <= train_until)
        .select("unit_id", "week_num", "revenue")
        .join(plan, "unit_id")
        .withColumn("_plan", planned_revenue())
    )
    # One row per week, and so small.
    season = past.groupBy("week_num").agg(ratio(F.sum("revenue"), F.sum("_plan")).alias("_season"))
    first_recent = train_until - level_weeks + 1
    recent = past.where(F.col("week_num") >= first_recent).join(season, "week_num")
    levels = recent.groupBy("unit_id").agg(ratio(F.sum("revenue"), F.sum(F.col("_plan") * F.col("_season"))).alias("_level"))

    year_before = season.select((F.col("week_num") + YEAR_WEEKS).alias("week_num"), F.col("_season").alias("_last_year"))
    growth = season.join(year_before, "week_num").where(F.col("week_num") >= first_recent).agg(
        ratio(F.sum("_season"), F.sum("_last_year")).alias("_growth")
    )
    weeks = F.sequence(F.lit(train_until + 1).cast("long"), F.lit(train_until + horizon).cast("long"))
    is_open = (F.col("opened_week") <= F.col("week_num")) & (F.col("closed_week").isNull() | (F.col("closed_week") >= F.col("week_num")))
    targets = units.select("unit_id", normalized("region").alias("region"), "base_rev", "opened_week", "closed_week", F.explode(weeks).alias("week_num"))
    factor = F.coalesce(F.col("_last_year") * F.coalesce(growth.scalar(), F.lit(1.0)), F.lit(1.0))
    return (
        targets.where(is_open)
        .join(levels, "unit_id", "left")
        .join(year_before, "week_num", "left")
        .select(
            "unit_id", "region", "week_num",
            F.coalesce(planned_revenue() * factor * F.coalesce("_level", F.lit(1.0)), F.lit(0.0)).alias("forecast_revenue"),
        )
    )


def reconcile(by_unit: DataFrame, by_region: DataFrame, company: DataFrame) -> DataFrame:
    """The unit forecasts after reconciliation with those of regions and the company.

    All inputs carry ``week_num`` and ``forecast_revenue``. The squared change of each forecast
    is weighed by one over the revenue that its units add up to. Regions or weeks without a
    forecast of their own follow their units. Negative results become 0.
    """
    summed = by_unit.groupBy("week_num", "region").agg(F.sum("forecast_revenue").alias("_units"))
    regions = summed.join(by_region.select("week_num", "region", F.col("forecast_revenue").alias("_own")), ["week_num", "region"], "left")
    # With equal uncertainty the region's own forecast and its units' sum meet halfway, and the
    # mean of the two has half the variance.
    regions = regions.withColumn("_mean", (F.col("_units") + F.coalesce("_own", "_units")) / 2)
    totals = regions.groupBy("week_num").agg(F.sum("_units").alias("_all_units"), F.sum("_mean").alias("_all_mean"))
    totals = totals.join(company.select("week_num", F.col("forecast_revenue").alias("_company")), "week_num", "left")
    # So the company's own forecast gets a third of the weight, and the regions' sum the rest.
    gap = (F.coalesce("_company", "_all_mean") - F.col("_all_mean")) / 3
    shares = regions.join(totals, "week_num").select(
        "week_num", "region", F.coalesce(ratio(F.col("_mean"), "_units") + ratio(gap, "_all_units"), F.lit(1.0)).alias("_scale")
    )
    return by_unit.join(shares, ["week_num", "region"]).withColumn(
        "forecast_revenue", F.greatest(F.col("forecast_revenue") * F.col("_scale"), F.lit(0.0))
    ).drop("_scale")


def reconciled_forecasts(current: DataFrame, units: DataFrame, train_until: int = 92, horizon: int = 12) -> DataFrame:
    """Forecasts of the ``horizon`` weeks after ``train_until`` for units, regions and the company.

    Units have a row for each week in which they are open. Rows after ``train_until`` are never
    read, and units missing in ``units`` only count for their region and the company.
    """
    # Every level reads these rows.
    past = checkpointed(current.where(F.col("week_num") <= train_until).select("unit_id", "week_num", "region", "revenue"))
    region_revenue = past.groupBy("region", "week_num").agg(F.sum("revenue").alias("revenue"))
    company_revenue = past.groupBy("week_num").agg(F.sum("revenue").alias("revenue")).withColumn("region", F.lit(COMPANY))
    found = checkpointed(reconcile(
        unit_forecasts(past, units, train_until, horizon),
        revenue_forecast(region_revenue, train_until, horizon),
        revenue_forecast(company_revenue, train_until, horizon),
    ))

    def level(name: str, rows: DataFrame, series, region) -> DataFrame:
        return rows.select(F.lit(name).alias("level"), series.alias("series"), "week_num", region.alias("region"), "forecast_revenue")

    by_region = found.groupBy("week_num", "region").agg(F.sum("forecast_revenue").alias("forecast_revenue"))
    company = by_region.groupBy("week_num").agg(F.sum("forecast_revenue").alias("forecast_revenue"))
    return (
        level("unit", found, F.col("unit_id").cast("string"), F.col("region"))
        .unionByName(level("region", by_region, F.col("region"), F.col("region")))
        .unionByName(level("company", company, F.lit(COMPANY), F.lit(COMPANY)))
    )
