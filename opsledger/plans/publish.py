"""Publishing jobs: they write tables, replace earlier versions and return what they wrote.

Each job takes ``(spark, data_dir, out_dir=None)``. Without ``out_dir`` the datasets go to
``<spark.checkpoint.dir>/published``, the shared folder the cluster names.

Published tables are read back with their declared schemas, so the returned DataFrame is
exactly what a downstream reader sees.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from opsledger.operators import approx
from opsledger.operators import categories as cat
from opsledger.operators import category_checks
from opsledger.operators import commentary as com
from opsledger.operators import report as rep
from opsledger.operators.facts import build_product_data as product_rollup
from opsledger.operators.facts import build_weekly_ops as weekly_rollup
from opsledger.operators.ingest import (
    CURRENT_FACTS_SQL,
    CATEGORY_LINE_COLUMNS,
    CURRENT_FACT_COLUMNS,
    ingest_category_reports as category_ingest,
    ingest_ops_reports as ops_ingest,
    quarantine_category_lines,
    quarantine_ops_reports,
)
from opsledger.operators.monthly import monthly_pnl
from opsledger.operators.plan import next_year_targets, region_targets, unit_targets
from opsledger.operators.quarters import QUARTERS, closed_at, quarter_books
from opsledger.operators.regional import region_scorecard_all_period
from opsledger.operators.facts import PRODUCT_FACTS_SQL, WEEKLY_FACTS_SQL
from opsledger.operators.timeline import report_history
from opsledger.operators.weekly import weekly_report_base
from opsledger.plans.common import inputs
from opsledger.sources.sinks import (
    checkpointed,
    ensure_checkpoint_dir,
    path_exists,
    replace_folder,
    replace_table,
    save_named_table,
    save_view,
    shared_dir,
    write_csv,
)
from opsledger.sources.tables import table_path
from opsledger.sources.upsert import BATCH, read_batches, read_partitioned, write_batch

# Default cutoff of the late-report merge, in UTC.
MERGE_CUTOFF = datetime(2025, 7, 1, tzinfo=timezone.utc)


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    return (out_dir or f"{shared_dir(spark)}/published").rstrip("/")


def _publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the dataset at ``path`` with ``df`` and return it read back."""
    spark = df.sparkSession
    schema = df.schema
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    replace_table(df, path, partition_by)
    return read_partitioned(spark, path, schema)


def _counts(spark: SparkSession, label: str, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset with its row count, as a lazy union of count aggregates."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- current facts

def ingest_ops_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw weekly reports, quarantine the invalid ones and publish the current
    facts (one row per unit-week), partitioned by week. Rerunning on the same input writes
    the same table."""
    t = inputs(spark, data_dir)
    root = output_root(spark, out_dir)
    _publish(quarantine_ops_reports(t.weekly_ops), f"{root}/ops_quarantine")
    current = ops_ingest(t.weekly_ops, t.ops_units, extra_columns=("submitted_at",))
    return _publish(current, f"{root}/current_facts", ["week_num"]).select(*CURRENT_FACT_COLUMNS)


def quarantine_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the weekly reports that fail validation, with the reason, to the quarantine table."""
    rejected = quarantine_ops_reports(inputs(spark, data_dir).weekly_ops)
    return _publish(rejected, f"{output_root(spark, out_dir)}/ops_quarantine")


def publish_region_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the weekly plan of every region as a table and as CSV."""
    units = inputs(spark, data_dir).ops_units
    root = f"{output_root(spark, out_dir)}/region_plan"
    plan = _publish(region_targets(unit_targets(units), units).drop("units_open"), f"{root}/table")
    write_csv(plan, f"{root}/csv")
    return plan


def publish_category_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the weekly plan of every region and category as a table and as CSV."""
    t = inputs(spark, data_dir)
    root = f"{output_root(spark, out_dir)}/category_plan"
    plan = _publish(cat.category_plan(region_targets(unit_targets(t.ops_units), t.ops_units), t.category_params), f"{root}/table")
    write_csv(plan, f"{root}/csv")
    return plan


def build_next_year_targets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write next year's weekly plan of every open unit as a table and as CSV, beside the current plan."""
    t = inputs(spark, data_dir)
    root = f"{output_root(spark, out_dir)}/next_year_targets"
    targets = _publish(next_year_targets(ops_ingest(t.weekly_ops, None), t.ops_units), f"{root}/table")
    write_csv(targets, f"{root}/csv")
    return targets


def close_quarters(spark: SparkSession, data_dir: str, out_dir: str | None = None, now: datetime | None = None) -> DataFrame:
    """Add every quarter that has closed by ``now`` to the ledger of its source, and return the ledger.

    Quarters that the ledger holds are never written again. A quarter whose writing was stopped
    midway is not in the ledger yet, and is written in full by the next run.
    """
    source = table_path(data_dir, "weekly_ops")
    path = f"{output_root(spark, out_dir)}/quarter_ledger-{hashlib.sha1(source.encode()).hexdigest()[:12]}"
    books = quarter_books(report_history(inputs(spark, data_dir).weekly_ops))
    moment = (now or datetime.now(timezone.utc)).timestamp()
    due = [q for q in range(1, QUARTERS + 1) if closed_at(q) <= moment and not path_exists(spark, f"{path}/{BATCH}={q}/_SUCCESS")]
    if due:
        books = checkpointed(books)  # A row per region and quarter, read once for each quarter due.
    for quarter in due:
        write_batch(books.where(F.col("quarter") == quarter).coalesce(1), path, quarter)
    return read_batches(spark, path, books.schema).drop(BATCH)


def ingest_category_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw category lines, quarantine the invalid ones and publish the current
    lines."""
    t = inputs(spark, data_dir)
    root = output_root(spark, out_dir)
    _publish(quarantine_category_lines(t.category_ops), f"{root}/category_quarantine")
    lines = category_ingest(t.category_ops)
    return _publish(lines, f"{root}/current_category_lines").select(*CATEGORY_LINE_COLUMNS)


def active_unit_overlap(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish one summary of the active units per week, and compare any two weeks from these
    summaries alone."""
    sketches = approx.weekly_unit_sketches(inputs(spark, data_dir).weekly_ops)
    return approx.active_unit_overlap(_publish(sketches, f"{output_root(spark, out_dir)}/active_unit_sketches"))


# ---------------------------------------------------------------- fact tables

def build_weekly_ops(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the week-by-region fact table as Parquet and as a CSV export."""
    t = inputs(spark, data_dir)
    root = output_root(spark, out_dir)
    facts = _publish(weekly_rollup(ops_ingest(t.weekly_ops, t.ops_units)), f"{root}/weekly_facts")
    write_csv(facts, f"{root}/csv/weekly_facts")
    return facts


def build_product_data(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the week-by-region-by-category fact table as Parquet and as a CSV export."""
    t = inputs(spark, data_dir)
    root = output_root(spark, out_dir)
    facts = _publish(product_rollup(category_ingest(t.category_ops)), f"{root}/product_facts")
    write_csv(facts, f"{root}/csv/product_facts")
    return facts


def build_unit_targets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the weekly plan of every unit as Parquet and as a CSV export."""
    t = inputs(spark, data_dir)
    root = output_root(spark, out_dir)
    targets = _publish(unit_targets(t.ops_units), f"{root}/unit_targets")
    write_csv(targets, f"{root}/csv/unit_targets")
    return targets


def build_monthly_pnl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the monthly profit and loss statement per region and for the company."""
    t = inputs(spark, data_dir)
    statement = monthly_pnl(weekly_rollup(ops_ingest(t.weekly_ops, t.ops_units)))
    return _publish(statement, f"{output_root(spark, out_dir)}/monthly_pnl")


def build_report_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every version of each unit-week report, partitioned by week."""
    history = report_history(inputs(spark, data_dir).weekly_ops)
    return _publish(history, f"{output_root(spark, out_dir)}/report_history", ["week_num"])


def reconcile_category_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the reconciliation of reports with category lines, and the unit-weeks that do
    not agree as a table of open differences. Returns the whole reconciliation."""
    t = inputs(spark, data_dir)
    root = f"{output_root(spark, out_dir)}/category_reconciliation"
    rows = category_checks.reconcile_reports(ops_ingest(t.weekly_ops, None), category_ingest(t.category_ops))
    written = _publish(rows, f"{root}/unit_weeks")
    _publish(written.where(F.col("status") != category_checks.AGREES), f"{root}/open_differences")
    return written


# A view that outlives the session has to be stated as SQL. Its columns are those of the weekly
# summary of ``opsledger.operators.weekly``.
WEEKLY_SUMMARY_VIEW = """SELECT week_num, min(week_start) AS week_start, sum(revenue) AS total_revenue,
  sum(budget_revenue) AS total_budget, sum(gross_profit) AS total_gross_profit,
  sum(ebitda) AS total_ebitda, sum(orders) AS total_orders,
  round(try_divide(sum(gross_profit) * 100, sum(revenue)), 2) AS gpm_pct,
  round(try_divide(sum(ebitda) * 100, sum(revenue)), 2) AS ebitda_margin_pct,
  round(try_divide(sum(fulfillment_cost), sum(orders)), 2) AS avg_cost_per_order,
  round(try_divide((sum(revenue) - sum(budget_revenue)) * 100, sum(budget_revenue)), 2) AS budget_var_pct
FROM weekly_facts GROUP BY week_num"""


def save_kpi_database(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the fact, category and target tables for SQL and CSV consumers.

    Each table is saved as a named table (replaced in full) and exported as CSV with a
    header; ``weekly_summary`` is a lasting view over the saved facts. Returns one row per
    dataset with its row count.
    """
    t = inputs(spark, data_dir)
    root = f"{output_root(spark, out_dir)}/kpi_database"
    tables = {
        "weekly_facts": weekly_rollup(ops_ingest(t.weekly_ops, t.ops_units)),
        "product_facts": product_rollup(category_ingest(t.category_ops)),
        "unit_targets": unit_targets(t.ops_units),
    }
    saved = {}
    for name, df in tables.items():
        save_named_table(df, name, f"{root}/tables/{name}")
        saved[name] = spark.table(name)
        write_csv(saved[name], f"{root}/csv/{name}")
    save_view(spark, "weekly_summary", WEEKLY_SUMMARY_VIEW)
    return _counts(
        spark, "dataset", {**saved, "weekly_summary": spark.table("weekly_summary")}
    )


# ---------------------------------------------------------------- management report

REPORT_SECTIONS = (
    "cards", "weekly_kpis", "revenue_vs_budget", "margin_trend", "region_scorecard",
    "category_risk", "commentary",
)


def report_sections(weekly: DataFrame, product: DataFrame) -> dict[str, DataFrame]:
    """All sections of the management report from one week-by-region and one category
    fact table."""
    base = weekly_report_base(weekly)
    return {
        "cards": rep.kpi_cards(base),
        "weekly_kpis": rep.weekly_kpi_table(base),
        "revenue_vs_budget": rep.revenue_vs_budget_series(base),
        "margin_trend": rep.margin_trend_series(base),
        "region_scorecard": rep.region_scorecard_table(region_scorecard_all_period(weekly)),
        "category_risk": rep.category_risk_table(cat.category_summary(product)),
        "commentary": com.management_commentary(base, product),
    }


def publish_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the weekly management report and write each section as its own dataset.

    The two fact tables are checkpointed once, so every section describes the same input
    even if the raw tables change while the report is written. The report is replaced as a
    whole: readers never see sections of two reports.
    """
    t = inputs(spark, data_dir)
    root = f"{output_root(spark, out_dir)}/report"
    ensure_checkpoint_dir(spark)
    weekly = weekly_rollup(ops_ingest(t.weekly_ops, t.ops_units)).checkpoint(eager=True)
    product = product_rollup(category_ingest(t.category_ops)).checkpoint(eager=True)
    sections = report_sections(weekly, product)

    def write(folder: str) -> None:
        for name, df in sections.items():
            df.write.parquet(f"{folder}/{name}")

    replace_folder(spark, root, write)
    written = {name: read_partitioned(spark, f"{root}/{name}", df.schema) for name, df in sections.items()}
    return _counts(spark, "section", written)


# ---------------------------------------------------------------- late reports

MERGE_KEYS = ("unit_id", "week_num")
MERGE_ORDER = ("submitted_at", "report_id")

MERGE_SUMMARY = StructType([
    StructField("cutoff", TimestampType()),
    StructField("batch_rows", LongType()),
    StructField("inserted", LongType()),
    StructField("updated", LongType()),
    StructField("unchanged", LongType()),
])


def merge_late_reports(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = MERGE_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the current facts from reports up to ``cutoff``, then merge the reports that
    arrived later and report what changed.

    The late reports that win their unit-week are written beside the stored rows, which are not
    rewritten; readers take the latest row of each unit-week. A rerun replaces both parts.
    """
    t = inputs(spark, data_dir)
    path = f"{output_root(spark, out_dir)}/merged_current_facts"
    ts = F.lit(cutoff).cast("timestamp")
    early = t.weekly_ops.where(F.col("submitted_at") <= ts)
    batch = t.weekly_ops.where(~(F.col("submitted_at") <= ts))
    stored = write_batch(ops_ingest(early, t.ops_units, extra_columns=("submitted_at",)), path, 0)
    before = stored.select(*MERGE_KEYS, F.struct(*MERGE_ORDER).alias("_stored"))
    late = ops_ingest(batch, t.ops_units, extra_columns=("submitted_at",)).join(before, list(MERGE_KEYS), "left")
    wins = late.where(F.col("_stored").isNull() | (F.struct(*MERGE_ORDER) > F.col("_stored")))
    changed = write_batch(wins.withColumn("replaces", F.col("_stored").isNotNull()).drop("_stored"), path, 1)
    n = changed.agg(F.count_if("replaces").alias("updated"), F.count_if(~F.col("replaces")).alias("inserted")).first()
    row = (cutoff, batch.count(), n.inserted, n.updated, stored.count() - n.updated)
    return spark.createDataFrame([row], MERGE_SUMMARY)



# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables stating the summaries the jobs return.

SAVE_KPI_DATABASE_SQL = "WITH " + WEEKLY_FACTS_SQL + ",\n" + PRODUCT_FACTS_SQL + """
SELECT 'weekly_facts' AS dataset, count(*) AS row_count FROM weekly_facts
UNION ALL SELECT 'product_facts', count(*) FROM product_facts
UNION ALL SELECT 'unit_targets', count(*) * 104 FROM ops_units
UNION ALL SELECT 'weekly_summary', count(DISTINCT week_num) FROM weekly_facts"""

PUBLISH_REPORT_SQL = "WITH " + WEEKLY_FACTS_SQL + ",\n" + PRODUCT_FACTS_SQL + """
SELECT 'cards' AS section, CAST(6 * least(count(DISTINCT week_num), 1) AS BIGINT) AS row_count FROM weekly_facts
UNION ALL SELECT 'weekly_kpis', count(DISTINCT week_num) FROM weekly_facts
UNION ALL SELECT 'revenue_vs_budget', count(DISTINCT week_num) FROM weekly_facts
UNION ALL SELECT 'margin_trend', count(DISTINCT week_num) FROM weekly_facts
UNION ALL SELECT 'region_scorecard', count(DISTINCT region) FROM weekly_facts
UNION ALL SELECT 'category_risk', count(DISTINCT category) FROM product_facts
UNION ALL SELECT 'commentary', CAST(4 * least(count(DISTINCT f.week_num), 1)
                                    + least((SELECT count(*) FROM product_facts), 1) AS BIGINT)
  FROM weekly_facts f"""


def _facts_upto(cond: str) -> str:
    """The current-facts CTEs over raw rows meeting ``cond``, with prefixed names."""
    return CURRENT_FACTS_SQL.replace("valid_reports", "b_valid").replace(
        "current_reports", "b_reports").replace("current_base", "b_base").replace(
        "current_facts", "before_facts").replace(
        "SELECT * FROM weekly_ops\n", f"SELECT * FROM weekly_ops WHERE {cond}\n", 1).replace(
        "  WHERE week_num BETWEEN", "  AND week_num BETWEEN", 1)


MERGE_LATE_REPORTS_SQL = "WITH " + CURRENT_FACTS_SQL + ",\n" + _facts_upto(
    "submitted_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'") + """
SELECT TIMESTAMPTZ '2025-07-01 00:00:00+00' AS cutoff,
  (SELECT count(*) FROM weekly_ops WHERE NOT (submitted_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00')) AS batch_rows,
  (SELECT count(*) FROM current_facts a ANTI JOIN before_facts b USING (unit_id, week_num)) AS inserted,
  (SELECT count(*) FROM current_facts a JOIN before_facts b USING (unit_id, week_num)
   WHERE a.report_id <> b.report_id) AS updated,
  (SELECT count(*) FROM current_facts a JOIN before_facts b USING (unit_id, week_num)
   WHERE a.report_id = b.report_id) AS unchanged"""
