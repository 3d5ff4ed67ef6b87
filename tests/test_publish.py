"""Sinks keep schema and values; replacing refuses foreign folders; the late-report merge
equals a full rebuild, also after a stop; streams restart without loss or double
counting."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from opsledger.operators.ingest import CURRENT_FACT_COLUMNS, ingest_ops_reports
from opsledger.operators.weekly import weekly_summary
from opsledger.plans import publish
from opsledger.plans.common import current_facts, inputs, weekly_facts
from opsledger.sources.sinks import UnsafeOverwrite, read_csv, replace_table, write_csv
from opsledger.sources.tables import read_table, scan_table
from opsledger.sources import upsert
from opsledger.sources.upsert import read_latest


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_csv_round_trip_keeps_schema_and_values(spark, sf0001, scratch):
    facts = weekly_facts(inputs(spark, sf0001))
    path = str(scratch / "csv_round_trip")
    write_csv(facts, path)
    back = read_csv(spark, path, facts.schema)
    assert back.schema == facts.schema
    assert rows_of(back) == rows_of(facts)
    write_csv(facts.limit(3), path)
    assert read_csv(spark, path, facts.schema).count() == 3


def test_replace_refuses_a_folder_it_did_not_write(spark, sf0001, scratch):
    foreign = scratch / "foreign"
    foreign.mkdir()
    (foreign / "notes.txt").write_text("not a dataset")
    with pytest.raises(UnsafeOverwrite):
        replace_table(weekly_facts(inputs(spark, sf0001)), str(foreign))
    assert (foreign / "notes.txt").exists()


def test_publish_jobs_replace_their_output(spark, sf0001, scratch):
    out = str(scratch / "published")
    first = rows_of(publish.build_weekly_ops(spark, sf0001, out))
    second = rows_of(publish.build_weekly_ops(spark, sf0001, out))
    assert first == second
    saved = {r.dataset: r.row_count for r in publish.save_kpi_database(spark, sf0001, out).collect()}
    assert saved["weekly_facts"] == len(first)
    assert spark.table("weekly_facts").count() == len(first)
    seen = spark.newSession().table("weekly_summary")
    assert seen.columns == weekly_summary(spark.table("weekly_facts")).columns
    assert rows_of(seen) == rows_of(weekly_summary(spark.table("weekly_facts")))
    assert len(rows_of(seen)) == saved["weekly_summary"]
    sections = {r.section: r.row_count for r in publish.publish_report(spark, sf0001, out).collect()}
    assert sections["cards"] == 6 and sections["commentary"] == 5
    assert spark.read.parquet(f"{out}/report/cards").count() == 6


def test_merge_equals_full_rebuild_and_can_be_rerun(spark, sf001, scratch):
    out = str(scratch / "merge")
    summary = publish.merge_late_reports(spark, sf001, out_dir=out).first()
    assert summary.inserted > 0 and summary.updated > 0
    t = inputs(spark, sf001)
    path = f"{out}/merged_current_facts"
    schema = ingest_ops_reports(t.weekly_ops, t.ops_units, extra_columns=("submitted_at",)).schema

    def merged():
        return rows_of(read_latest(spark, path, schema, publish.MERGE_KEYS, publish.MERGE_ORDER).select(*CURRENT_FACT_COLUMNS))

    assert merged() == rows_of(current_facts(t).select(*CURRENT_FACT_COLUMNS))
    assert spark.read.parquet(f"{path}/batch=1").count() == summary.inserted + summary.updated
    # A job stopped while it wrote the late reports leaves an unfinished folder behind.
    shutil.rmtree(f"{path}/batch=1")
    Path(f"{path}/batch=1/_temporary/0").mkdir(parents=True)
    assert publish.merge_late_reports(spark, sf001, out_dir=out).first() == summary
    assert merged() == rows_of(current_facts(t).select(*CURRENT_FACT_COLUMNS))


def test_unfinished_output_is_replaced(spark, sf0001, scratch):
    out = scratch / "unfinished"
    expected = rows_of(publish.build_weekly_ops(spark, sf0001, str(out)))
    for done in list(out.rglob("_SUCCESS")):
        done.unlink()
        (done.parent / "_temporary").mkdir()
    assert rows_of(publish.build_weekly_ops(spark, sf0001, str(out))) == expected


def test_stopped_write_leaves_the_previous_version(spark, sf0001, scratch):
    path, csv = str(scratch / "kept" / "table"), str(scratch / "kept" / "csv")
    facts = weekly_facts(inputs(spark, sf0001))
    expected = rows_of(facts)
    replace_table(facts, path)
    write_csv(facts, csv)
    # One row fails after others were written.
    broken = facts.repartition(8).withColumn("revenue", F.when(F.col("week_num") == 50, F.raise_error(F.lit("stopped")).cast("double")).otherwise(0.0))
    for write, target in ((replace_table, path), (write_csv, csv)):
        with pytest.raises(Exception, match="stopped"):
            write(broken, target)
    assert rows_of(spark.read.parquet(path)) == rows_of(read_csv(spark, csv, facts.schema)) == expected
    assert not list((scratch / "kept").glob("*.new-*"))


def test_stopped_report_leaves_all_sections_of_the_previous_one(spark, sf0001, sf001, scratch, monkeypatch):
    out = str(scratch / "kept_report")
    publish.publish_report(spark, sf0001, out)
    before = {name: rows_of(spark.read.parquet(f"{out}/report/{name}")) for name in publish.REPORT_SECTIONS}
    build = publish.report_sections

    def stop_late(weekly, product):
        sections = build(weekly, product)
        return sections | {"commentary": sections["commentary"].withColumn("text", F.raise_error(F.lit("stopped")))}

    monkeypatch.setattr(publish, "report_sections", stop_late)
    with pytest.raises(Exception, match="stopped"):
        publish.publish_report(spark, sf001, out)
    assert {name: rows_of(spark.read.parquet(f"{out}/report/{name}")) for name in publish.REPORT_SECTIONS} == before


def test_quarantine_and_region_plan_are_written(spark, sf0001, scratch):
    out = str(scratch / "written")
    rejected = publish.quarantine_reports(spark, sf0001, out)
    assert rejected.count() > 0 and rows_of(spark.read.parquet(f"{out}/ops_quarantine")) == rows_of(rejected)
    plan = publish.publish_region_plan(spark, sf0001, out)
    assert rows_of(read_csv(spark, f"{out}/region_plan/csv", plan.schema)) == rows_of(plan)


def test_periods_take_over_the_latest_rows(spark, scratch):
    path, schema, latest = str(scratch / "periods"), "k long, at long, v string", {}
    for batch in range(7):
        rows = [(k, batch if k else 9 - batch, f"{batch}") for k in range(batch % 3 + 1)]
        for k, at, v in rows:
            latest[k] = max(latest.get(k, (-1, "")), (at, v))
        df = spark.createDataFrame(rows, schema)
        for _ in range(2):  # A repeated batch changes nothing.
            upsert.add_batch(df, path, batch, ["k"], ["at"], ["k"], merge_every=3)
        found = upsert.read_newest(spark, path, df.schema, ["k"], ["at"])
        assert {r.k: (r["at"], r.v) for r in found.collect()} == latest
    # Earlier periods are not read, and a period that is not complete does not count.
    for name in ("from=0", "from=3"):
        Path(path, name).rename(Path(path, f"_{name}"))
    Path(path, "from=9/batch=9/_temporary").mkdir(parents=True)
    assert {r.k: (r["at"], r.v) for r in upsert.read_newest(spark, path, df.schema, ["k"], ["at"]).collect()} == latest


def test_scan_table_reads_parquet_csv_and_named_tables(spark, sf0001, scratch):
    facts = weekly_facts(inputs(spark, sf0001))
    out = str(scratch / "scan")
    publish.save_kpi_database(spark, sf0001, out)
    expected = rows_of(facts)
    assert rows_of(scan_table(spark, f"{out}/kpi_database/tables/weekly_facts")) == expected
    assert rows_of(scan_table(spark, f"{out}/kpi_database/csv/weekly_facts", facts.schema, "csv")) == expected
    assert rows_of(scan_table(spark, "weekly_facts", fmt="table")) == expected
    with pytest.raises(ValueError):
        scan_table(spark, f"{out}/kpi_database/csv/weekly_facts", fmt="csv")
