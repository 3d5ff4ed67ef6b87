"""A "latest wins" table kept as batches.

Every merge writes its rows to a folder of its own, named by the batch's number, and readers
take the latest row of each key under an ordering (for reports: ``submitted_at``, then
``report_id``). Rows of earlier batches are never rewritten. A batch that is applied again,
after a stop at any point, replaces its own folder and nothing else, so the table ends up as
if it had been applied once.

A table that takes batches for a long time is kept in periods (``add_batch``). The first batch of
a period also takes over the latest rows of the period before, so that readers need one period
only. Older periods stay as they are, until whoever owns the folder removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from opsledger.sources.sinks import _fs, path_exists

BATCH = "batch"
PERIOD = "from"
# Batches in a period.
MERGE_EVERY = 50


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_batch(rows: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write one batch of the table at ``path``, replacing an earlier try, and read it back."""
    folder = f"{path}/{BATCH}={batch_id}"
    schema = rows.schema
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(folder)
    return read_partitioned(rows.sparkSession, folder, schema)


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of all batches with their batch number; no rows if nothing was written yet."""
    schema = StructType([*schema.fields, StructField(BATCH, LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_partitioned(spark, path, schema)


def _latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    latest = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order])
    return rows.withColumn("_place", F.row_number().over(latest)).where("_place = 1").drop("_place")


def read_latest(spark: SparkSession, path: str, schema, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The latest row of each key over all batches.

    ``order`` may name ``batch``, the number of the batch that holds a row.
    """
    return _latest(read_batches(spark, path, schema), keys, order).select(*schema.fieldNames())


def newest_period(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """The folder of the newest period whose first batch is complete, if there is one.

    With ``before``, only periods that begin with an earlier batch count.
    """
    fs, folder = _fs(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    starts = sorted((int(n.removeprefix(f"{PERIOD}=")) for n in names if n.startswith(f"{PERIOD}=")), reverse=True)
    for start in starts:
        if (before is None or start < before) and path_exists(spark, f"{path}/{PERIOD}={start}/{BATCH}={start}/_SUCCESS"):
            return f"{path}/{PERIOD}={start}"
    return None


def add_batch(
    rows: DataFrame,
    path: str,
    batch_id: int,
    keys: Sequence[str],
    order: Sequence[str],
    partition_by: Sequence[str] = (),
    merge_every: int = MERGE_EVERY,
) -> DataFrame:
    """Write one batch of a table kept in periods, and read back what was written.

    Every ``merge_every`` batches a new period begins, with the latest row of each key so far.
    """
    if batch_id % merge_every:
        period = newest_period(rows.sparkSession, path, before=batch_id)
        if period is None:
            raise FileNotFoundError(f"{path} lacks the batches before {batch_id}")
        return write_batch(rows, period, batch_id, partition_by)
    stored = newest_period(rows.sparkSession, path, before=batch_id)
    if stored:
        earlier = read_batches(rows.sparkSession, stored, rows.schema)
        rows = _latest(earlier.unionByName(rows.withColumn(BATCH, F.lit(batch_id).cast("long"))), keys, order).drop(BATCH)
    return write_batch(rows, f"{path}/{PERIOD}={batch_id}", batch_id, partition_by)


def read_newest(spark: SparkSession, path: str, schema, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The latest row of each key in a table kept in periods."""
    return read_latest(spark, newest_period(spark, path) or f"{path}/{PERIOD}=0", schema, keys, order)
