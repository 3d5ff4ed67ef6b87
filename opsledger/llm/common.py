"""Shared steps of the corpus operators: reading tables, cutting lineage, checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.sources.sinks import checkpointed
from opsledger.sources.tables import table_path

# A word is a run of anything but these ASCII white-space characters.
SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"

BROADCAST_MAX_BYTES = 16_000_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def sized(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df``, stored once, with a broadcast hint if its measured size is within the bound.

    Beyond the bound the planner shuffles both sides of the join; the result is the same.
    """
    stored = checkpointed(df)
    row_bytes = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in stored.columns])))
    size = stored.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(stored) if size <= max_bytes else stored


def id_bucket(column: str, buckets: int):
    """crc32 of the id as decimal text, modulo ``buckets``: a stable split into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets
