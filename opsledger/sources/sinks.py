"""Writers: replace a dataset in full, export CSV, save named tables, register views.

A new version is written beside the old one and takes its place when it is complete, so a job
that stops midway leaves the old version as it was. Nothing is deleted: the version that was
replaced stays as ``_<name>.replaced-<time>-<run>`` in the same folder, until whoever owns the
folder removes it.

The writers refuse to replace a folder that is neither a finished Spark dataset (it has a
``_SUCCESS`` marker) nor one that they began themselves, for which they leave an empty marker
file beside the folder. That keeps a mistyped path from moving unrelated data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


class UnsafeOverwrite(RuntimeError):
    """Raised when a write would replace a folder that is not a Spark dataset."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _check_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse a foreign folder; mark any other as written by this library."""
    fs, p = _fs(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_{p.getName()}.opsledger")
    if fs.exists(marker):
        return
    if not fs.exists(p):
        fs.create(marker).close()
        return
    if not fs.getFileStatus(p).isDirectory():
        raise UnsafeOverwrite(f"{path} is a file, not a dataset folder")
    if fs.listStatus(p) and not fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
        raise UnsafeOverwrite(f"{path} holds files that were not written as a Spark dataset")


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then put that in the place of ``path``.

    Between two renames at the end there is a moment without a folder at ``path``. A failure
    there puts the old version back.
    """
    _check_replaceable(spark, path)
    fs, target = _fs(spark, path)
    hadoop_path, parent, name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, target.getParent(), target.getName()
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    new, old = hadoop_path(parent, f"_{name}.new-{run}"), hadoop_path(parent, f"_{name}.replaced-{run}")
    try:
        write(new.toString())
    except BaseException:
        fs.delete(new, True)
        raise
    replaces = fs.exists(target)
    if replaces and not fs.rename(target, old):
        raise OSError(f"{path} could not be moved aside; the new version is in {new.toString()}")
    if not fs.rename(new, target):
        if replaces:
            fs.rename(old, target)
        raise OSError(f"the new version of {path} could not be put in place; it is in {new.toString()}")
    return path


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing the previous version in full."""
    return replace_folder(df.sparkSession, path, lambda folder: df.write.partitionBy(*partition_by or []).parquet(folder))


def write_csv(df: DataFrame, path: str) -> str:
    """Export ``df`` as CSV with a header row and no index, replacing the previous version.

    Dates are written as yyyy-MM-dd and timestamps in ISO form with an offset.
    """
    writer = (
        df.write.option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    )
    return replace_folder(df.sparkSession, path, writer.csv)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a CSV export with its declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def save_named_table(df: DataFrame, name: str, path: str) -> str:
    """Save ``df`` as the named table ``name`` over Parquet files at ``path``, replacing the
    table in full. A table that keeps its own files is not replaced."""
    catalog = df.sparkSession.catalog
    known = catalog.tableExists(name)
    if known and catalog.getTable(name).tableType == "MANAGED":
        raise UnsafeOverwrite(f"{name} is a managed table, whose files would be deleted with it")
    replace_table(df, path)
    if known:  # Dropping an external table leaves its files.
        df.sparkSession.sql(f"DROP TABLE {name}")
    catalog.createTable(name, path, "parquet")
    return name


def save_view(spark: SparkSession, name: str, query: str) -> str:
    """Store a query over named tables as the view ``name``, which other sessions see too."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return name


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for job data.

    ``spark.checkpoint.dir`` (or a checkpoint folder set on the context) when present,
    otherwise the session's warehouse folder, where Spark keeps its managed tables.
    Published datasets and stream checkpoints live under it unless a job is given its own
    output folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir")
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The context's reliable checkpoint folder; set under the shared folder only when the
    session has none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = spark.conf.get("spark.checkpoint.dir", None) or f"{shared_dir(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, so that a lost
    executor costs a reread and not a recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
