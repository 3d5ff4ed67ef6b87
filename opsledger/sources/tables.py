"""Readers for the raw tables.

A data folder holds one dataset per table, named ``<table>.parquet`` (a file or a folder of
part files). Paths may be local or any Hadoop file system URI.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from opsledger.sources.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read a stored table: Parquet, CSV with a header row, or a named catalog table.

    ``fmt="table"`` treats ``path`` as a table name. CSV needs a schema: types are never
    inferred.
    """
    if fmt == "table":
        return spark.table(path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        if schema is None:
            raise ValueError("CSV tables are read with a declared schema")
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


@dataclass
class RawTables:
    """The four raw tables of one data folder, read lazily."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def weekly_ops(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "weekly_ops")

    @cached_property
    def category_ops(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "category_ops")

    @cached_property
    def ops_units(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "ops_units")

    @cached_property
    def category_params(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "category_params")
