"""Access to the stored tables of a data set folder.

A data set folder holds one Parquet dataset per table, named
``<table>.parquet``.  Reading goes through ``spark.read.parquet`` so that
filters and column selections of later operators reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "series_catalog",
    "chunk_index",
    "chunk_payloads",
    "raw_imports",
    "measurements",
    "quarter_hour_measurements",
    "holiday_rules",
    "holiday_csv",
    "holidays",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table of a data set folder."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy handles on the tables of one data set folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
