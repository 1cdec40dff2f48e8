"""Structured Streaming forms of the measurement load and of event detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                        files_per_trigger: int | None = None) -> DataFrame:
    """A streaming frame over a Parquet folder, or over one Parquet file.

    The file source watches folders; a single file is watched through a glob
    that matches only itself.
    """
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)
