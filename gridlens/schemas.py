"""Schemas of the tables this package writes.

Ids of rows written here are SHA-256 digests of the natural key, so they are
strings; ids of rows already stored as integers are read as their decimal
text, which keeps one schema per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _TS = T.StringType(), T.LongType(), T.TimestampType()

RAW_IMPORTS = T.StructType([
    T.StructField("id", _S), T.StructField("source_system", _S), T.StructField("source_series_id", _S),
    T.StructField("series_name", _S), T.StructField("region", _S), T.StructField("resolution", _S),
    T.StructField("unit", _S), T.StructField("chunk_timestamp_ms", _L), T.StructField("chunk_timestamp", _TS),
    T.StructField("fetched_at", _TS), T.StructField("source_url", _S), T.StructField("raw_payload", _S),
])

MEASUREMENTS = T.StructType([
    T.StructField("id", _S), T.StructField("raw_import_id", _S), T.StructField("source_system", _S),
    T.StructField("source_series_id", _S), T.StructField("series_name", _S), T.StructField("region", _S),
    T.StructField("resolution", _S), T.StructField("unit", _S), T.StructField("observation_timestamp_ms", _L),
    T.StructField("observation_timestamp", _TS), T.StructField("value", T.DecimalType(18, 6)),
])

HOLIDAYS = T.StructType([
    T.StructField("id", _S), T.StructField("holiday_date", T.DateType()), T.StructField("holiday_name", _S),
    T.StructField("region", _S), T.StructField("is_nationwide", T.BooleanType()), T.StructField("source", _S),
])

PAYLOAD_QUARANTINE = T.StructType([
    T.StructField("source_url", _S), T.StructField("fetched_at", _TS), T.StructField("source_series_id", _S),
    T.StructField("region", _S), T.StructField("resolution", _S), T.StructField("chunk_timestamp_ms", _L),
    T.StructField("issue", _S),
])

HOLIDAY_QUARANTINE = T.StructType([
    T.StructField("holiday_date", _S), T.StructField("holiday_name", _S), T.StructField("region", _S),
    T.StructField("is_nationwide", _S), T.StructField("source", _S), T.StructField("rule", _S),
])

SERIES_LOADS = T.StructType([
    *[T.StructField(name, _S) for name in ("source_series_id", "region", "resolution", "series_name")],
    *[T.StructField(name, _L) for name in ("selected_chunk_count", "processed_chunk_count", "measurement_row_count")],
])

STORE_SCHEMAS = {
    "raw_imports": RAW_IMPORTS,
    "measurements": MEASUREMENTS,
    "rebuilt_measurements": MEASUREMENTS,
    "holidays": HOLIDAYS,
    "series_loads": SERIES_LOADS,
    "payload_quarantine": PAYLOAD_QUARANTINE,
    "holiday_quarantine": HOLIDAY_QUARANTINE,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
