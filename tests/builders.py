"""Small hand-built input tables for unit tests."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEASUREMENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("raw_import_id", T.LongType()),
    T.StructField("source_system", T.StringType()), T.StructField("source_series_id", T.StringType()),
    T.StructField("series_name", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("resolution", T.StringType()), T.StructField("unit", T.StringType()),
    T.StructField("observation_timestamp_ms", T.LongType()),
    T.StructField("observation_timestamp", T.TimestampType()),
    T.StructField("value", T.DecimalType(18, 6)),
])

HOLIDAY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("is_nationwide", T.BooleanType()), T.StructField("source", T.StringType()),
])

SERIES_IDS = {
    "day_ahead_price": "4169", "grid_load": "410", "offshore_wind_generation": "1225",
    "onshore_wind_generation": "4067", "photovoltaics_generation": "4068",
    "forecasted_grid_load": "411", "forecasted_offshore_wind_generation": "3791",
    "forecasted_onshore_wind_generation": "123", "forecasted_photovoltaics_generation": "125",
    "lignite_generation": "1223", "nuclear_generation": "1224",
}


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def ms(ts: datetime) -> int:
    return int(ts.timestamp() * 1000)


def measurements(spark: SparkSession, rows, resolution: str = "hour") -> DataFrame:
    """rows: (region, series_name, utc datetime, value or None)."""
    out = []
    for i, (region, name, ts, value) in enumerate(rows):
        out.append((
            i + 1, 1, "SMARD", SERIES_IDS.get(name, name), name, region, resolution,
            "EUR/MWh" if name == "day_ahead_price" else "MWh", ms(ts), ts,
            None if value is None else Decimal(str(value)),
        ))
    return spark.createDataFrame(out, MEASUREMENT_SCHEMA)


def holidays(spark: SparkSession, rows) -> DataFrame:
    """rows: (date, name, region, is_nationwide)."""
    return spark.createDataFrame(
        [(i + 1, d, n, r, f, "test") for i, (d, n, r, f) in enumerate(rows)], HOLIDAY_SCHEMA)


def no_holidays(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HOLIDAY_SCHEMA)


def price_hours(spark: SparkSession, start: datetime, prices, region: str = "DE-LU") -> DataFrame:
    """Hourly price rows from ``start``; a ``"gap"`` entry leaves the hour without a row."""
    rows = []
    for h, p in enumerate(prices):
        if p == "gap":
            continue
        rows.append((region, "day_ahead_price", datetime.fromtimestamp(start.timestamp() + 3600 * h, timezone.utc), p))
    return measurements(spark, rows)
