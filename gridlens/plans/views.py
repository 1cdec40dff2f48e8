"""Publishing the quality and analysis views for ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import events as ev
from gridlens.operators import features as ft
from gridlens.operators import quality as q
from gridlens.schemas import HOLIDAYS, MEASUREMENTS, RAW_IMPORTS
from gridlens.settings import DEFAULT_SETTINGS, MarketSettings

VIEW_NAMES = (
    "measurement_quality_issues", "missing_hourly_measurements", "cleaned_measurements",
    "hourly_market_features", "hourly_calendar_features", "hourly_system_features",
    "hourly_negative_price_features", "negative_price_event_hours", "negative_price_events",
    "yearly_negative_price_event_summary",
)
BASE_SCHEMAS = {"raw_imports": RAW_IMPORTS, "measurements": MEASUREMENTS, "holidays": HOLIDAYS}


def base_tables(spark: SparkSession, tables: dict[str, DataFrame | None]) -> dict[str, DataFrame]:
    """The three base tables, with a typed empty table standing in for any that is absent."""
    return {
        name: tables.get(name) if tables.get(name) is not None else spark.createDataFrame([], schema)
        for name, schema in BASE_SCHEMAS.items()
    }


def publish_analysis_views(spark: SparkSession, tables: dict[str, DataFrame | None],
                           settings: MarketSettings = DEFAULT_SETTINGS) -> dict[str, DataFrame]:
    """Register the base tables and the ten views as temporary views; returns the views."""
    base = base_tables(spark, tables)
    for name, df in base.items():
        df.createOrReplaceTempView(name)
    m, h = base["measurements"], base["holidays"]
    system = ft.hourly_system_features(m, h, settings)
    negative = ft.negative_price_hours(system, settings)
    hours = ev.negative_price_event_hours(negative, settings)
    event_rows = ev.event_table(hours)
    views = {
        "measurement_quality_issues": q.measurement_quality_issues(m),
        "missing_hourly_measurements": q.missing_hourly_measurements(m, settings=settings),
        "cleaned_measurements": ft.cleaned_measurements(m),
        "hourly_market_features": ft.hourly_market_features(m, settings),
        "hourly_calendar_features": ft.hourly_calendar_features(
            ft.calendar_features(ft.hourly_market_features(m, settings), settings), ft.holiday_flags(h, settings)),
        "hourly_system_features": system,
        "hourly_negative_price_features": negative,
        "negative_price_event_hours": hours,
        "negative_price_events": event_rows,
        "yearly_negative_price_event_summary": ev.yearly_negative_price_event_summary(event_rows),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def view_row_counts(spark: SparkSession) -> DataFrame:
    """Row count of every published view, read back through SQL."""
    parts = " UNION ALL ".join(
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}" for name in VIEW_NAMES)
    return spark.sql(parts).select("view_name", F.col("row_count").cast("long"))
