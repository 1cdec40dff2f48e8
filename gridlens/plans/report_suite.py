"""The negative-price report suite: all thirteen reports from shared inputs.

The hourly features and the event table are written once as Parquet tables
in the run folder, which cuts their lineage; every report then reads those
tables and is written as its own Parquet result for charting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import events as ev
from gridlens.operators import features as ft
from gridlens.operators import reports as rp
from gridlens.settings import DEFAULT_SETTINGS, MarketSettings


def report_frames(system: DataFrame, event_hours: DataFrame, events: DataFrame,
                  settings: MarketSettings = DEFAULT_SETTINGS) -> dict[str, DataFrame]:
    negative = ft.negative_price_hours(system, settings)
    grouped = rp.residual_load_by_price_group(system)
    return {
        "negative_hours_per_year": rp.negative_hours_per_year(system),
        "negative_hours_by_month_hour": rp.negative_hours_by_month_hour(negative),
        "month_hour_matrix": rp.month_hour_matrix(system),
        "negative_share_by_calendar_type": rp.negative_share_by_calendar_type(system),
        "residual_load_by_price_group": grouped,
        "residual_load_box_stats": rp.residual_load_box_stats(grouped),
        "negative_share_by_residual_load_decile": rp.negative_share_by_residual_load_decile(system, settings),
        "wind_solar_share_by_year": rp.wind_solar_share_by_year(negative),
        "hours_and_events_by_year": rp.hours_and_events_by_year(event_hours),
        "event_duration_distribution": rp.event_duration_distribution(events),
        "yearly_event_duration": rp.yearly_event_duration(events),
        "duration_vs_price_integral": rp.duration_vs_price_integral(events),
        "usable_events_by_runtime": rp.usable_events_by_runtime(events, settings),
    }


def run_report_suite(spark: SparkSession, measurements: DataFrame, holidays: DataFrame, out_dir: str,
                     settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write the shared inputs and every report under ``out_dir``; returns rows per report."""
    shared = f"{out_dir}/_shared"
    ft.hourly_system_features(measurements, holidays, settings).write.parquet(f"{shared}/hourly_system_features")
    system = spark.read.parquet(f"{shared}/hourly_system_features")
    ev.negative_price_event_hours(ft.negative_price_hours(system, settings), settings).write.parquet(
        f"{shared}/event_hours")
    hours = spark.read.parquet(f"{shared}/event_hours")
    ev.negative_price_events(hours).write.parquet(f"{shared}/events")
    events = spark.read.parquet(f"{shared}/events")
    summary = None
    for name, df in report_frames(system, hours, events, settings).items():
        path = f"{out_dir}/{name}"
        df.write.parquet(path)
        written = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), F.col("row_count").cast("long"))
        summary = written if summary is None else summary.unionByName(written)
    return summary
