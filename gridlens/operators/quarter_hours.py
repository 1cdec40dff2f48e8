"""The market at its native step of a quarter of an hour."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.timecols import local_wall_clock
from gridlens.operators.events import STATE_COLUMNS, number_runs, state_aggregates
from gridlens.operators.features import hourly_market_features, negative_price_hours, renewable_shares, residual_load
from gridlens.settings import DEFAULT_SETTINGS, MarketSettings

_COLUMNS = ["region", "resolution", "series_name", "observation_timestamp", "value"]
HOUR_MICROS = 3_600_000_000


def quarter_hour_event_system_state(measurements: DataFrame, quarter_hours: DataFrame,
                                    settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Load, wind, solar and residual load during each quarter-hour negative-price event.

    Both tables may hold quarter-hour rows.  Energy stays in MWh per quarter of an
    hour.  Means skip missing values; events without system data keep their row.
    """
    rows = measurements.select(*_COLUMNS).union(quarter_hours.select(*_COLUMNS))
    wide = hourly_market_features(rows, replace(settings, hourly_resolution=settings.quarter_hour_resolution))
    negative = negative_price_hours(renewable_shares(residual_load(wide)), settings)
    runs = number_runs(negative, step_seconds=900, bucket_days=settings.time_bucket_days)
    events = runs.groupBy("region", "event_id").agg(
        F.min("observation_timestamp").alias("event_start_utc"), F.max("observation_timestamp").alias("event_last_step_utc"),
        (F.count(F.lit(1)) * 0.25).alias("duration_hours"), *[F.expr(e) for e in state_aggregates()])
    return events.select("region", "event_start_utc", "event_last_step_utc", "duration_hours", *STATE_COLUMNS)


def hourly_index_comparability(measurements: DataFrame, quarter_hours: DataFrame,
                               settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How far hourly prices hide or overstate negative quarter-hour prices, per region and month.

    Only hours with an hourly and all four quarter-hour prices are compared.  Months
    are those of the local time at which an hour starts.
    """
    rows = measurements.select(*_COLUMNS).union(quarter_hours.select(*_COLUMNS))
    at = F.unix_micros("observation_timestamp")
    prices = rows.where("series_name = 'day_ahead_price' and value is not null").select(
        "region", "resolution", "value", F.floor(at / HOUR_MICROS).alias("_hour"), (at % HOUR_MICROS / 60_000_000).alias("_minute"))
    price = lambda resolution, minute: F.max(F.when((F.col("resolution") == resolution) & (F.col("_minute") == minute), F.col("value")))
    quarters = ["_q0", "_q15", "_q30", "_q45"]
    hours = prices.groupBy("region", "_hour").agg(
        price(settings.hourly_resolution, 0).alias("_price"),
        *[price(settings.quarter_hour_resolution, int(q[2:])).alias(q) for q in quarters]).dropna(subset=["_price", *quarters])
    local = local_wall_clock(F.timestamp_micros(F.col("_hour") * HOUR_MICROS), settings.local_time_zone)
    below = sum(((F.col(q) < 0).cast("int") for q in quarters), F.lit(0))
    mean = sum((F.col(q) for q in quarters[1:]), F.col(quarters[0])) / 4
    hours = hours.select("region", F.year(local).alias("year"), F.month(local).alias("month"), (F.col("_price") < 0).alias("_negative"),
                         below.alias("_below"), F.abs(F.col("_price") - mean).cast("double").alias("_difference"))
    quarter_sum = lambda value: (F.coalesce(F.sum(value), F.lit(0)) * 0.25).cast("double")
    return hours.groupBy("region", "year", "month").agg(
        F.count(F.lit(1)).alias("compared_hours"),
        F.count_if("_negative").alias("hourly_negative_hours"),
        quarter_sum(F.col("_below")).alias("quarter_hour_negative_hours"),
        quarter_sum(F.when(~F.col("_negative"), F.col("_below"))).alias("hidden_negative_hours"),
        quarter_sum(F.when(F.col("_negative"), 4 - F.col("_below"))).alias("overstated_negative_hours"),
        F.avg("_difference").alias("mean_abs_difference"))
