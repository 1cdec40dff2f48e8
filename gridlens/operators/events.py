"""Negative-price events: maximal runs of consecutive below-zero prices.

Numbering runs is an ordered scan per zone.  A plain window partitioned by
zone would run each zone, however large, in one task, so the scan is split
into fixed time buckets: rows are windowed per (zone, bucket), and a small
table with one row per bucket carries the run count and the open run's
start from one bucket to the next.

The windowed rows feed both that bucket table and the final join, so they
are written once as a reliable checkpoint; otherwise Spark would compute the
whole upstream plan (scan and pivot) twice.  Negative hours are a small
share of all hours, so the checkpoint is cheap next to a second scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.features import STORED_VALUE, EXACT
from gridlens.session import ensure_checkpoint_dir
from gridlens.settings import DEFAULT_SETTINGS, MarketSettings

ZONE = ["region", "resolution"]
EVENT_KEY = [*ZONE, "event_id"]
HOUR_SECONDS = 3600
#: What the bounds, calendar and prices of events are made from.
PRICE_COLUMNS = [
    *ZONE, "observation_timestamp", "day_ahead_price", "local_timestamp", "local_date", "local_hour", "day_of_week",
    "calendar_week", "month", "year", "is_weekend", "is_holiday_de_lu",
]


def _season(month):
    return (
        F.when(month.isin(12, 1, 2), F.lit("winter"))
        .when(month.isin(3, 4, 5), F.lit("spring"))
        .when(month.isin(6, 7, 8), F.lit("summer"))
        .otherwise(F.lit("autumn"))
    )


def number_runs(rows: DataFrame, zone_cols: Sequence[str] = ZONE,
                ts_col: str = "observation_timestamp", step_seconds: int = HOUR_SECONDS,
                bucket_days: int = DEFAULT_SETTINGS.time_bucket_days,
                checkpoint: bool = True) -> DataFrame:
    """Add ``event_id`` and ``event_hour_index`` to rows that are all in runs.

    A row starts a run unless the previous row of its zone is exactly one
    step earlier as an instant.  ``event_id`` counts starts from 1 per zone;
    ``event_hour_index`` is the 1-based position in the run, which equals the
    steps since the run's start because runs have no gaps.  ``ts_col`` must
    be unique within a zone.
    """
    zone = ", ".join(zone_cols)
    step = step_seconds * 1_000_000
    span = bucket_days * 86_400 * 1_000_000
    in_bucket = f"PARTITION BY {zone}, _bucket ORDER BY _us"
    so_far = f"({in_bucket} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

    def add(df: DataFrame, *exprs: str) -> DataFrame:
        return df.select("*", *[F.expr(e) for e in exprs])

    scanned = add(rows, f"unix_micros({ts_col}) AS _us")
    scanned = add(scanned, f"floor(_us / {span}) AS _bucket")
    # the first row of a bucket has no predecessor here; the bucket table decides it
    scanned = add(scanned, f"coalesce(_us - lag(_us) OVER ({in_bucket}) != {step}, false) AS _starts_here")
    scanned = add(
        scanned,
        f"sum(CAST(_starts_here AS BIGINT)) OVER {so_far} AS _starts_so_far",
        f"max(CASE WHEN _starts_here THEN _us END) OVER {so_far} AS _last_start",
    )
    if checkpoint:
        ensure_checkpoint_dir(rows.sparkSession)
        scanned = scanned.checkpoint(eager=True)
    buckets = scanned.groupBy(*zone_cols, "_bucket").agg(*[F.expr(e) for e in (
        "min(_us) AS _first", "max(_us) AS _last",
        "sum(CAST(_starts_here AS BIGINT)) AS _inner_starts",
        "max(CASE WHEN _starts_here THEN _us END) AS _inner_last_start",
    )])
    by_bucket = f"PARTITION BY {zone} ORDER BY _bucket"
    before = f"({by_bucket} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    buckets = add(buckets, f"coalesce(_first - lag(_last) OVER ({by_bucket}) != {step}, true) AS _first_starts")
    buckets = add(
        buckets,
        "_inner_starts + CAST(_first_starts AS BIGINT) AS _bucket_starts",
        "coalesce(_inner_last_start, CASE WHEN _first_starts THEN _first END) AS _bucket_last_start",
    )
    buckets = add(
        buckets,
        f"coalesce(sum(_bucket_starts) OVER {before}, 0) AS _offset",
        f"max(_bucket_last_start) OVER {before} AS _carried_start",
    ).select(*zone_cols, "_bucket", "_first", "_first_starts", "_offset", "_carried_start")
    joined = scanned.join(buckets, on=[*zone_cols, "_bucket"])
    start = "coalesce(_last_start, CASE WHEN _first_starts THEN _first END, _carried_start)"
    return add(
        joined,
        "CAST(_offset + CAST(_first_starts AS BIGINT) + _starts_so_far AS BIGINT) AS event_id",
        f"CAST((_us - {start}) / {step} + 1 AS INT) AS event_hour_index",
    ).drop("_us", "_bucket", "_starts_here", "_starts_so_far", "_last_start",
           "_first", "_first_starts", "_offset", "_carried_start")


def negative_price_event_hours(negative_hours: DataFrame,
                               settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Negative-price feature rows with ``event_id`` and ``event_hour_index``."""
    return number_runs(negative_hours, bucket_days=settings.time_bucket_days)


def assign_event_ids(negative_hours: DataFrame,
                     settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The key of each negative hour with its event number."""
    return negative_price_event_hours(negative_hours, settings).select(
        *ZONE, "observation_timestamp", "event_id")


def _event_bounds_and_prices(step_hours: int = 1) -> list[str]:
    first = "CASE WHEN event_hour_index = 1 THEN {} END"
    starts = [f"max({first.format(c)}) AS start_{n}" for c, n in (
        ("year", "year"), ("month", "month"), ("calendar_week", "calendar_week"),
        ("day_of_week", "day_of_week"), ("local_hour", "local_hour"))]
    return [
        "min(observation_timestamp) AS event_start_utc",
        "max(observation_timestamp) AS event_last_hour_utc",
        f"max(observation_timestamp) + INTERVAL {step_hours} HOURS AS event_end_utc_exclusive",
        f"max({first.format('local_timestamp')}) AS event_start_local",
        "max_by(local_timestamp, observation_timestamp) AS event_last_hour_local",
        "count(1) AS duration_hours",
        *starts,
        "bool_or(is_weekend) AS contains_weekend",
        "bool_or(is_holiday_de_lu) AS contains_holiday",
        "CAST(sum(day_ahead_price) AS DOUBLE) / count(day_ahead_price) AS avg_day_ahead_price",
        f"CAST(min(day_ahead_price) AS {STORED_VALUE}) AS min_day_ahead_price",
        f"CAST(max(day_ahead_price) AS {STORED_VALUE}) AS max_day_ahead_price",
        f"CAST(sum(day_ahead_price) AS {EXACT}) AS price_integral_eur_per_mwh_hour",
    ]


EVENT_COLUMNS = [
    *EVENT_KEY, "event_start_utc", "event_last_hour_utc", "event_end_utc_exclusive",
    "event_start_local", "event_last_hour_local", "event_end_local_exclusive", "duration_hours",
    "start_year", "start_month", "start_calendar_week", "start_season", "start_day_of_week",
    "start_local_hour", "contains_weekend", "contains_holiday", "avg_day_ahead_price",
    "min_day_ahead_price", "max_day_ahead_price", "price_integral_eur_per_mwh_hour",
]

STATE_SOURCES = [
    ("grid_load", "grid_load"), ("wind_generation", "wind_generation"),
    ("solar_generation", "solar_generation"), ("wind_solar_generation", "wind_solar_generation"),
    ("residual_load", "residual_load"),
]
STATE_COLUMNS = [
    name for s in ("actual", "forecasted") for name in (
        f"avg_{s}_grid_load", f"avg_{s}_wind_generation", f"avg_{s}_solar_generation",
        f"avg_{s}_wind_solar_generation", f"avg_{s}_residual_load", f"min_{s}_residual_load",
        f"avg_{s}_wind_solar_load_ratio", f"avg_{s}_solar_share_of_wind_solar",
        f"avg_{s}_wind_share_of_wind_solar",
    )
]
ERROR_QUANTITIES = ("grid_load", "wind_generation", "solar_generation", "residual_load")
FORECAST_ERROR_COLUMNS = [
    name for x in ERROR_QUANTITIES for name in (
        f"avg_forecast_error_{x}", f"mae_forecast_error_{x}", f"max_abs_forecast_error_{x}")
]


def state_aggregates() -> list[str]:
    """Means of the system columns over an event, and the lowest residual load, as SQL."""
    out = []
    for s in ("actual", "forecasted"):
        for quantity in ("grid_load", "wind_generation", "solar_generation",
                         "wind_solar_generation", "residual_load"):
            out.append(f"CAST(avg({s}_{quantity}) AS DOUBLE) AS avg_{s}_{quantity}")
        out.append(f"CAST(min({s}_residual_load) AS {EXACT}) AS min_{s}_residual_load")
        for share in ("wind_solar_load_ratio", "solar_share_of_wind_solar", "wind_share_of_wind_solar"):
            out.append(f"avg({s}_{share}) AS avg_{s}_{share}")
    return out


def _error_aggs() -> list[str]:
    out = []
    for x in ERROR_QUANTITIES:
        out += [
            f"CAST(avg(forecast_error_{x}) AS DOUBLE) AS avg_forecast_error_{x}",
            f"CAST(avg(abs_forecast_error_{x}) AS DOUBLE) AS mae_forecast_error_{x}",
            f"CAST(max(abs_forecast_error_{x}) AS {EXACT}) AS max_abs_forecast_error_{x}",
        ]
    return out


def event_table(event_hours: DataFrame) -> DataFrame:
    """One aggregation per event giving bounds, prices, system state and forecast errors.

    The three column groups come from a single ``groupBy`` so the hours are
    shuffled once.  ``start_*`` attributes are taken from the row whose
    ``event_hour_index`` is 1, which keeps the aggregate hash-based.  The
    aggregates are written as SQL expressions, which build in one call each.
    """
    more = [*state_aggregates(), *_error_aggs()]
    return _aggregated(event_hours, more).select(*EVENT_COLUMNS, *STATE_COLUMNS, *FORECAST_ERROR_COLUMNS)


def _aggregated(event_hours: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Bounds, calendar and prices of every event, and ``more`` aggregates."""
    aggs = [F.expr(e) for e in (*_event_bounds_and_prices(), *more)]
    return (
        event_hours.groupBy(*EVENT_KEY).agg(*aggs).withColumn("event_end_local_exclusive",
                       F.col("event_last_hour_local") + F.expr("INTERVAL 1 HOURS"))
        .withColumn("start_season", _season(F.col("start_month")))
    )


def negative_price_events(event_hours: DataFrame) -> DataFrame:
    """One row per event: UTC and local bounds, duration, start calendar, flags, prices."""
    return _aggregated(event_hours).select(*EVENT_COLUMNS)


def event_system_state(event_hours: DataFrame) -> DataFrame:
    """Per event, mean load, wind, solar, residual load and shares, and minimum residual load."""
    return event_table(event_hours).select(*EVENT_KEY, *STATE_COLUMNS)


def event_forecast_errors(event_hours: DataFrame) -> DataFrame:
    """Per event, forecast bias, mean absolute error and largest absolute error."""
    return event_table(event_hours).select(*EVENT_KEY, *FORECAST_ERROR_COLUMNS)


def yearly_negative_price_event_summary(events: DataFrame) -> DataFrame:
    """Per zone and event start year: counts, durations, prices and mean forecast conditions.

    All hours of an event count in its start year.  Means are unweighted
    means over events.  The median is exact; it keeps one counter per
    distinct duration, which is bounded by the longest run.
    """
    d = F.col("duration_hours")
    return (
        events.groupBy("region", "resolution", F.col("start_year").alias("year")).agg(
            F.count(F.lit(1)).alias("number_of_negative_price_events"),
            F.sum(d).cast("long").alias("negative_price_hours"),
            F.avg(d).alias("avg_event_duration_hours"),
            F.median(d).cast("double").alias("median_event_duration_hours"),
            F.min(d).alias("min_event_duration_hours"),
            F.max(d).alias("max_event_duration_hours"),
            F.avg("avg_day_ahead_price").alias("avg_event_avg_day_ahead_price"),
            F.min("min_day_ahead_price").cast(STORED_VALUE).alias("yearly_min_day_ahead_price"),
            F.avg(F.col("min_day_ahead_price").cast("double")).alias("avg_event_min_day_ahead_price"),
            F.avg("avg_forecasted_residual_load").alias("avg_event_forecasted_residual_load"),
            F.avg("avg_forecasted_wind_solar_load_ratio").alias("avg_event_forecasted_wind_solar_load_ratio"),
            F.avg("avg_forecasted_solar_share_of_wind_solar").alias("avg_event_forecasted_solar_share_of_wind_solar"),
            F.avg("avg_forecasted_wind_share_of_wind_solar").alias("avg_event_forecasted_wind_share_of_wind_solar"),
            F.avg("avg_forecast_error_residual_load").alias("avg_event_forecast_error_residual_load"),
            F.avg("mae_forecast_error_residual_load").alias("avg_event_mae_forecast_error_residual_load"),
            F.max("max_abs_forecast_error_residual_load").cast(EXACT).alias("max_event_abs_forecast_error_residual_load"),
        )
    )


def quarter_hour_negative_price_events(measurements: DataFrame,
                                       settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Events on the quarter-hour price series, duration and integral scaled by the step.

    Repeated stored rows of one instant merge by maximum before the price
    test.  The step is 15 minutes, so duration is steps x 0.25 hours and the
    integral is the price sum x 0.25.
    """
    prices = (
        measurements.filter(
            (F.col("series_name") == "day_ahead_price")
            & (F.col("resolution") == settings.quarter_hour_resolution)
            & F.col("value").isNotNull()
        )
        .groupBy("region", "observation_timestamp")
        .agg(F.max("value").alias("price"))
        .filter(F.col("price") < F.lit(settings.negative_price_threshold).cast(STORED_VALUE))
    )
    runs = number_runs(prices, zone_cols=["region"], step_seconds=900,
                       bucket_days=settings.time_bucket_days)
    quarter = F.lit(0.25).cast("decimal(3,2)")
    return runs.groupBy("region", "event_id").agg(
        F.min("observation_timestamp").alias("event_start_utc"),
        F.max("observation_timestamp").alias("event_last_step_utc"),
        (F.count(F.lit(1)) * 0.25).cast("double").alias("duration_hours"),
        F.min("price").cast(STORED_VALUE).alias("min_day_ahead_price"),
        (F.sum("price") * quarter).cast(EXACT).alias("price_integral_eur_per_mwh_hour"),
    ).drop("event_id")
