"""Hourly feature views: long measurements to one wide, enriched row per hour.

The chain is

    cleaned_measurements -> hourly_market_features -> calendar_features
    -> hourly_calendar_features -> residual_load -> renewable_shares
    -> hourly_system_features -> hourly_negative_price_features

Each step is a narrow projection except the pivot, which is a single
``groupBy`` on (region, resolution, hour) with partial aggregation before the
shuffle, and the holiday join, whose right side holds one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.sizing import broadcast_if_small
from gridlens.functions.timecols import local_wall_clock
from gridlens.settings import DEFAULT_SETTINGS, MarketSettings

KEY = ["region", "resolution", "observation_timestamp"]

# Long series name -> wide column name; the nine series of the market view.
WIDE_SERIES = (
    ("day_ahead_price", "day_ahead_price"),
    ("grid_load", "actual_grid_load"),
    ("offshore_wind_generation", "actual_offshore_wind_generation"),
    ("onshore_wind_generation", "actual_onshore_wind_generation"),
    ("photovoltaics_generation", "actual_solar_generation"),
    ("forecasted_grid_load", "forecasted_grid_load"),
    ("forecasted_offshore_wind_generation", "forecasted_offshore_wind_generation"),
    ("forecasted_onshore_wind_generation", "forecasted_onshore_wind_generation"),
    ("forecasted_photovoltaics_generation", "forecasted_solar_generation"),
)
WIDE_COLUMNS = [wide for _, wide in WIDE_SERIES]

CALENDAR_COLUMNS = [
    "local_timestamp", "local_date", "local_hour", "day_of_week", "calendar_week",
    "month", "year", "is_weekend", "day_night", "season",
]
HOLIDAY_COLUMNS = ["is_holiday_de_lu", "holiday_name"]
VARIANTS = ("actual", "forecasted")
RESIDUAL_COLUMNS = [
    f"{s}_{name}" for s in VARIANTS
    for name in ("wind_generation", "wind_solar_generation", "residual_load")
]
SHARE_COLUMNS = [
    f"{s}_{name}" for s in VARIANTS
    for name in ("wind_solar_load_ratio", "solar_share_of_wind_solar", "wind_share_of_wind_solar")
]
ERROR_QUANTITIES = ("grid_load", "wind_generation", "solar_generation", "residual_load")
ERROR_COLUMNS = [
    name for x in ERROR_QUANTITIES
    for name in (f"forecast_error_{x}", f"abs_forecast_error_{x}")
]
SYSTEM_COLUMNS = (
    KEY + WIDE_COLUMNS + CALENDAR_COLUMNS + HOLIDAY_COLUMNS
    + RESIDUAL_COLUMNS + SHARE_COLUMNS + ERROR_COLUMNS
)

EXACT = "decimal(38,6)"
STORED_VALUE = "decimal(18,6)"


def cleaned_measurements(measurements: DataFrame) -> DataFrame:
    """Stored measurements with a value; nothing else is removed."""
    return measurements.filter(F.col("value").isNotNull())


def hourly_market_features(measurements: DataFrame,
                           settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Pivot the nine market series to one row per (region, resolution, hour).

    Each column is the maximum non-null value of its series at that hour.
    Rows of other series still create the hour (as an all-null row), so the
    input is not narrowed to the nine names.  Written as ``max(when(...))``
    rather than ``pivot`` so that the plan has one exchange, not two.
    """
    hourly = cleaned_measurements(measurements).filter(
        F.col("resolution") == settings.hourly_resolution
    )
    aggs = [
        F.expr(f"CAST(max(CASE WHEN series_name = '{series}' THEN value END) AS {STORED_VALUE}) AS {wide}")
        for series, wide in WIDE_SERIES
    ]
    return hourly.groupBy(*KEY).agg(*aggs)


def calendar_features(wide: DataFrame, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add local wall time and calendar attributes of each hour.

    ``calendar_week`` is the ISO week while ``year`` is the calendar year of
    the local date, as the reports group by calendar year.
    """
    local = local_wall_clock(F.col("observation_timestamp"), settings.local_time_zone)
    month = F.month("local_timestamp")
    hour = F.hour("local_timestamp")
    return (
        wide.withColumn("local_timestamp", local)
        .withColumns({
            "local_date": F.to_date("local_timestamp"),
            "local_hour": hour,
            "day_of_week": (F.weekday("local_timestamp") + 1).cast("int"),
            "calendar_week": F.weekofyear("local_timestamp"),
            "month": month,
            "year": F.year("local_timestamp"),
        })
        .withColumns({
            "is_weekend": F.col("day_of_week").isin(6, 7),
            "day_night": F.when(hour.between(6, 21), F.lit("day")).otherwise(F.lit("night")),
            "season": (
                F.when(month.isin(12, 1, 2), F.lit("winter"))
                .when(month.isin(3, 4, 5), F.lit("spring"))
                .when(month.isin(6, 7, 8), F.lit("summer"))
                .otherwise(F.lit("autumn"))
            ),
        })
    )


def holiday_flags(holidays: DataFrame, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per date with a holiday in any of the zone's countries.

    The flag is true when any entry of the date is nationwide; the name joins
    the distinct names of the date in binary order with ``", "``.  Collapsing
    to one row per date before the join keeps every hour single.
    """
    return (
        holidays.filter(F.col("region").isin(*settings.holiday_countries))
        .groupBy("holiday_date")
        .agg(
            F.bool_or("is_nationwide").alias("is_holiday_de_lu"),
            F.array_join(F.array_sort(F.collect_set("holiday_name")), ", ").alias("holiday_name"),
        )
    )


def hourly_calendar_features(calendar: DataFrame, flags: DataFrame) -> DataFrame:
    """Attach the holiday flags of each hour's local date (false and null when none)."""
    joined = calendar.join(
        broadcast_if_small(flags.withColumnRenamed("holiday_date", "local_date")),
        on="local_date",
        how="left",
    )
    return joined.select(
        *calendar.columns,
        F.coalesce(F.col("is_holiday_de_lu"), F.lit(False)).alias("is_holiday_de_lu"),
        "holiday_name",
    )


def residual_load(df: DataFrame) -> DataFrame:
    """Wind, wind plus solar and residual load, actual and forecast, as exact decimals.

    A missing component makes every total built on it null.
    """
    exprs = []
    for s in VARIANTS:
        wind = f"{s}_onshore_wind_generation + {s}_offshore_wind_generation"
        solar = f"{s}_solar_generation"
        exprs += [
            f"CAST({wind} AS {EXACT}) AS {s}_wind_generation",
            f"CAST({wind} + {solar} AS {EXACT}) AS {s}_wind_solar_generation",
            f"CAST({s}_grid_load - {s}_onshore_wind_generation - {s}_offshore_wind_generation - {solar} "
            f"AS {EXACT}) AS {s}_residual_load",
        ]
    return df.select("*", *[F.expr(e) for e in exprs])


def renewable_shares(df: DataFrame) -> DataFrame:
    """Wind-plus-solar to load ratio and the solar and wind shares, as doubles.

    A zero denominator gives null, never an error.
    """
    def ratio(numerator: str, denominator: str) -> str:
        return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"

    exprs = []
    for s in VARIANTS:
        ws = f"{s}_wind_solar_generation"
        exprs += [
            f"{ratio(ws, f'{s}_grid_load')} AS {s}_wind_solar_load_ratio",
            f"{ratio(f'{s}_solar_generation', ws)} AS {s}_solar_share_of_wind_solar",
            f"{ratio(f'{s}_wind_generation', ws)} AS {s}_wind_share_of_wind_solar",
        ]
    return df.select("*", *[F.expr(e) for e in exprs])


def forecast_errors(df: DataFrame) -> DataFrame:
    """Actual minus forecast and its absolute value for load, wind, solar and residual load."""
    exprs = []
    for x in ERROR_QUANTITIES:
        err = f"CAST(actual_{x} - forecasted_{x} AS {EXACT})"
        exprs += [f"{err} AS forecast_error_{x}", f"CAST(abs({err}) AS {EXACT}) AS abs_forecast_error_{x}"]
    return df.select("*", *[F.expr(e) for e in exprs])


def hourly_system_features(measurements: DataFrame, holidays: DataFrame,
                           settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The 44-column hourly feature row every report starts from."""
    calendar = calendar_features(hourly_market_features(measurements, settings), settings)
    enriched = hourly_calendar_features(calendar, holiday_flags(holidays, settings))
    return forecast_errors(renewable_shares(residual_load(enriched))).select(*SYSTEM_COLUMNS)


def negative_price_hours(system: DataFrame,
                         settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Feature rows whose price is known and strictly below the threshold."""
    threshold = F.lit(settings.negative_price_threshold).cast(STORED_VALUE)
    return system.filter(F.col("day_ahead_price") < threshold)


def hourly_negative_price_features(measurements: DataFrame, holidays: DataFrame,
                                   settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Hourly system features of the negative-price hours, all 44 columns."""
    return negative_price_hours(hourly_system_features(measurements, holidays, settings), settings)
