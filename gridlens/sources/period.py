"""Period filtering of stored measurements."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.timecols import instant_literal, to_utc_instant
from gridlens.settings import DEFAULT_SETTINGS, MarketSettings

PERIOD_COLUMNS = [
    "raw_import_id", "source_system", "source_series_id", "series_name", "region", "resolution",
    "unit", "observation_timestamp_ms", "observation_timestamp", "value",
]


def period_predicate(start: datetime | str, end: datetime | str | None,
                     settings: MarketSettings = DEFAULT_SETTINGS,
                     column: str = "observation_timestamp"):
    """``start <= column <= end`` on instants; naive bounds are local wall time."""
    lo = to_utc_instant(start, settings.local_time_zone)
    cond = F.col(column) >= instant_literal(lo)
    if end is not None:
        hi = to_utc_instant(end, settings.local_time_zone)
        if hi < lo:
            raise ValueError("period end is before its start")
        cond = cond & (F.col(column) <= instant_literal(hi))
    return cond


def filter_period(measurements: DataFrame, start: datetime | str, end: datetime | str | None = None,
                  settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Measurements of the inclusive period, repeats kept, without the row id.

    The bounds are literals on a bare column, so the filter reaches the
    Parquet scan.
    """
    return measurements.filter(period_predicate(start, end, settings)).select(*PERIOD_COLUMNS)
