"""Parameters of the analysis, frozen so a chain of operators sees one value."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class MarketSettings:
    """Constants of the market analysis, each overridable per run.

    The defaults describe the German/Luxembourg day-ahead market: hourly
    series, Berlin wall-clock time, DE and LU holidays, prices strictly
    below zero counted as negative.
    """

    source_system: str = "SMARD"
    hourly_resolution: str = "hour"
    quarter_hour_resolution: str = "quarterhour"
    local_time_zone: str = "Europe/Berlin"
    holiday_countries: tuple[str, ...] = ("DE", "LU")
    negative_price_threshold: Decimal = Decimal(0)
    decile_count: int = 10
    minimum_runtimes_hours: tuple[int, ...] = (1, 2, 4, 6)
    # Span of the time buckets used to spread per-zone ordered work over
    # many tasks (event numbering, live events).
    time_bucket_days: int = 28


DEFAULT_SETTINGS = MarketSettings()
