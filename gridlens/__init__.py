"""gridlens: Spark-native analytics for hourly electricity-market series.

The package loads chunked JSON series and holiday calendars into tables,
audits them, derives hourly calendar and system features, detects runs of
below-zero prices ("events") and reports on them.  Every operator is a
``DataFrame -> DataFrame`` function, so a chain of them becomes one logical
plan that Catalyst optimises as a whole.
"""

from gridlens.settings import MarketSettings, DEFAULT_SETTINGS

__all__ = ["MarketSettings", "DEFAULT_SETTINGS"]
