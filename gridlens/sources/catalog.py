"""The series catalog: which series exist, which to load, and their metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES_KEY = ["source_series_id", "region", "resolution"]
CATALOG_COLUMNS = [*SERIES_KEY, "series_name", "display_name", "category", "unit"]


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """One row per catalog series; repeated identical rows collapse."""
    return catalog.select(*CATALOG_COLUMNS, "active").distinct()


def active_series(catalog: DataFrame) -> DataFrame:
    """Series to load: active catalog rows with name, display name, category and unit."""
    return catalog.filter(F.col("active")).select(*CATALOG_COLUMNS).distinct()
