"""One load into a lasting store: holidays, market series, and the views over both."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from gridlens.plans.holiday_load import ingest_holidays
from gridlens.plans.ingest import ingest_series
from gridlens.plans.store import TableStore
from gridlens.plans.views import BASE_SCHEMAS, publish_analysis_views, view_row_counts
from gridlens.settings import DEFAULT_SETTINGS, MarketSettings


def load_market_store(store: TableStore, holiday_file: DataFrame, catalog: DataFrame, chunk_index: DataFrame, chunk_payloads: DataFrame,
                      start: datetime | str | None = None, end: datetime | str | None = None,
                      settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Load a period into ``store`` and publish its views; one row per table and view.

    A table that the store lacks starts with the store's seed, or empty.  Loading the
    same again adds no rows.  The store's ``series_loads`` holds the counts per series
    of the latest load.  The views show the tables as they are after the load.
    """
    spark = store.spark
    for name in BASE_SCHEMAS:
        store.adopt(name)
    before = {name: store.read(name).count() for name in BASE_SCHEMAS}
    ingest_holidays(store, holiday_file)
    loads = ingest_series(store, catalog, chunk_index, chunk_payloads, start, end, settings=settings).checkpoint()
    before_load = store.read("series_loads").select("resolution")
    store.rewrite("series_loads", before_load.union(loads.select("resolution")), lambda rows: loads)
    tables = {name: store.read(name) for name in BASE_SCHEMAS}
    views = publish_analysis_views(spark, tables, settings)
    counts = {name: table.count() for name, table in tables.items()}
    rows = [(name, "table", None, counts[name], counts[name] - before[name]) for name in tables]
    rows += [(r.view_name, "view", len(views[r.view_name].columns), r.row_count, None) for r in view_row_counts(spark).collect()]
    return spark.createDataFrame(rows, "object_name string, object_type string, column_count int, row_count long, rows_added long")
