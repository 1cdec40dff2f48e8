"""Table maintenance: deleting chunk records with their measurements."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.sizing import broadcast_if_small
from gridlens.functions.timecols import instant_literal, to_utc_instant
from gridlens.plans.store import MONTH_MS, TableStore
from gridlens.session import ensure_checkpoint_dir
from gridlens.settings import DEFAULT_SETTINGS, MarketSettings


def delete_raw_imports(store: TableStore, cutoff: datetime | str,
                       settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Delete raw imports whose chunk starts before ``cutoff``, cascading to their measurements.

    Children go first, then parents, so a stop in between leaves orphan-free
    tables; only partitions that hold deleted rows are written again.  Measurements of other imports, and orphans, stay.
    Returns one row per deleted import with the number of measurement rows
    removed with it.
    """
    ensure_checkpoint_dir(store.spark)
    before = F.col("chunk_timestamp") < instant_literal(to_utc_instant(cutoff, settings.local_time_zone))
    raw = store.read("raw_imports")
    doomed = raw.filter(before).select("id", "source_series_id", "region", "resolution", "chunk_timestamp_ms")
    doomed = doomed.checkpoint()
    ids = broadcast_if_small(doomed.select(F.col("id").alias("raw_import_id")))
    children = store.read("measurements").join(ids, on="raw_import_id", how="left_semi").groupBy(
        "raw_import_id", "region", F.floor(F.col("observation_timestamp_ms") / MONTH_MS).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("observation_timestamp_ms").alias("observation_timestamp_ms")).checkpoint()
    child_counts = children.groupBy(F.col("raw_import_id").alias("id")).agg(F.sum("rows").alias("measurement_rows_deleted"))
    deleted = (
        doomed.join(child_counts, on="id", how="left")
        .withColumn("measurement_rows_deleted", F.coalesce("measurement_rows_deleted", F.lit(0)).cast("long"))
        .checkpoint(eager=True)
    )
    store.rewrite("measurements", children, lambda rows: rows.join(ids, on="raw_import_id", how="left_anti"))
    store.rewrite("raw_imports", doomed, lambda rows: rows.join(broadcast_if_small(doomed.select("id")), on="id", how="left_anti"))
    return deleted
