"""Chunk index and payload mirror of the chart-data service.

Each series is published in chunks (weekly for hourly series).  An index
fetch lists the chunk starts; a payload fetch returns one chunk.  These
operators turn the landed fetches into the chunk manifest of a load.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.sizing import broadcast_if_small, deal, total_occurrences
from gridlens.functions.timecols import epoch_ms, instant_from_epoch_ms, to_utc_instant
from gridlens.settings import DEFAULT_SETTINGS, MarketSettings
from gridlens.sources.catalog import SERIES_KEY, catalog_entries

CHUNK_KEY = [*SERIES_KEY, "chunk_timestamp_ms"]
INDEX_SCHEMA = "struct<timestamps: array<bigint>>"


def index_url(base: str, source_series_id: str, region: str, resolution: str) -> str:
    """URL of a series' chunk index."""
    return f"{base}/{source_series_id}/{region}/index_{resolution}.json"


def payload_url(base: str, source_series_id: str, region: str, resolution: str, chunk_ms: int) -> str:
    """URL of one chunk payload."""
    return f"{base}/{source_series_id}/{region}/{source_series_id}_{region}_{resolution}_{chunk_ms}.json"


def chunk_index_entries(chunk_index: DataFrame) -> DataFrame:
    """One row per distinct chunk start in the latest index fetch of each series.

    Index fetches sharing the latest time are merged.  A missing or empty
    ``timestamps`` list gives no rows.  The latest time per series is a small
    aggregate joined back (broadcast after a size check), so the fetches of
    one series are never gathered in one task.  Entries are dealt out by their number
    before repeated ones are dropped.
    """
    latest = broadcast_if_small(
        chunk_index.groupBy(*SERIES_KEY).agg(F.max("fetched_at").alias("fetched_at")))
    newest = chunk_index.join(latest, on=[*SERIES_KEY, "fetched_at"], how="left_semi")
    parsed = F.from_json("index_json", INDEX_SCHEMA)
    entries = (
        newest.select(*SERIES_KEY, F.explode(parsed["timestamps"]).alias("chunk_timestamp_ms"))
        .filter(F.col("chunk_timestamp_ms").isNotNull())
    )
    return (
        deal(entries, total_occurrences(newest, F.col("index_json"), ","), *CHUNK_KEY)
        .distinct()
        .withColumn("chunk_timestamp", instant_from_epoch_ms(F.col("chunk_timestamp_ms")))
    )


def period_bounds_ms(start: datetime | str, end: datetime | str | None,
                     time_zone: str) -> tuple[int, int | None]:
    """Inclusive period bounds as epoch ms; naive bounds are local wall time."""
    lo = epoch_ms(to_utc_instant(start, time_zone))
    hi = None if end is None else epoch_ms(to_utc_instant(end, time_zone))
    if hi is not None and hi < lo:
        raise ValueError("period end is before its start")
    return lo, hi


def select_chunks(entries: DataFrame, start: datetime | str, end: datetime | str | None = None,
                  settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Chunks that may hold hours of the inclusive period ``[start, end]``.

    The next chunk start is taken before any filtering, and the newest chunk
    of a series is open-ended, so it is kept however late the period starts.
    """
    lo, hi = period_bounds_ms(start, end, settings.local_time_zone)
    nxt = F.lead("chunk_timestamp_ms").over(Window.partitionBy(*SERIES_KEY).orderBy("chunk_timestamp_ms"))
    keep = F.col("_next").isNull() | (F.col("_next") > F.lit(lo))
    if hi is not None:
        keep = keep & (F.col("chunk_timestamp_ms") <= F.lit(hi))
    return entries.withColumn("_next", nxt).filter(keep).select(*CHUNK_KEY)


def url_matches_chunk() -> F.Column:
    """True when a fetch row's URL is the payload URL of its own chunk, whatever the base."""
    expected = F.format_string("/%s/%s/%s_%s_%s_%d.json", "source_series_id", "region", "source_series_id",
                               "region", "resolution", "chunk_timestamp_ms")
    return F.col("source_url").endswith(expected)


def latest_chunk_payloads(chunk_payloads: DataFrame) -> DataFrame:
    """The most recent fetch of every chunk; ties on time take the greatest payload.

    Of copies fetched at the same time the one whose URL is the payload URL of its
    own chunk is picked, since the others are mislabelled.  The pick is a ``max``
    over a struct, combined before the shuffle.
    """
    latest = F.max(F.struct("fetched_at", "payload", url_matches_chunk().alias("url_ok"), "source_url"))
    return (
        chunk_payloads.groupBy(*CHUNK_KEY)
        .agg(latest.alias("_latest"))
        .select(*CHUNK_KEY, "_latest.fetched_at", "_latest.source_url", "_latest.payload")
    )


def natural_key_id(*cols: str) -> F.Column:
    """A stable identifier of a natural key: the SHA-256 of its delimited parts."""
    return F.sha2(F.concat_ws("\u001f", *[F.col(c).cast("string") for c in cols]), 256)


RAW_IMPORT_COLUMNS = [
    "id", "source_system", "source_series_id", "series_name", "region", "resolution", "unit",
    "chunk_timestamp_ms", "chunk_timestamp", "fetched_at", "source_url", "raw_payload",
]


def raw_import_records(latest_payloads: DataFrame, catalog: DataFrame,
                       settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Wrap each latest payload with series identity, chunk time, URL and fetch time.

    Payloads of series missing from the catalog are dropped.  The catalog is
    a dimension of one row per series and is broadcast after a size check.
    """
    series = broadcast_if_small(catalog_entries(catalog).select(*SERIES_KEY, "series_name", "unit"))
    return (
        latest_payloads.join(series, on=SERIES_KEY)
        .withColumn("source_system", F.lit(settings.source_system))
        .withColumn("chunk_timestamp", instant_from_epoch_ms(F.col("chunk_timestamp_ms")))
        .withColumn("id", natural_key_id("source_system", *CHUNK_KEY))
        .withColumnRenamed("payload", "raw_payload")
        .select(*RAW_IMPORT_COLUMNS)
    )
