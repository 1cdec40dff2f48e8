"""Idempotent loading of fetched chunks into the raw and measurement tables.

The load is one Spark job per step across all series and chunks:

1. pick the latest index fetch per active series and select the chunks of
   the period (``select_chunks``);
2. take each selected chunk's latest payload; payloads without a ``series``
   member are quarantined;
3. append raw import records whose natural key is not stored
   (``insert_raw_imports``); a stored payload is never refreshed;
4. explode the *fetched* payloads, keep pairs in the period, and append the
   measurements whose natural key is not stored (``insert_measurements``):
   first write wins, stored nulls and values stay.

Every step's result is checkpointed before its append, so the rows written
and the rows reported are the same even though the append changes the
table the step read.  A run can be split into waves of chunks; a stopped run
is completed by running it again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.sizing import broadcast_if_small, deal
from gridlens.plans.store import TableStore, append_unseen
from gridlens.session import ensure_checkpoint_dir
from gridlens.settings import DEFAULT_SETTINGS, MarketSettings
from gridlens.sources.catalog import SERIES_KEY, active_series
from gridlens.sources.chunks import (
    CHUNK_KEY, chunk_index_entries, latest_chunk_payloads, natural_key_id, raw_import_records,
    select_chunks,
)
from gridlens.sources.payloads import explode_payloads, has_series_key, most_pairs, payloads_without_series
from gridlens.sources.period import period_predicate

RAW_KEY = ["source_system", *CHUNK_KEY]
MEASUREMENT_KEY = ["source_system", *SERIES_KEY, "observation_timestamp_ms"]
INSERTED_COLUMNS = [
    "source_system", "source_series_id", "series_name", "region", "resolution", "unit",
    "observation_timestamp", "observation_timestamp_ms", "value",
]


WEEK_MS = 604_800_000
#: Most weeks of series that are shipped to every task, as a number each.
BROADCAST_WEEKS = 2_000_000


class IngestStopped(RuntimeError):
    """Raised when a load is told to stop after a number of waves."""


def _numeric_first(col: str):
    """Order ids numerically when they are integers, else as text."""
    return F.struct(F.coalesce(F.col(col).try_cast("bigint"), F.lit(2**63 - 1)), F.col(col))


def insert_raw_imports(store: TableStore, records: DataFrame) -> DataFrame:
    """Append records whose natural key is not stored; one outcome row per batch key.

    Within the batch the latest fetch of a key wins; it is picked with a
    ``max`` over a struct, which is combined before the shuffle, so many
    copies of one chunk never meet in one task.  ``raw_import_id`` is the
    stored id (the smallest when the key is stored twice) or the new id.  Only
    stored records of the batch's months are read.
    """
    ensure_checkpoint_dir(store.spark)
    fields = [c for c in records.columns if c not in RAW_KEY and c not in ("fetched_at", "raw_payload", "source_url")]
    latest = F.max(F.struct("fetched_at", "raw_payload", "source_url", *fields)).alias("_latest")
    batch = records.groupBy(*RAW_KEY).agg(latest).select(*RAW_KEY, "_latest.*")
    stored = store.read("raw_imports", near=records).groupBy(*RAW_KEY).agg(F.min_by("id", _numeric_first("id")).alias("_stored_id"))
    outcome = (
        batch.join(stored, on=RAW_KEY, how="left")
        .withColumn("existed", F.col("_stored_id").isNotNull())
        .withColumn("raw_import_id", F.coalesce(F.col("_stored_id"), F.col("id")))
        .drop("_stored_id")
        .checkpoint(eager=True)
    )
    store.append("raw_imports", outcome.filter(~F.col("existed")))
    return outcome.select(*RAW_KEY, "existed", "raw_import_id")


def quarantine_payloads(store: TableStore, rows: DataFrame) -> None:
    """Append payloads that cannot be loaded, each once however often it is seen."""
    append_unseen(store, "payload_quarantine", rows.distinct())


def first_write_per_key(candidates: DataFrame, rows: int | None = None) -> DataFrame:
    """The candidate of each natural key from the earliest fetch, then the earliest array position.

    URL and value break any remaining tie, so a retried task picks the same
    row.  The pick is a ``min`` over a struct led by the ordering fields.  Candidates
    are dealt out by their number, ``rows`` at most (counted when not given), and
    sorted once, so a task's memory does not grow with the load.
    """
    rows = candidates.count() if rows is None else rows
    first = F.min(F.struct(
        "fetched_at", "pair_index", "source_url", "value", "chunk_timestamp_ms", "series_name", "unit",
        "observation_timestamp",
    )).alias("_first")
    hour = [*SERIES_KEY, "observation_timestamp_ms"]
    return deal(candidates, rows, *hour).groupBy(*MEASUREMENT_KEY).agg(first).select(*MEASUREMENT_KEY, "_first.*")


def stored_keys_near(store: TableStore, batch: DataFrame) -> DataFrame:
    """Natural keys stored in the months of ``batch``, repeats included.

    A batch usually covers a few weeks of each series.  Keys of other weeks can't be
    equal to one of its own, so they are dropped before the shuffle unless the batch
    covers too many weeks to ship them to every task.  Weeks are told apart by a hash;
    one that meets another's only lets more keys through.
    """
    stored = store.read("measurements", near=batch).select(*MEASUREMENT_KEY)
    week = F.xxhash64(*SERIES_KEY, F.floor(F.col("observation_timestamp_ms") / WEEK_MS)).alias("_week")
    weeks = batch.select(week).distinct().checkpoint()
    if weeks.count() > BROADCAST_WEEKS:
        return stored
    return stored.select("*", week).join(F.broadcast(weeks), "_week", "left_semi").select(*MEASUREMENT_KEY)


def insert_measurements(store: TableStore, candidates: DataFrame,
                        raw_outcome: DataFrame | None = None, rows: int | None = None) -> DataFrame:
    """Append candidates whose natural key is not stored; returns the appended rows.

    ``candidates`` come from ``explode_payloads``.  With ``raw_outcome`` each
    row points at its chunk's raw import id; otherwise at the chunk key's id.
    ``rows`` is the most candidates that there can be; without it they are counted.
    """
    ensure_checkpoint_dir(store.spark)
    batch = first_write_per_key(candidates, rows).checkpoint()
    stored = stored_keys_near(store, batch)
    compared = batch.count() + stored.count()
    fresh = deal(batch, compared, *MEASUREMENT_KEY).join(deal(stored, compared, *MEASUREMENT_KEY), on=MEASUREMENT_KEY, how="left_anti")
    if raw_outcome is not None:
        fresh = fresh.join(broadcast_if_small(raw_outcome.select(*RAW_KEY, "raw_import_id")), on=RAW_KEY, how="left")
    else:
        fresh = fresh.withColumn("raw_import_id", natural_key_id(*RAW_KEY))
    appended = (
        fresh.withColumn("id", natural_key_id(*MEASUREMENT_KEY))
        .select("id", "raw_import_id", *INSERTED_COLUMNS)
        .checkpoint(eager=True)
    )
    store.append("measurements", appended)
    return appended.select(*INSERTED_COLUMNS)


def ingest_series(store: TableStore, catalog: DataFrame, chunk_index: DataFrame,
                  chunk_payloads: DataFrame, start: datetime | str | None = None,
                  end: datetime | str | None = None, waves: int = 1,
                  stop_after_waves: int | None = None, load_time: datetime | None = None,
                  settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Load the fetched chunks of every active series; one report row per active series.

    Waves split the selected chunks by series, so that all candidates of an hour
    share a wave; each wave is written completely (raw imports, then
    measurements) before the next.
    ``stop_after_waves`` raises ``IngestStopped`` after that many waves,
    which is how an interrupted load is exercised.
    """
    spark = store.spark
    ensure_checkpoint_dir(spark)
    load_time = load_time or datetime.now(timezone.utc)
    active = active_series(catalog)
    entries = chunk_index_entries(chunk_index).join(
        broadcast_if_small(active.select(*SERIES_KEY).distinct()), on=SERIES_KEY, how="left_semi")
    if start is not None:
        selected = select_chunks(entries, start, end, settings)
    else:
        selected = entries.select(*CHUNK_KEY)
    selected = selected.checkpoint(eager=True)
    latest = latest_chunk_payloads(chunk_payloads).join(selected, on=CHUNK_KEY, how="left_semi")
    latest = latest.withColumn("_wave", F.pmod(F.xxhash64(*SERIES_KEY), F.lit(waves))).checkpoint(eager=True)

    quarantine_payloads(store, payloads_without_series(latest))
    loadable = latest.filter(has_series_key(F.col("payload")))
    appended_parts = []
    for wave in range(waves):
        part = loadable.filter(F.col("_wave") == wave).drop("_wave")
        records = raw_import_records(part, catalog, settings).withColumn(
            "fetched_at", F.lit(load_time).cast("timestamp"))
        outcome = insert_raw_imports(store, records)
        candidates = explode_payloads(part, catalog, settings)
        if start is not None:
            candidates = candidates.filter(period_predicate(start, end, settings))
        appended_parts.append(insert_measurements(store, candidates, outcome, most_pairs(part)))
        if stop_after_waves is not None and wave + 1 >= stop_after_waves and wave + 1 < waves:
            raise IngestStopped(f"stopped after {wave + 1} of {waves} waves")

    appended = appended_parts[0]
    for p in appended_parts[1:]:
        appended = appended.unionByName(p)
    counts_selected = selected.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("selected_chunk_count"))
    counts_processed = loadable.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("processed_chunk_count"))
    counts_rows = appended.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("measurement_row_count"))
    report = active.select(*SERIES_KEY, "series_name")
    for counts in (counts_selected, counts_processed, counts_rows):
        report = report.join(counts, on=SERIES_KEY, how="left")
    return report.select(
        *SERIES_KEY, "series_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("selected_chunk_count", "processed_chunk_count", "measurement_row_count")],
    )


def resume_ingest(store: TableStore, catalog: DataFrame, chunk_index: DataFrame,
                  chunk_payloads: DataFrame, waves: int = 4, stop_after_waves: int = 1,
                  **kwargs) -> DataFrame:
    """Run a load that stops after some waves, then run it again to completion.

    Returns every measurement appended by the two runs together.
    """
    try:
        ingest_series(store, catalog, chunk_index, chunk_payloads, waves=waves,
                      stop_after_waves=stop_after_waves, **kwargs)
    except IngestStopped:
        pass
    ingest_series(store, catalog, chunk_index, chunk_payloads, waves=waves, **kwargs)
    return store.appended("measurements").select(*MEASUREMENT_KEY, "value")
