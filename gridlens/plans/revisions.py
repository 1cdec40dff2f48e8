"""Keeping stored measurements in line with payloads: revisions, rebuilds and what to fetch again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.sizing import broadcast_if_small
from gridlens.functions.timecols import instant_from_epoch_ms
from gridlens.plans.ingest import MEASUREMENT_KEY, quarantine_payloads
from gridlens.plans.store import TableStore
from gridlens.session import ensure_checkpoint_dir
from gridlens.settings import DEFAULT_SETTINGS, MarketSettings
from gridlens.sources.catalog import SERIES_KEY, active_series
from gridlens.sources.chunks import CHUNK_KEY, chunk_index_entries, natural_key_id
from gridlens.sources.payloads import PAIR_PATTERN, explode_payloads, has_series_key, series_elements

HOUR_MS = 3_600_000


def apply_measurement_revisions(store: TableStore, chunk_payloads: DataFrame, catalog: DataFrame,
                                settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Give stored measurements the values fetched last; one row per changed id.

    Stored nulls are filled and differing values replaced; a fetched null changes
    nothing, and hours that are not stored are not added.  Running it again changes
    nothing.  Only stored rows of the payloads' months are compared, and only
    partitions with changes are written again.
    """
    ensure_checkpoint_dir(store.spark)
    fetched = explode_payloads(chunk_payloads, catalog, settings).where("value is not null")
    newest = fetched.groupBy(*MEASUREMENT_KEY).agg(F.max(F.struct("fetched_at", "value")).alias("_new")).select(*MEASUREMENT_KEY, F.col("_new.value").alias("new_value")).checkpoint()
    near = store.read("measurements", near=newest)
    changes = (
        near.select("id", *MEASUREMENT_KEY, F.col("value").alias("old_value")).distinct().join(newest, MEASUREMENT_KEY)
        .where("old_value is null or old_value != new_value")
        .select("id", *MEASUREMENT_KEY, "old_value", "new_value", F.when(F.col("old_value").isNull(), "filled").otherwise("revised").alias("change"))
        .checkpoint()
    )
    if not changes.isEmpty():
        new_values = broadcast_if_small(changes.select("id", "new_value"))
        store.rewrite("measurements", changes, lambda rows: rows.join(new_values, "id", "left").withColumn("value", F.coalesce("new_value", "value")))
    return changes


def rebuild_measurements(store: TableStore) -> DataFrame:
    """Derive all measurements again from the stored payloads, beside the stored table.

    Of several values of an hour the one fetched first counts, then the one with the
    smallest raw import id, then the earlier in its list.  Unusable payloads and list
    elements are quarantined; the other elements of a list still count.  Returns the
    rebuilt rows and whether each hour ``was_stored``.
    """
    ensure_checkpoint_dir(store.spark)
    raw = store.read("raw_imports")
    payload, place = F.col("raw_payload"), ["source_url", "fetched_at", *CHUNK_KEY]
    elements = raw.where(has_series_key(payload)).select("*", F.posexplode(series_elements(payload)).alias("_place", "_pair"))
    usable = F.coalesce(F.to_json("_pair").rlike(PAIR_PATTERN), F.lit(False))
    no_list = has_series_key(payload) & F.get_json_object(payload, "$.series").isNotNull() & series_elements(payload).isNull()
    issue = F.when(~has_series_key(payload), "missing_series").when(no_list, "no_list")
    quarantine_payloads(store, raw.select(*place, issue.alias("issue")).where("issue is not null").union(
        elements.where(~usable).select(*place, F.concat(F.lit("bad_pair "), F.col("_place")).alias("issue"))))

    pairs = elements.where(usable).select(
        *[c for c in MEASUREMENT_KEY if c != "observation_timestamp_ms"], "fetched_at", F.col("id").try_cast("bigint").alias("_number"), F.col("id").alias("raw_import_id"), "_place",
        "series_name", "unit", F.try_variant_get("_pair", "$[0]", "string").try_cast("bigint").alias("observation_timestamp_ms"),
        F.try_variant_get("_pair", "$[1]", "string").try_cast("decimal(18,6)").alias("value"))
    order = F.struct("fetched_at", F.col("_number").isNull(), "_number", "raw_import_id", "_place", "series_name", "unit", "value")
    first = pairs.groupBy(*MEASUREMENT_KEY).agg(F.min(order).alias("_first")).select(*MEASUREMENT_KEY, "_first.raw_import_id", "_first.series_name", "_first.unit", "_first.value")
    rebuilt = first.withColumn("observation_timestamp", instant_from_epoch_ms(F.col("observation_timestamp_ms"))).checkpoint()
    store.replace("rebuilt_measurements", rebuilt, {"id": natural_key_id(*MEASUREMENT_KEY)})
    stored = store.read("measurements").select(*MEASUREMENT_KEY).distinct().withColumn("_stored", F.lit(True))
    return store.read("rebuilt_measurements").join(stored, MEASUREMENT_KEY, "left").select(
        *MEASUREMENT_KEY, "raw_import_id", "series_name", "unit", "value", F.coalesce("_stored", F.lit(False)).alias("was_stored"))


def chunk_refetch_plan(catalog: DataFrame, chunk_index: DataFrame, raw_imports: DataFrame, measurements: DataFrame,
                       settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Chunks of active hourly series that cover hours missing or null in the store.

    A chunk covers the hours up to the series' next chunk start, within the first and
    last stored hour of its region.  Stored hours are first folded into bit masks of 64
    hours per series; a chunk counts the bits of the stretches that it covers, so neither
    tasks nor shuffles hold single hours.
    """
    hourly = measurements.where(F.col("resolution") == settings.hourly_resolution).withColumn("_at", F.unix_millis("observation_timestamp"))
    bounds = hourly.groupBy("region").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last")).selectExpr(
        "region", f"pmod(_first, {HOUR_MS}) AS _phase", f"floor(_first / {HOUR_MS}) AS _first_hour",
        f"floor(_first / {HOUR_MS}) + floor((_last - _first) / {HOUR_MS}) + 1 AS _end_hour")
    masks = (
        hourly.selectExpr(*SERIES_KEY, f"pmod(_at, {HOUR_MS}) AS _phase", f"floor(_at / {HOUR_MS}) AS _hour", "value IS NOT NULL AS _known")
        .selectExpr(*SERIES_KEY, "_phase", "floor(_hour / 64) AS _stretch", "shiftleft(1L, cast(pmod(_hour, 64) AS int)) AS _bit", "_known")
        .groupBy(*SERIES_KEY, "_phase", "_stretch").agg(F.bit_or("_bit").alias("_stored"), F.bit_or(F.expr("if(_known, _bit, 0L)")).alias("_valued"))
    )
    series = active_series(catalog).where(F.col("resolution") == settings.hourly_resolution).groupBy(*SERIES_KEY).agg(F.min("series_name").alias("series_name"))
    in_order = Window.partitionBy(*SERIES_KEY).orderBy("chunk_timestamp_ms")
    hour_from = lambda ms: f"ceil(({ms} - _phase) / {HOUR_MS})"
    chunks = (
        chunk_index_entries(chunk_index).join(broadcast_if_small(series), SERIES_KEY)
        .withColumn("_next", F.lead("chunk_timestamp_ms").over(in_order)).join(broadcast_if_small(bounds), "region")
        .selectExpr(*CHUNK_KEY, "series_name", "_phase", f"greatest(_first_hour, {hour_from('chunk_timestamp_ms')}) AS _from",
                    f"least(_end_hour, {hour_from('_next')}) AS _to")
        .where("_from < _to")
    )
    covered = chunks.selectExpr("*", "explode(sequence(floor(_from / 64), floor((_to - 1) / 64))) AS _stretch").withColumn("_covers", F.expr(
        "shiftleft(-1L, cast(greatest(0, _from - _stretch * 64) AS int)) & shiftrightunsigned(-1L, cast(greatest(0, _stretch * 64 + 64 - _to) AS int))"))
    counts = (
        covered.join(masks, [*SERIES_KEY, "_phase", "_stretch"], "left")
        .groupBy(*CHUNK_KEY, "series_name", (F.col("_to") - F.col("_from")).alias("expected_hours"))
        .agg(F.expr("sum(bit_count(_covers & ~coalesce(_stored, 0L)))").alias("missing_hours"),
             F.expr("sum(bit_count(_covers & coalesce(_stored & ~_valued, 0L)))").alias("null_hours"))
    )
    stored = raw_imports.select(*CHUNK_KEY).distinct().withColumn("_stored", F.lit(True))
    return (
        counts.where("missing_hours > 0 or null_hours > 0").join(stored, CHUNK_KEY, "left")
        .select(*CHUNK_KEY, "series_name", "expected_hours", "missing_hours", "null_hours", F.coalesce("_stored", F.lit(False)).alias("is_stored"))
    )
