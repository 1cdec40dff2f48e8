"""Data-quality views over the stored measurement tables.

``measurement_quality_issues`` labels impossible rows, ``missing_hourly_measurements``
lists expected series-hours without a row, ``data_quality_report`` rolls both
up per series together with duplicate keys and orphans, and
``check_constraints`` finds rows breaking the declared table constraints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.sizing import broadcast_if_small
from gridlens.settings import DEFAULT_SETTINGS, MarketSettings

SERIES = ["source_system", "source_series_id", "region", "resolution"]
MEASUREMENT_KEY = [*SERIES, "observation_timestamp_ms"]
RAW_IMPORT_KEY = [*SERIES, "chunk_timestamp_ms"]
HOLIDAY_KEY = ["holiday_date", "region", "holiday_name"]
SKIPPED_SERIES = "nuclear_generation"
HOUR_MICROS = 3_600_000_000


def quality_label():
    """The first matching quality rule of a measurement row, or null."""
    value, name = F.col("value"), F.col("series_name")
    return (
        F.when(value.isNull(), F.lit("missing_value"))
        .when(name.endswith("generation") & (value < 0), F.lit("negative_generation"))
        .when((name == "grid_load") & (value < 0), F.lit("negative_load"))
    )


def measurement_quality_issues(measurements: DataFrame) -> DataFrame:
    """Stored rows with a quality problem, each labelled by the first matching rule.

    Nuclear rows are skipped, even when null; forecast generation matches the
    generation rule but forecast load is not flagged.
    """
    return (
        measurements.filter(F.col("series_name") != SKIPPED_SERIES)
        .withColumn("quality_issue", quality_label())
        .filter(F.col("quality_issue").isNotNull())
    )


def _expected_series(measurements: DataFrame, settings: MarketSettings) -> DataFrame:
    """Per stored hourly series its names and the hours that its region spans.

    Hours are counted from the epoch; ``_phase`` is how far the region's steps are off
    the full hour.  Nuclear rows count for the span but are not expected.
    """
    hourly = measurements.filter(F.col("resolution") == settings.hourly_resolution)
    region = Window.partitionBy("region")
    spans = (
        hourly.groupBy(*SERIES, "series_name")
        .agg(F.min("observation_timestamp").alias("_lo"), F.max("observation_timestamp").alias("_hi"))
        .withColumn("_lo", F.unix_micros(F.min("_lo").over(region)))
        .withColumn("_hi", F.unix_micros(F.max("_hi").over(region)))
        .filter(F.col("series_name") != SKIPPED_SERIES)
    )
    return spans.groupBy(*SERIES).agg(F.collect_set("series_name").alias("_names"), F.min("_lo").alias("_lo"), F.min("_hi").alias("_hi")).selectExpr(
        *SERIES, "_names", f"floor(_lo / {HOUR_MICROS}) AS _first", f"floor(_lo / {HOUR_MICROS}) + (_hi - _lo) div {HOUR_MICROS} AS _last",
        f"pmod(_lo, {HOUR_MICROS}) AS _phase")


def missing_hour_stretches(measurements: DataFrame, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stretches of 64 hours with a missing hour: per series and stretch a bit for each.

    Stored hours are first folded into one bit mask per series and stretch, so only
    these masks are shuffled.  A stretch without any row shows as a gap between its
    neighbours.  Whole stretches cost nothing further.
    """
    series = _expected_series(measurements, settings)
    hour = f"floor(unix_micros(observation_timestamp) / {HOUR_MICROS})"
    stored = measurements.filter(F.col("resolution") == settings.hourly_resolution).selectExpr(
        *SERIES, f"pmod(unix_micros(observation_timestamp), {HOUR_MICROS}) AS _phase", f"floor({hour} / 64) AS _stretch",
        f"shiftleft(1L, CAST(pmod({hour}, 64) AS INT)) AS _bit")
    masks = stored.groupBy(*SERIES, "_phase", "_stretch").agg(F.bit_or("_bit").alias("_stored"))
    # a full stretch ahead of each series makes the gap before its first row one like the others
    ahead = series.selectExpr("*", "floor(_first / 64) - 1 AS _stretch", "-1L AS _stored")
    rows = series.join(masks, [*SERIES, "_phase"]).select(*ahead.columns).union(ahead)
    following = f"lead(_stretch) OVER (PARTITION BY {', '.join(SERIES)} ORDER BY _stretch)"
    gaps = rows.selectExpr("*", f"coalesce({following}, floor(_last / 64) + 1) AS _next").filter("_next > _stretch + 1 OR _stored != -1")
    stretches = gaps.selectExpr(*SERIES, "_names", "_first", "_last", "_phase", "_stretch AS _own", "_stored", "explode(sequence(_stretch, _next - 1)) AS _stretch")
    since_first = "CASE WHEN _first > _stretch * 64 THEN shiftleft(-1L, CAST(_first - _stretch * 64 AS INT)) ELSE -1L END"
    until_last = "CASE WHEN _last < _stretch * 64 + 63 THEN shiftrightunsigned(-1L, CAST(_stretch * 64 + 63 - _last AS INT)) ELSE -1L END"
    return stretches.filter("_stretch >= floor(_first / 64)").selectExpr(
        *SERIES, "_names", "_phase", "_stretch", f"CASE WHEN _stretch = _own THEN ~_stored ELSE -1L END & ({since_first}) & ({until_last}) AS _missing",
    ).filter("_missing != 0")


def missing_hourly_measurements(measurements: DataFrame, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every expected series-hour without a stored row, between each region's hourly bounds.

    Only gaps are expanded to hours.  A row with a null value counts as present, and
    the match ignores the series name.
    """
    hours = missing_hour_stretches(measurements, settings).withColumn("series_name", F.explode("_names")).selectExpr(
        "*", "explode(filter(sequence(0, 63), k -> getbit(_missing, k) = 1)) AS _hour")
    return hours.selectExpr(
        "source_system", "source_series_id", "series_name", "region", "resolution",
        f"timestamp_micros((_stretch * 64 + _hour) * {HOUR_MICROS} + _phase) AS observation_timestamp")


def data_quality_report(measurements: DataFrame, raw_imports: DataFrame,
                        settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per stored series: rows, nulls, flagged negatives, missing hours, duplicate keys, orphans.

    Rows are first reduced to one row per natural key, then per series, so
    the per-series step only sees key counts.
    """
    parents = broadcast_if_small(raw_imports.select(F.col("id").alias("_parent_id")).distinct())
    label = F.when(F.col("series_name") != SKIPPED_SERIES, quality_label())
    # Copies of a row collapse here, before any join or shuffle by key.
    per_parent = measurements.groupBy(*MEASUREMENT_KEY, "raw_import_id").agg(
        F.min("series_name").alias("_name"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("value").isNull()).alias("_nulls"),
        F.count_if(label.isin("negative_generation", "negative_load")).alias("_flagged"),
    )
    rows = per_parent.join(parents, per_parent["raw_import_id"] == parents["_parent_id"], "left")
    per_key = rows.groupBy(*MEASUREMENT_KEY).agg(
        F.min("_name").alias("_name"),
        F.sum("_rows").alias("_rows"),
        F.sum("_nulls").alias("_nulls"),
        F.sum("_flagged").alias("_flagged"),
        F.sum(F.when(F.col("_parent_id").isNull(), F.col("_rows")).otherwise(0)).alias("_orphans"),
    )
    per_series = per_key.groupBy(*SERIES).agg(
        F.min("_name").alias("series_name"),
        F.sum("_rows").alias("row_count"),
        F.sum("_nulls").alias("null_value_count"),
        F.sum("_flagged").alias("flagged_negative_count"),
        F.count_if(F.col("_rows") > 1).alias("duplicate_key_count"),
        F.sum("_orphans").alias("orphan_row_count"),
    )
    missing = missing_hour_stretches(measurements, settings).groupBy(*SERIES).agg(
        F.sum(F.bit_count("_missing") * F.size("_names")).alias("missing_hour_count"))
    return per_series.join(missing, on=SERIES, how="left").select(
        *SERIES, "series_name",
        F.col("row_count").cast("long"), F.col("null_value_count").cast("long"),
        F.col("flagged_negative_count").cast("long"),
        F.coalesce("missing_hour_count", F.lit(0)).cast("long").alias("missing_hour_count"),
        F.col("duplicate_key_count").cast("long"), F.col("orphan_row_count").cast("long"),
    )


def _violations(table: str, rows: DataFrame, key: list[str], optional: tuple[str, ...] = (),
                parents: DataFrame | None = None) -> DataFrame:
    """One row per check of a table, all counted in a single scan of it.

    Grouping sets count the rows of every natural key, every id and, with ``parents``
    (``id``), every raw import.  Parents join the same grouping as rows that count
    nothing, so a raw import with measurements but no such row is an orphans' one.
    """
    any_null = F.greatest(*[F.col(c).isNull() for c in rows.columns if c not in optional])
    links = [] if parents is None else ["raw_import_id"]
    names = [*key, "id", *links]
    counted = rows.select(*names, F.lit(1).alias("_n"), any_null.cast("int").alias("_null"), F.lit(0).alias("_parent"))
    if parents is not None:
        empty = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in names[:-1]]
        known = parents.where("id is not null").select(*empty, F.col("id").alias("raw_import_id"), F.lit(0).alias("_n"), F.lit(0).alias("_null"), F.lit(1).alias("_parent"))
        counted = counted.union(known)
    groups = counted.groupingSets([[F.col(c) for c in part] for part in (key, ["id"], links) if part], *[F.col(c) for c in names]).agg(
        F.grouping(key[0]).alias("_not_key"), F.grouping("id").alias("_not_id"),
        F.sum("_n").alias("_rows"), F.sum("_null").alias("_nulls"), F.max("_parent").alias("_has_parent"))
    of_key, of_id = F.col("_not_key") == 0, F.col("_not_id") == 0
    checks = {
        "null_required": F.sum(F.when(of_key, F.col("_nulls"))),
        "duplicate_key": F.count_if(of_key & (F.col("_rows") > 1)),
        "duplicate_id": F.count_if(of_id & (F.col("_rows") > 1)),
        "orphan": F.sum(F.when(~of_key & ~of_id & (F.col("_has_parent") == 0), F.col("_rows"))),
    }
    if parents is None:
        del checks["orphan"]
    totals = groups.agg(*[F.coalesce(count, F.lit(0)).cast("long").alias(name) for name, count in checks.items()])
    return totals.select(F.explode(F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("violation_count")) for name in checks])).alias("check")).select(
        F.lit(table).alias("table_name"), "check.*")


def check_constraints(raw_imports: DataFrame, measurements: DataFrame,
                      holidays: DataFrame) -> DataFrame:
    """One row per (table, check) with the number of violations; zero when clean."""
    return (
        _violations("raw_imports", raw_imports, RAW_IMPORT_KEY)
        .union(_violations("measurements", measurements, MEASUREMENT_KEY, ("value",), raw_imports.select("id")))
        .union(_violations("holidays", holidays, HOLIDAY_KEY, ("source",)).where("check_name != 'duplicate_id'"))
    )
