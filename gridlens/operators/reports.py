"""Report queries over hourly system features and negative-price events.

Every report is an aggregation whose output is small; inputs are the lazy
feature and event frames, so each report is one plan from the stored
measurements.  Reports group by ``region`` so that they stay meaningful when
several zones are loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.ranking import continuous_percentile_aggs, exact_rank, ntile_of_rank
from gridlens.functions.sizing import broadcast_if_small
from gridlens.operators.events import number_runs
from gridlens.session import ensure_checkpoint_dir
from gridlens.settings import DEFAULT_SETTINGS, MarketSettings


def _price():
    return F.col("day_ahead_price")


def _negative():
    return F.col("day_ahead_price") < 0


def _share_pct(part, whole):
    return (F.lit(100.0) * part / whole).cast("double")


def negative_hours_per_year(system: DataFrame) -> DataFrame:
    """Negative-price hours per region and local calendar year, zero allowed."""
    return (
        system.filter(_price().isNotNull())
        .groupBy("region", "year")
        .agg(F.count_if(_negative()).alias("negative_price_hours"))
    )


def negative_hours_by_month_hour(negative_hours: DataFrame) -> DataFrame:
    """Negative-price hours per region, local month and local hour, over all years."""
    return negative_hours.groupBy("region", "month", "local_hour").agg(
        F.count(F.lit(1)).alias("negative_price_hours"))


def month_hour_matrix(system: DataFrame) -> DataFrame:
    """A zero-filled 12 x 24 matrix of negative-price hour counts per region.

    One aggregation over the hourly rows counts negative hours per region,
    month and local hour (every region with hours appears).  The months of a
    region are then gathered into a map of at most twelve entries and read
    back for months 1 to 12, so no second pass and no join is needed.
    """
    negative = _price() < 0
    counts = system.groupBy("region", "month").agg(
        *[F.count_if(negative & (F.col("local_hour") == h)).alias(f"hour_{h}") for h in range(24)])
    by_region = counts.groupBy("region").agg(F.map_from_entries(F.collect_list(F.struct(
        "month", F.array(*[F.col(f"hour_{h}") for h in range(24)])))).alias("_months"))
    filled = by_region.select("region", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"), "_months")
    row = F.element_at(F.col("_months"), F.col("month"))
    return filled.select(
        "region", F.col("month").cast("int"),
        *[F.coalesce(row[h], F.lit(0)).cast("long").alias(f"hour_{h}") for h in range(24)],
    )


CALENDAR_TYPE_ORDER = ("holiday", "weekend", "weekday")


def negative_share_by_calendar_type(system: DataFrame) -> DataFrame:
    """Negative-price share among holiday, weekend and weekday hours per region."""
    calendar_type = (
        F.when(F.col("is_holiday_de_lu"), F.lit("holiday"))
        .when(F.col("is_weekend"), F.lit("weekend"))
        .otherwise(F.lit("weekday"))
    )
    order = F.when(F.col("calendar_type") == "holiday", 1).when(
        F.col("calendar_type") == "weekend", 2).otherwise(3)
    return (
        system.filter(_price().isNotNull())
        .withColumn("calendar_type", calendar_type)
        .groupBy("region", "calendar_type")
        .agg(F.count(F.lit(1)).alias("total_hours"), F.count_if(_negative()).alias("negative_price_hours"))
        .withColumn("negative_price_share_pct", _share_pct(F.col("negative_price_hours"), F.col("total_hours")))
        .orderBy("region", order)
    )


def residual_load_by_price_group(system: DataFrame) -> DataFrame:
    """Hours with known price and forecast residual load, labelled by price sign."""
    return system.filter(_price().isNotNull() & F.col("forecasted_residual_load").isNotNull()).select(
        "region", "observation_timestamp",
        F.when(_negative(), F.lit("negative_price")).otherwise(F.lit("non_negative_price")).alias("price_group"),
        "forecasted_residual_load",
    )


def residual_load_box_stats(grouped: DataFrame) -> DataFrame:
    """Box-plot statistics of forecast residual load per region and price group.

    Quartiles are continuous percentiles taken from exact distributed ranks;
    whiskers are the furthest values within 1.5 IQR of the quartiles.
    """
    group = ["region", "price_group"]
    x = F.col("forecasted_residual_load").cast("double")
    ranked = exact_rank(grouped.withColumn("_x", x), group, ["_x", "observation_timestamp"])
    rank, size = F.col("row_rank"), F.col("group_size")
    quartiles = ranked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("hour_count"),
        *continuous_percentile_aggs(F.col("_x"), rank, size, {"q1": 0.25, "median": 0.5, "q3": 0.75}),
        F.min("_x").alias("min_value"),
        F.max("_x").alias("max_value"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = quartiles.select(
        *group,
        (F.col("q1") - 1.5 * F.col("iqr")).alias("_low_fence"),
        (F.col("q3") + 1.5 * F.col("iqr")).alias("_high_fence"),
    )
    values = ranked.select(*group, "_x").join(broadcast_if_small(fences), on=group)
    whiskers = values.groupBy(*group).agg(
        F.min(F.when(F.col("_x") >= F.col("_low_fence"), F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= F.col("_high_fence"), F.col("_x"))).alias("upper_whisker"),
        F.count_if((F.col("_x") < F.col("_low_fence")) | (F.col("_x") > F.col("_high_fence"))).alias("outlier_count"),
    )
    return quartiles.join(whiskers, on=group).select(
        *group, "hour_count", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        "outlier_count", "min_value", "max_value",
    )


def negative_share_by_residual_load_decile(system: DataFrame,
                                           settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Negative-price share in ten equal-count buckets of forecast residual load per region.

    Rows are ordered by forecast residual load, then time, and cut as
    ``ntile`` would: the first ``n mod 10`` buckets get one row more.
    """
    rows = system.filter(_price().isNotNull() & F.col("forecasted_residual_load").isNotNull()).select(
        "region", "observation_timestamp", "forecasted_residual_load", "day_ahead_price")
    ranked = exact_rank(rows, ["region"], ["forecasted_residual_load", "observation_timestamp"])
    decile = ntile_of_rank(F.col("row_rank"), F.col("group_size"), settings.decile_count)
    return (
        ranked.withColumn("residual_load_decile", decile)
        .groupBy("region", "residual_load_decile")
        .agg(F.count(F.lit(1)).alias("total_hours"), F.count_if(_negative()).alias("negative_price_hours"))
        .withColumn("negative_price_share_pct", _share_pct(F.col("negative_price_hours"), F.col("total_hours")))
    )


def wind_solar_share_by_year(negative_hours: DataFrame) -> DataFrame:
    """Mean forecast solar and wind share during negative hours per region and year, long form."""
    solar, wind = "forecasted_solar_share_of_wind_solar", "forecasted_wind_share_of_wind_solar"
    wide = (
        negative_hours.filter(F.col(solar).isNotNull() & F.col(wind).isNotNull())
        .groupBy("region", "year")
        .agg(F.avg(solar).alias("Solar share"), F.avg(wind).alias("Wind share"))
    )
    return wide.unpivot(["region", "year"], ["Solar share", "Wind share"], "generation_type", "share")


def hours_and_events_by_year(event_hours: DataFrame) -> DataFrame:
    """Negative hours by their own year beside events by start year, zero-filled, long form.

    Both counts come from one aggregation over the numbered negative hours:
    an event is counted in the year of its first hour (``event_hour_index``
    1), while every hour counts in its own year.
    """
    wide = event_hours.groupBy("region", "year").agg(
        F.count(F.lit(1)).cast("long").alias("Negative price hours"),
        F.count_if(F.col("event_hour_index") == 1).cast("long").alias("Negative price events"),
    )
    return wide.unpivot(["region", "year"], ["Negative price hours", "Negative price events"],
                        "metric", "count")


def event_duration_distribution(events: DataFrame) -> DataFrame:
    """Number of events per duration in hours, per region."""
    return events.groupBy("region", "duration_hours").agg(F.count(F.lit(1)).alias("event_count"))


def yearly_event_duration(events: DataFrame) -> DataFrame:
    """Event count and interpolated median duration per region and start year."""
    return events.groupBy("region", F.col("start_year").alias("year")).agg(
        F.count(F.lit(1)).alias("negative_price_events"),
        F.median("duration_hours").cast("double").alias("median_event_duration_hours"),
    )


def event_holiday_weekend_mix(events: DataFrame) -> DataFrame:
    """Events per region and start year by whether any hour lies on a weekend or a holiday."""
    return events.groupBy(
        "region", F.col("start_year").alias("year"), F.col("contains_weekend").alias("touches_weekend"),
        F.col("contains_holiday").alias("touches_holiday"),
    ).agg(F.count(F.lit(1)).alias("event_count"), F.avg("duration_hours").alias("mean_duration_hours"))


def duration_vs_price_integral(events: DataFrame) -> DataFrame:
    """One row per event with its start year as text, duration and absolute price integral."""
    return events.filter(
        F.col("duration_hours").isNotNull() & F.col("price_integral_eur_per_mwh_hour").isNotNull()
    ).select(
        "region", "event_id", F.col("start_year").cast("string").alias("start_year"), "duration_hours",
        F.abs("price_integral_eur_per_mwh_hour").cast("double").alias("abs_price_integral"),
    )


def usable_events_by_runtime(events: DataFrame,
                             settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per region, start year and minimum runtime: events at least that long and their share.

    One aggregation counts every runtime at once; the counts are then
    exploded into rows, which replaces a join against the runtime list.
    """
    runtimes = settings.minimum_runtimes_hours
    counts = events.groupBy("region", F.col("start_year").alias("year")).agg(
        F.count(F.lit(1)).alias("_events"),
        *[F.count_if(F.col("duration_hours") >= r).alias(f"_usable_{r}") for r in runtimes],
    )
    per_runtime = F.explode(F.array(*[
        F.struct(F.lit(r).cast("int").alias("minimum_runtime_hours"),
                 F.col(f"_usable_{r}").alias("usable_negative_price_events"))
        for r in runtimes
    ])).alias("_r")
    return counts.select("region", "year", "_events", per_runtime).select(
        "region", "year", "_r.minimum_runtime_hours", "_r.usable_negative_price_events",
        _share_pct(F.col("_r.usable_negative_price_events"), F.col("_events")).alias("usable_event_share_pct"),
    )


PRICE_PERCENTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.50, "p95": 0.95, "p99": 0.99}


def approx_price_quantiles(system: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate price percentiles per region and year with a rank error of 1/accuracy.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches before the shuffle; each result is a price of the group.
    """
    probs = list(PRICE_PERCENTILES.values())
    agg = (
        system.filter(_price().isNotNull())
        .groupBy("region", "year")
        .agg(F.count(F.lit(1)).alias("hour_count"),
             F.percentile_approx(_price(), probs, accuracy).alias("_p"))
    )
    return agg.select(
        "region", "year", "hour_count",
        *[F.col("_p")[i].cast("decimal(18,6)").alias(name) for i, name in enumerate(PRICE_PERCENTILES)],
    )


def approx_residual_load_deciles(system: DataFrame, accuracy: int = 1_000,
                                 settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Approximate decile boundaries of forecast residual load and shares between them.

    Boundaries come from one sketch per region; every hour is then placed
    by comparing with its region's nine boundaries (a table with one row per
    region, broadcast after a size check), so no sort of the hours is
    needed.  Every region gets all ten buckets; a bucket left empty by tied
    boundaries has zero hours and a null share.  The narrow hour rows feed
    both the sketch and the placement, so they are checkpointed once.
    """
    k = settings.decile_count
    ensure_checkpoint_dir(system.sparkSession)
    rows = system.filter(_price().isNotNull() & F.col("forecasted_residual_load").isNotNull()).select(
        "region", F.col("forecasted_residual_load").cast("double").alias("_x"),
        (_price() < 0).alias("_negative"),
    ).checkpoint(eager=True)
    probs = [i / k for i in range(1, k)]
    bounds = rows.groupBy("region").agg(F.percentile_approx("_x", probs, accuracy).alias("_b"))
    placed = rows.join(broadcast_if_small(bounds), on="region").withColumn(
        "_decile", (F.lit(1) + F.size(F.filter("_b", lambda b: b < F.col("_x")))).cast("int"))
    counts = placed.groupBy("region", "_decile").agg(
        F.count(F.lit(1)).alias("_total"), F.count_if("_negative").alias("_neg"), F.first("_b").alias("_b"))
    per_region = counts.groupBy("region").agg(
        F.map_from_entries(F.collect_list(F.struct("_decile", F.struct("_total", "_neg")))).alias("_counts"),
        F.first("_b").alias("_b"),
    )
    deciles = per_region.select("region", "_counts", "_b",
                                F.explode(F.sequence(F.lit(1), F.lit(k))).alias("residual_load_decile"))
    cell = F.element_at("_counts", F.col("residual_load_decile"))
    total = F.coalesce(cell["_total"], F.lit(0)).cast("long")
    negative = F.coalesce(cell["_neg"], F.lit(0)).cast("long")
    return deciles.select(
        "region", F.col("residual_load_decile").cast("int"),
        F.when(F.col("residual_load_decile") < k, F.element_at("_b", F.col("residual_load_decile")))
        .cast("double").alias("upper_bound"),
        total.alias("total_hours"), negative.alias("negative_price_hours"),
        F.when(total > 0, _share_pct(negative, total)).alias("negative_price_share_pct"),
    )


def negative_price_zone_ranking(system: DataFrame, top_k: int = 10,
                                settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Top ``top_k`` regions per year by negative-price hour share, with event counts.

    A narrow projection of the priced hours is checkpointed once; the hour
    shares and the event numbering both read it, so the hourly features are
    computed a single time.  Events count in the year of their first hour.
    The ranking window runs over one row per (region, year), not over hours.
    """
    ensure_checkpoint_dir(system.sparkSession)
    priced = system.filter(_price().isNotNull()).select(
        "region", "resolution", "observation_timestamp", "year", "day_ahead_price").checkpoint(eager=True)
    hours = (
        priced.groupBy("region", "year")
        .agg(F.count(F.lit(1)).alias("priced_hours"), F.count_if(_negative()).alias("negative_price_hours"))
        .withColumn("share_pct", _share_pct(F.col("negative_price_hours"), F.col("priced_hours")))
    )
    runs = number_runs(priced.filter(_negative()), bucket_days=settings.time_bucket_days, checkpoint=False)
    per_event = runs.groupBy("region", "resolution", "event_id").agg(
        F.max(F.when(F.col("event_hour_index") == 1, F.col("year"))).alias("year"),
        F.count(F.lit(1)).alias("_duration"))
    ev = per_event.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("events"), F.max("_duration").alias("longest_event_hours"))
    by_year = Window.partitionBy("year").orderBy(F.col("share_pct").desc(), F.col("region").asc())
    return (
        hours.join(ev, on=["region", "year"], how="left")
        .withColumn("rank", F.row_number().over(by_year))
        .filter(F.col("rank") <= top_k)
        .select(
            "year", F.col("rank").cast("int"), "region", "priced_hours", "negative_price_hours", "share_pct",
            F.coalesce("events", F.lit(0)).cast("long").alias("events"),
            F.coalesce("longest_event_hours", F.lit(0)).cast("long").alias("longest_event_hours"),
        )
    )


def negative_price_depth_by_hour(negative_hours: DataFrame) -> DataFrame:
    """How deep prices fall, not only how often: per region, local month and hour.

    Over negative-price hours: their count, mean price and lowest price.
    """
    return negative_hours.groupBy("region", "month", "local_hour").agg(
        F.count(F.lit(1)).alias("negative_price_hours"),
        (F.sum(_price()).cast("double") / F.count(_price())).alias("avg_negative_price"),
        F.min(_price()).cast("decimal(18,6)").alias("min_price"),
    )


def forecast_error_by_price_group(system: DataFrame) -> DataFrame:
    """Forecast bias and mean absolute error in negative versus non-negative price hours.

    One row per region and price group over hours with a known price; the
    means skip hours where the error is unknown.
    """
    group = F.when(_negative(), F.lit("negative_price")).otherwise(F.lit("non_negative_price"))
    aggs = [F.count(F.lit(1)).alias("hour_count")]
    for x in ("grid_load", "wind_generation", "solar_generation", "residual_load"):
        aggs += [
            F.avg(f"forecast_error_{x}").cast("double").alias(f"avg_forecast_error_{x}"),
            F.avg(f"abs_forecast_error_{x}").cast("double").alias(f"mae_forecast_error_{x}"),
        ]
    return system.filter(_price().isNotNull()).withColumn("price_group", group).groupBy(
        "region", "price_group").agg(*aggs)
