"""Whole-table properties of events, gaps and loads on the stored data sets."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridlens import jobs
from gridlens.operators import events as ev
from gridlens.operators import features as ft
from gridlens.operators import quality as q
from gridlens.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    import os
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


def test_durations_sum_to_negative_hours(spark, tables_dir):
    negative = jobs.hourly_negative_price_features_job(spark, tables_dir)
    events = jobs.negative_price_events_job(spark, tables_dir)
    per_region_hours = {r.region: r["count"] for r in negative.groupBy("region").count().collect()}
    per_region_events = {r.region: r.total for r in events.groupBy("region").agg(F.sum("duration_hours").alias("total")).collect()}
    assert per_region_hours == per_region_events


def test_events_neither_overlap_nor_touch(spark, tables_dir):
    events = jobs.negative_price_events_job(spark, tables_dir)
    w = Window.partitionBy("region", "resolution").orderBy("event_start_utc")
    gaps = events.withColumn("_prev_end", F.lag("event_end_utc_exclusive").over(w)).filter(
        F.col("_prev_end").isNotNull() & (F.col("_prev_end") >= F.col("event_start_utc")))
    assert gaps.count() == 0
    ids = events.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") != F.col("event_id"))
    assert ids.count() == 0


def test_present_plus_missing_fill_the_grid(spark, tables_dir):
    m = Tables(spark, tables_dir).measurements
    hourly = m.filter("resolution = 'hour'")
    missing = q.missing_hourly_measurements(m)
    key = ["source_system", "source_series_id", "region", "resolution"]
    bounds = hourly.groupBy("region").agg(
        ((F.unix_seconds(F.max("observation_timestamp")) - F.unix_seconds(F.min("observation_timestamp"))) / 3600 + 1)
        .cast("long").alias("hours"))
    expected = hourly.filter(F.col("series_name") != "nuclear_generation").select(
        *key, "series_name").distinct().join(bounds, "region")
    present = hourly.join(expected.select(*key).distinct(), key, "left_semi").select(
        *key, "observation_timestamp").distinct().groupBy(*key).count().withColumnRenamed("count", "present")
    gaps = missing.groupBy(*key, "series_name").count().withColumnRenamed("count", "missing")
    check = expected.join(present, key, "left").join(gaps, [*key, "series_name"], "left").fillna(0)
    assert check.filter(F.col("present") + F.col("missing") != F.col("hours")).count() == 0


def test_events_ignore_input_partitioning(spark, tables_dir):
    t = Tables(spark, tables_dir)
    cols = ["region", "resolution", "event_id", "event_start_utc", "duration_hours", "price_integral_eur_per_mwh_hour"]

    def events_from(measurements):
        system = ft.hourly_system_features(measurements, t.holidays)
        return ev.negative_price_events(ev.negative_price_event_hours(ft.negative_price_hours(system)))

    base = sorted(map(tuple, events_from(t.measurements).select(*cols).collect()))
    for n in (1, 13):
        shuffled = t.measurements.repartition(n, F.rand(seed=n))
        assert sorted(map(tuple, events_from(shuffled).select(*cols).collect())) == base
