"""Feature, event and report behaviour on small hand-built hourly series."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridlens.operators import events as ev
from gridlens.operators import features as ft
from gridlens.operators import quality as q
from gridlens.operators import reports as rp
from gridlens.settings import MarketSettings
from tests.builders import holidays, measurements, no_holidays, price_hours, utc


def system(spark, m, h=None):
    return ft.hourly_system_features(m, h if h is not None else no_holidays(spark))


def events_of(spark, m, h=None):
    hours = ev.negative_price_event_hours(ft.negative_price_hours(system(spark, m, h)))
    return ev.event_table(hours)


def test_pivot_keeps_other_series_hours_and_drops_null_only_hours(spark):
    m = measurements(spark, [
        ("DE-LU", "lignite_generation", utc(2024, 1, 1, 0), 5),
        ("DE-LU", "day_ahead_price", utc(2024, 1, 1, 1), None),
        ("DE-LU", "day_ahead_price", utc(2024, 1, 1, 2), 3),
        ("DE-LU", "day_ahead_price", utc(2024, 1, 1, 2), 7),
    ])
    got = {r.observation_timestamp.replace(tzinfo=None): r for r in ft.hourly_market_features(m).collect()}
    assert len(got) == 2
    first = got[datetime(2024, 1, 1, 0)]
    assert all(first[c] is None for c in ft.WIDE_COLUMNS)
    assert float(got[datetime(2024, 1, 1, 2)].day_ahead_price) == 7.0


def test_calendar_iso_week_with_calendar_year(spark):
    m = measurements(spark, [("DE-LU", "day_ahead_price", utc(2022, 1, 2, 4), 1),
                             ("DE-LU", "day_ahead_price", utc(2022, 1, 2, 5), 1)])
    rows = ft.calendar_features(ft.hourly_market_features(m)).orderBy("observation_timestamp").collect()
    for r in rows:
        assert (r.year, r.calendar_week, r.day_of_week, r.is_weekend, r.season) == (2022, 52, 7, True, "winter")
    assert [r.local_hour for r in rows] == [5, 6]
    assert [r.day_night for r in rows] == ["night", "day"]


def test_calendar_independent_of_session_zone(spark):
    m = measurements(spark, [("DE-LU", "day_ahead_price", utc(2024, 10, 27, h), 1) for h in range(4)])
    before = [tuple(r) for r in ft.calendar_features(ft.hourly_market_features(m)).select(
        "local_timestamp", "local_hour", "local_date").orderBy("local_timestamp").collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [tuple(r) for r in ft.calendar_features(ft.hourly_market_features(m)).select(
            "local_timestamp", "local_hour", "local_date").orderBy("local_timestamp").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert [r[1] for r in before] == [2, 2, 3, 4]


def test_holiday_names_joined_and_each_hour_once(spark):
    h = holidays(spark, [
        (date(2024, 5, 9), "Ascension Day", "DE", True),
        (date(2024, 5, 9), "Ascension Day", "LU", True),
        (date(2024, 5, 9), "Ascension Day; Europe Day", "LU", True),
        (date(2024, 5, 10), "Local Fair", "DE", False),
        (date(2024, 5, 10), "Other Country Day", "FR", True),
    ])
    flags = {r.holiday_date: r for r in ft.holiday_flags(h).collect()}
    assert flags[date(2024, 5, 9)].holiday_name == "Ascension Day, Ascension Day; Europe Day"
    assert flags[date(2024, 5, 10)].is_holiday_de_lu is False
    assert flags[date(2024, 5, 10)].holiday_name == "Local Fair"
    m = measurements(spark, [("DE-LU", "day_ahead_price", utc(2024, 5, 8, 22) + timedelta(hours=i), 1)
                             for i in range(48)])
    s = system(spark, m, h)
    assert s.count() == 48
    assert s.filter("is_holiday_de_lu").count() == 24


def test_residual_load_and_shares(spark):
    t = utc(2024, 6, 1, 12)
    rows = [("DE-LU", "grid_load", t, 100), ("DE-LU", "onshore_wind_generation", t, 30),
            ("DE-LU", "offshore_wind_generation", t, 10), ("DE-LU", "photovoltaics_generation", t, 20),
            ("DE-LU", "grid_load", t + timedelta(hours=1), 100),
            ("DE-LU", "onshore_wind_generation", t + timedelta(hours=1), 30),
            ("DE-LU", "photovoltaics_generation", t + timedelta(hours=1), 20)]
    got = system(spark, measurements(spark, rows)).orderBy("observation_timestamp").collect()
    assert float(got[0].actual_residual_load) == 40.0
    assert got[0].actual_wind_solar_load_ratio == pytest.approx(0.6)
    assert got[0].actual_solar_share_of_wind_solar == pytest.approx(1 / 3)
    assert got[0].actual_wind_share_of_wind_solar == pytest.approx(2 / 3)
    assert got[1].actual_residual_load is None and got[1].actual_wind_solar_load_ratio is None
    assert got[1].actual_solar_share_of_wind_solar is None


def test_zero_denominator_is_null(spark):
    t = utc(2024, 6, 1, 12)
    rows = [("DE-LU", "grid_load", t, 0), ("DE-LU", "onshore_wind_generation", t, 0),
            ("DE-LU", "offshore_wind_generation", t, 0), ("DE-LU", "photovoltaics_generation", t, 0)]
    r = system(spark, measurements(spark, rows)).collect()[0]
    assert r.actual_wind_solar_load_ratio is None and r.actual_solar_share_of_wind_solar is None


def test_event_ids_gaps_and_islands(spark):
    m = price_hours(spark, utc(2024, 1, 1), [-1, -2, 0, -3, None, -4, "gap", -5])
    ids = ev.assign_event_ids(ft.negative_price_hours(system(spark, m))).orderBy("observation_timestamp")
    assert [r.event_id for r in ids.collect()] == [1, 1, 2, 3, 4]
    e = ev.negative_price_events(ev.negative_price_event_hours(ft.negative_price_hours(system(spark, m))))
    e = e.orderBy("event_id").collect()
    assert [r.duration_hours for r in e] == [2, 1, 1, 1]
    assert float(e[0].price_integral_eur_per_mwh_hour) == -3.0


def test_clock_change_does_not_split_event(spark):
    e = events_of(spark, price_hours(spark, utc(2024, 10, 27, 0), [-1, -1])).collect()
    assert len(e) == 1 and e[0].duration_hours == 2
    assert e[0].event_start_local == datetime(2024, 10, 27, 2) == e[0].event_last_hour_local


def test_spring_change_local_end_is_wall_clock(spark):
    e = events_of(spark, price_hours(spark, utc(2024, 3, 31, 0), [-1])).collect()[0]
    assert e.event_end_utc_exclusive.replace(tzinfo=None) == datetime(2024, 3, 31, 1)
    assert e.event_start_local == datetime(2024, 3, 31, 1)
    assert e.event_end_local_exclusive == datetime(2024, 3, 31, 2)


def test_new_year_event_counts(spark):
    m = price_hours(spark, utc(2022, 12, 31, 22), [-1, -1, 5])
    e = events_of(spark, m)
    summary = ev.yearly_negative_price_event_summary(e).collect()
    assert [(r.year, r.negative_price_hours, r.number_of_negative_price_events) for r in summary] == [(2022, 2, 1)]
    neg = ft.negative_price_hours(system(spark, m))
    long = {(r.year, r.metric): r["count"] for r in rp.hours_and_events_by_year(
        ev.negative_price_event_hours(neg)).collect()}
    assert long == {(2022, "Negative price hours"): 1, (2022, "Negative price events"): 1,
                    (2023, "Negative price hours"): 1, (2023, "Negative price events"): 0}


def test_median_and_runtime_screening(spark):
    prices = [-1] * 4 + [1] + [-1] * 5
    e = ev.negative_price_events(ev.negative_price_event_hours(ft.negative_price_hours(
        system(spark, price_hours(spark, utc(2024, 6, 1), prices)))))
    assert rp.yearly_event_duration(e).collect()[0].median_event_duration_hours == 4.5
    got = {r.minimum_runtime_hours: (r.usable_negative_price_events, r.usable_event_share_pct)
           for r in rp.usable_events_by_runtime(e).collect()}
    assert got == {1: (2, 100.0), 2: (2, 100.0), 4: (2, 100.0), 6: (0, 0.0)}


def test_decile_bucket_sizes(spark):
    t = utc(2024, 6, 1)
    rows = []
    for i in range(23):
        ts = t + timedelta(hours=i)
        rows += [("DE-LU", "day_ahead_price", ts, -1 if i % 2 else 1), ("DE-LU", "forecasted_grid_load", ts, 100 + (i * 7) % 23),
                 ("DE-LU", "forecasted_onshore_wind_generation", ts, 1), ("DE-LU", "forecasted_offshore_wind_generation", ts, 1),
                 ("DE-LU", "forecasted_photovoltaics_generation", ts, 1)]
    got = rp.negative_share_by_residual_load_decile(system(spark, measurements(spark, rows)))
    assert [r.total_hours for r in got.orderBy("residual_load_decile").collect()] == [3, 3, 3] + [2] * 7


def test_quality_labels(spark):
    t = utc(2024, 1, 1)
    m = measurements(spark, [("DE-LU", "grid_load", t, -1), ("DE-LU", "forecasted_grid_load", t, -1),
                             ("DE-LU", "forecasted_onshore_wind_generation", t, -1),
                             ("DE-LU", "nuclear_generation", t, None), ("DE-LU", "day_ahead_price", t, None)])
    got = {r.series_name: r.quality_issue for r in q.measurement_quality_issues(m).collect()}
    assert got == {"grid_load": "negative_load", "forecasted_onshore_wind_generation": "negative_generation",
                   "day_ahead_price": "missing_value"}


def test_missing_hours_use_region_bounds(spark):
    t = utc(2024, 1, 1)
    rows = [("DE-LU", "grid_load", t + timedelta(hours=h), 1) for h in range(4)]
    rows += [("DE-LU", "onshore_wind_generation", t + timedelta(hours=1), None),
             ("DE-LU", "onshore_wind_generation", t + timedelta(hours=2), 3)]
    got = q.missing_hourly_measurements(measurements(spark, rows)).collect()
    assert sorted((r.series_name, r.observation_timestamp.replace(tzinfo=None).hour) for r in got) == \
        [("onshore_wind_generation", 0), ("onshore_wind_generation", 3)]


def test_missing_hours_over_long_gaps_equal_the_plain_grid(spark):
    rnd, start = random.Random(3), utc(2023, 12, 28, 5) + timedelta(minutes=30)
    stored = {
        "grid_load": {h for h in range(700) if not 100 < h < 420 and rnd.random() < 0.97},
        "onshore_wind_generation": {300},
        "day_ahead_price": {0, 64, 128, 699},
        "photovoltaic_generation": set(range(700)),
    }
    rows = [("DE-LU", name, start + timedelta(hours=h), 1) for name, hours in stored.items() for h in hours]
    rows += [("DE-LU", "onshore_wind_generation", start + timedelta(hours=10, minutes=10), 1)]  # off the steps
    got = q.missing_hourly_measurements(measurements(spark, rows)).select("series_name", F.unix_seconds("observation_timestamp")).collect()
    first = int(start.timestamp())
    assert sorted(map(tuple, got)) == sorted((name, first + 3600 * h) for name, hours in stored.items() for h in range(700) if h not in hours)


def _plain_event_ids(df):
    w = Window.partitionBy("region", "resolution").orderBy("observation_timestamp")
    prev = F.lag("observation_timestamp").over(w)
    start = F.when(prev.isNull() | (F.unix_seconds("observation_timestamp") - F.unix_seconds(prev) != 3600), 1).otherwise(0)
    return df.withColumn("_s", start).withColumn("event_id", F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def test_bucketed_numbering_equals_plain_window(spark):
    rnd = random.Random(7)
    rows = []
    for region in ("A", "B", "C"):
        t = utc(2023, 12, 30)
        for h in range(24 * 40):
            if rnd.random() < 0.45:
                rows.append((region, "hour", t + timedelta(hours=h)))
    df = spark.createDataFrame(rows, "region string, resolution string, observation_timestamp timestamp")
    got = ev.number_runs(df, bucket_days=3)
    plain = _plain_event_ids(df)
    w = Window.partitionBy("region", "resolution", "event_id").orderBy("observation_timestamp")
    plain = plain.withColumn("event_hour_index", F.row_number().over(w))
    cols = ["region", "observation_timestamp", "event_id", "event_hour_index"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, plain.select(*cols).collect()))


def test_distributed_rank_equals_window_rank(spark):
    from gridlens.functions.ranking import exact_rank, ntile_of_rank
    rnd = random.Random(3)
    rows = [("hot" if rnd.random() < 0.6 else f"g{rnd.randint(0, 5)}", rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, x int, t int").repartition(7)
    got = exact_rank(df, ["g"], ["x", "t"]).withColumn("d", ntile_of_rank(F.col("row_rank"), F.col("group_size"), 10))
    w = Window.partitionBy("g").orderBy("x", "t")
    want = df.withColumn("row_rank", F.row_number().over(w) - 1).withColumn("d", F.ntile(10).over(w))
    assert sorted(map(tuple, got.select("g", "t", "row_rank", "d").collect())) == \
        sorted(map(tuple, want.select("g", "t", "row_rank", "d").collect()))


def test_quarter_hour_events_scale_by_step(spark):
    t = utc(2025, 10, 5, 10)
    rows = [("DE-LU", "day_ahead_price", t + timedelta(minutes=15 * i), p) for i, p in enumerate([-4, -4, 1, -8])]
    rows.append(("DE-LU", "day_ahead_price", t, -2))
    got = ev.quarter_hour_negative_price_events(measurements(spark, rows, resolution="quarterhour"))
    got = sorted((r.duration_hours, float(r.price_integral_eur_per_mwh_hour)) for r in got.collect())
    assert got == [(0.25, -2.0), (0.5, -1.5)]


def test_threshold_parameter(spark):
    m = price_hours(spark, utc(2024, 6, 1), [5, 9, 11])
    s = system(spark, m)
    assert ft.negative_price_hours(s, MarketSettings(negative_price_threshold=10)).count() == 2
