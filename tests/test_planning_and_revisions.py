"""Hand-computed cases of planning, quarter-hour, revision and store-load jobs.

Payloads and prices are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from gridlens import jobs
from gridlens.operators.features import hourly_system_features
from gridlens.operators.planning import cheapest_run_windows, negative_price_forecast
from gridlens.operators.quarter_hours import hourly_index_comparability, quarter_hour_event_system_state
from gridlens.plans.revisions import apply_measurement_revisions, chunk_refetch_plan, rebuild_measurements
from gridlens.plans.store import TableStore
from tests.builders import measurements, ms, no_holidays, price_hours, utc

T0 = utc(2025, 1, 10)
CATALOG = "series_name string, display_name string, category string, unit string, source_series_id string, region string, resolution string, active boolean"
PAYLOADS = "source_url string, source_series_id string, region string, resolution string, chunk_timestamp_ms long, fetched_at timestamp, http_status int, payload string"


def catalog(spark, *series):
    return spark.createDataFrame([(name, name, "market", "MWh", key, "DE-LU", "hour", True) for name, key in series], CATALOG)


def pairs(*values):
    return json.dumps({"series": [[ms(T0 + timedelta(hours=h)), v] for h, v in values]})


def priced(spark, prices, start=T0):
    return hourly_system_features(price_hours(spark, start, prices), no_holidays(spark)).where("day_ahead_price is not null")


def test_cheapest_window_is_unbroken_and_earliest(spark):
    got = {r.runtime_hours: r for r in cheapest_run_windows(priced(spark, [5, -4, "gap", -3, 1, None, 2, 0])).collect()}
    assert set(got) == {1, 2}
    assert (got[1].window_avg_price, got[1].negative_hours) == (-4, 1)
    assert (got[2].window_avg_price, got[2].negative_hours) == (-1, 1)
    assert got[2].day_avg_price == 1 / 6
    tied = cheapest_run_windows(priced(spark, [3, 3, 3])).where("runtime_hours = 2").select(F.unix_millis("window_start_utc")).first()[0]
    assert tied == ms(T0)


def test_cheapest_window_passes_a_clock_change(spark):
    day = cheapest_run_windows(priced(spark, [1] * 25, utc(2024, 10, 26, 22))).collect()
    assert {(str(r.local_date), r.runtime_hours) for r in day} == {("2024-10-27", n) for n in (1, 2, 4, 6)}


def test_forecast_uses_nothing_from_the_scored_hours(spark):
    rows = []
    for h in range(1200):
        at = T0 + timedelta(hours=h)
        solar = 900 if 10 <= h % 24 < 15 else 10
        rows += [("DE-LU", "day_ahead_price", at, -5 if solar > 100 else 50), ("DE-LU", "forecasted_grid_load", at, 1000), ("DE-LU", "forecasted_photovoltaics_generation", at, solar),
                 ("DE-LU", "forecasted_onshore_wind_generation", at, 50), ("DE-LU", "forecasted_offshore_wind_generation", at, 50)]
    system = hourly_system_features(measurements(spark, rows), no_holidays(spark))
    got = negative_price_forecast(system).collect()
    assert len(got) == 300
    assert min(r.negative_price_probability for r in got if r.is_negative) > max(r.negative_price_probability for r in got if not r.is_negative)
    late = F.col("observation_timestamp") >= F.lit(T0 + timedelta(hours=900))
    changed = system.withColumn("day_ahead_price", F.when(late, F.lit(None)).otherwise(F.col("day_ahead_price")))
    assert {r.observation_timestamp: r.negative_price_probability for r in negative_price_forecast(changed).collect()} == {r.observation_timestamp: r.negative_price_probability for r in got}
    assert negative_price_forecast(system.limit(0)).collect() == []


def test_quarter_hours_against_hourly_prices(spark):
    quarter = lambda k: T0 + timedelta(minutes=15 * k)
    hourly = price_hours(spark, T0, [4, -1, 5])
    steps = measurements(spark, [("DE-LU", "day_ahead_price", quarter(k), p) for k, p in enumerate([-1, -2, 9, 10, -3, -1, -1, 1, 7, 7, 7])], "quarterhour")
    load = measurements(spark, [("DE-LU", "grid_load", quarter(k), v) for k, v in ((0, 10), (1, 30), (4, None))], "quarterhour")
    row = hourly_index_comparability(hourly, steps).collect()
    assert [tuple(r) for r in row] == [("DE-LU", 2025, 1, 2, 1, 1.25, 0.5, 0.25, 0.0)]
    events = quarter_hour_event_system_state(hourly.union(steps), load).orderBy("event_start_utc").collect()
    assert [(r.duration_hours, r.avg_actual_grid_load, r.avg_actual_residual_load) for r in events] == [(0.5, 20.0, None), (0.75, None, None)]


def test_revisions_fill_replace_and_settle(spark, tmp_path):
    stored = measurements(spark, [("DE-LU", "grid_load", T0 + timedelta(hours=h), v) for h, v in enumerate([1, None, 3, 4])])
    fetched = [("u", "410", "DE-LU", "hour", ms(T0), at, 200, body) for at, body in (
        (utc(2025, 2, 1), pairs((0, 9), (1, 2), (2, 3))), (utc(2025, 2, 2), pairs((0, 8), (3, None), (9, 1))))]
    store = TableStore(spark, str(tmp_path), {"measurements": stored.union(stored.limit(1))})
    run = lambda: apply_measurement_revisions(store, spark.createDataFrame(fetched, PAYLOADS), catalog(spark, ("grid_load", "410"))).collect()
    assert {(r.id, r.old_value, r.new_value, r.change) for r in run()} == {("1", Decimal(1), Decimal(8), "revised"), ("2", None, Decimal(2), "filled")}
    assert sorted(r.value for r in store.read("measurements").collect()) == [2, 3, 4, 8, 8]
    assert run() == []


def test_rebuild_takes_the_first_fetch_and_quarantines_once(spark, tmp_path):
    raw = [(k, "SMARD", "410", "grid_load", "DE-LU", "hour", "MWh", ms(T0), T0, at, f"u{k}", body) for k, at, body in (
        (10, utc(2025, 2, 1), pairs((0, None), (1, 2))), (9, utc(2025, 2, 1), pairs((0, 5))), (1, utc(2025, 2, 2), pairs((0, 7), (2, 1.5))),
        (2, utc(2025, 2, 2), '{"series": [[1.5, 1], "x", [%d, 6]]}' % ms(T0 + timedelta(hours=3))), (3, utc(2025, 2, 2), "{}"), (4, utc(2025, 2, 2), '{"series": null}'))]
    columns = "id long, source_system string, source_series_id string, series_name string, region string, resolution string, unit string, chunk_timestamp_ms long, chunk_timestamp timestamp, fetched_at timestamp, source_url string, raw_payload string"
    seeds = {"raw_imports": spark.createDataFrame(raw, columns), "measurements": measurements(spark, [("DE-LU", "grid_load", T0, None)])}
    store = TableStore(spark, str(tmp_path), seeds)
    for _ in range(2):
        got = rebuild_measurements(store).orderBy("observation_timestamp_ms").collect()
        assert [(r.raw_import_id, r.value, r.was_stored) for r in got] == [("9", 5, True), ("10", 2, False), ("1", Decimal("1.5"), False), ("2", 6, False)]
        assert sorted(r.issue for r in store.read("payload_quarantine").collect()) == ["bad_pair 0", "bad_pair 1", "missing_series"]


def test_refetch_plan_counts_hours_per_chunk(spark):
    at = lambda h: T0 + timedelta(hours=h)
    stored = measurements(spark, [("DE-LU", "grid_load", at(h), v) for h, v in ((0, 1), (1, None), (3, 1), (4, 1), (5, 1), (6, 1))] + [("DE-LU", "day_ahead_price", at(7), 1)])
    # a row off the hour doesn't stand for the missing hour 2
    stored = stored.union(measurements(spark, [("DE-LU", "grid_load", at(2.5), 1)]))
    index = [(key, "DE-LU", "hour", T0, json.dumps({"timestamps": [ms(at(h)) for h in hours]})) for key, hours in (("410", (-9, 0, 4, 7)), ("411", (2,)))]
    index = spark.createDataFrame(index, "source_series_id string, region string, resolution string, fetched_at timestamp, index_json string")
    raw = spark.createDataFrame([("410", "DE-LU", "hour", ms(at(0)))] * 2, "source_series_id string, region string, resolution string, chunk_timestamp_ms long")
    got = chunk_refetch_plan(catalog(spark, ("grid_load", "410"), ("forecasted_grid_load", "411")), index, raw, stored).collect()
    assert {(r.source_series_id, r.chunk_timestamp_ms, r.expected_hours, r.missing_hours, r.null_hours, r.is_stored) for r in got} == {
        ("410", ms(at(0)), 4, 1, 1, True), ("410", ms(at(7)), 1, 1, 0, False), ("411", ms(at(2)), 6, 6, 0, False)}


def test_refetch_plan_counts_long_chunks_without_sorting_hours(spark):
    at = lambda h: T0 + timedelta(hours=h)
    gaps, nulls = {70, 127, 128, 200}, {63, 64, 191, 192}
    stored = measurements(spark, [("DE-LU", "grid_load", at(h), None if h in nulls else 1) for h in range(300) if h not in gaps])
    index = [("410", "DE-LU", "hour", T0, json.dumps({"timestamps": [ms(at(h)) for h in (-200, 0, 64, 128, 192.5)]}))]
    index = spark.createDataFrame(index, "source_series_id string, region string, resolution string, fetched_at timestamp, index_json string")
    raw = spark.createDataFrame([], "source_series_id string, region string, resolution string, chunk_timestamp_ms long")
    plan = chunk_refetch_plan(catalog(spark, ("grid_load", "410")), index, raw, stored)
    assert {(r.chunk_timestamp_ms, r.expected_hours, r.missing_hours, r.null_hours) for r in plan.collect()} == {
        (ms(at(0)), 64, 0, 1), (ms(at(64)), 64, 2, 1), (ms(at(128)), 65, 1, 2), (ms(at(192.5)), 107, 1, 0)}
    # only chunk starts are put in order: hours would have to be held by the task of their series
    assert sum(line.lstrip(" :+-").startswith("Window ") for line in plan._jdf.queryExecution().optimizedPlan().toString().splitlines()) == 1


def test_second_load_of_a_store_adds_nothing(spark, sf0001, tmp_path):
    first = {r.object_name: r for r in jobs.load_market_store_job(spark, sf0001, str(tmp_path), datetime(2025, 10, 1)).collect()}
    again = {r.object_name: r for r in jobs.load_market_store_job(spark, sf0001, str(tmp_path), datetime(2025, 10, 1)).collect()}
    assert len(first) == 13 and first["measurements"].rows_added > 0
    assert [again[t].rows_added for t in ("raw_imports", "measurements", "holidays")] == [0, 0, 0]
    assert {n: r.row_count for n, r in first.items()} == {n: r.row_count for n, r in again.items()}
    assert {n: r.column_count for n, r in first.items() if r.object_type == "view"} == {
        "measurement_quality_issues": 12, "missing_hourly_measurements": 6, "cleaned_measurements": 11, "hourly_market_features": 12,
        "hourly_calendar_features": 24, "hourly_system_features": 44, "hourly_negative_price_features": 44, "negative_price_event_hours": 46,
        "negative_price_events": 52, "yearly_negative_price_event_summary": 19}
