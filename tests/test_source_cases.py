"""Chunk, payload, period and holiday-file behaviour on small hand-built inputs."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from gridlens.functions.timecols import to_utc_instant
from gridlens.sources import chunks, holiday_file, period
from tests.builders import measurements, utc

BASE = "https://chartdata.example.test/chart_data"
CATALOG_COLUMNS = "series_name string, display_name string, category string, unit string, " \
                  "source_series_id string, region string, resolution string, active boolean"


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame(
        [("day_ahead_price", "Day ahead price", "market_price", "EUR/MWh", "4169", "DE-LU", "hour", True),
         ("day_ahead_price", "Day ahead price", "market_price", "EUR/MWh", "4169", "DE-LU", "hour", True)],
        CATALOG_COLUMNS)


def payload_rows(spark, bodies):
    rows = [(f"{BASE}/4169/DE-LU/4169_DE-LU_hour_{1735513200000 + i}.json", "4169", "DE-LU", "hour",
             1735513200000 + i, datetime(2025, 1, 2, 0, 0, i, tzinfo=timezone.utc), 200, body)
            for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "source_url string, source_series_id string, region string, "
                                       "resolution string, chunk_timestamp_ms bigint, fetched_at timestamp, "
                                       "http_status int, payload string")


def test_index_and_payload_urls():
    assert chunks.index_url(BASE, "4169", "DE-LU", "hour") == f"{BASE}/4169/DE-LU/index_hour.json"
    assert chunks.payload_url(BASE, "4169", "DE-LU", "hour", 1735689600000) == \
        f"{BASE}/4169/DE-LU/4169_DE-LU_hour_1735689600000.json"


def test_naive_bound_is_berlin_time():
    assert to_utc_instant("2025-01-01 01:00", "Europe/Berlin") == utc(2025, 1, 1, 0, 0)
    assert to_utc_instant("2024-10-27 02:30", "Europe/Berlin") == utc(2024, 10, 27, 0, 30)
    assert to_utc_instant("2024-03-31 02:30", "Europe/Berlin") == utc(2024, 3, 31, 1, 30)


def _entries(spark, starts):
    return spark.createDataFrame([("4169", "DE-LU", "hour", s) for s in starts],
                                 "source_series_id string, region string, resolution string, chunk_timestamp_ms bigint")


JAN1, JAN8, JAN15 = (int(utc(2025, 1, d).timestamp() * 1000) for d in (1, 8, 15))


def _selected(df):
    return sorted(r.chunk_timestamp_ms for r in df.collect())


def test_select_chunks_overlapping_period(spark):
    entries = _entries(spark, [JAN15, JAN1, JAN8])
    got = chunks.select_chunks(entries, datetime(2025, 1, 3, tzinfo=timezone.utc),
                               datetime(2025, 1, 10, tzinfo=timezone.utc))
    assert _selected(got) == [JAN1, JAN8]


def test_select_chunks_successor_at_start_and_open_last_chunk(spark):
    entries = _entries(spark, [JAN1, JAN8, JAN15])
    assert _selected(chunks.select_chunks(entries, utc(2025, 1, 8))) == [JAN8, JAN15]
    assert _selected(chunks.select_chunks(entries, utc(2025, 3, 1))) == [JAN15]


def test_select_chunks_rejects_end_before_start(spark):
    with pytest.raises(ValueError):
        chunks.select_chunks(_entries(spark, [JAN1]), utc(2025, 1, 8), utc(2025, 1, 1))


def test_chunk_index_takes_latest_fetch_and_merges_ties(spark):
    rows = [
        ("4169", "DE-LU", "hour", datetime(2025, 1, 1, tzinfo=timezone.utc), '{"timestamps":[1,2]}'),
        ("4169", "DE-LU", "hour", datetime(2025, 2, 1, tzinfo=timezone.utc), '{"timestamps":[5,3,3]}'),
        ("4169", "DE-LU", "hour", datetime(2025, 2, 1, tzinfo=timezone.utc), '{"timestamps":[4]}'),
        ("410", "DE-LU", "hour", datetime(2025, 2, 1, tzinfo=timezone.utc), '{"other":[4]}'),
        ("411", "DE-LU", "hour", datetime(2025, 2, 1, tzinfo=timezone.utc), '{"timestamps":[]}'),
    ]
    index = spark.createDataFrame(rows, "source_series_id string, region string, resolution string, "
                                        "fetched_at timestamp, index_json string")
    got = chunks.chunk_index_entries(index).collect()
    assert sorted((r.source_series_id, r.chunk_timestamp_ms) for r in got) == [("4169", 3), ("4169", 4), ("4169", 5)]


def test_period_bounds_are_inclusive(spark):
    rows = [("DE-LU", "day_ahead_price", utc(2024, 12, 31, 23), 10), ("DE-LU", "day_ahead_price", utc(2025, 1, 1, 0), 20),
            ("DE-LU", "day_ahead_price", utc(2025, 1, 1, 1), 30), ("DE-LU", "day_ahead_price", utc(2025, 1, 1, 2), 40)]
    got = period.filter_period(measurements(spark, rows), utc(2025, 1, 1, 0), utc(2025, 1, 1, 1))
    assert sorted(float(r.value) for r in got.collect()) == [20.0, 30.0]
    assert "id" not in got.columns


def _csv(spark, rows, columns="holiday_date string, holiday_name string, region string, is_nationwide string, source string"):
    return spark.createDataFrame(rows, columns)


def test_boolean_spellings(spark):
    words = ["true", "yes", "1", " TRUE ", "Y", "t", "false", "no", "0", "F", " n", "maybe", None]
    df = _csv(spark, [("2025-01-01", "x", "DE", w, None) for w in words])
    got = [r.is_nationwide for r in holiday_file.load_holidays(df).collect()]
    assert got == [True] * 6 + [False] * 5 + [None, None]


def test_load_parses_dates_and_strips_text(spark):
    df = _csv(spark, [("2025-01-01", "  New Year\t", " de ", "true", None), ("31.12.2025", "x", "LU", "1", "s"),
                      ("2024-02-30", "y", "LU", "1", "s")])
    got = holiday_file.load_holidays(df).collect()
    assert got[0].holiday_date == date(2025, 1, 1) and got[0].holiday_name == "New Year"
    assert got[0].region == "DE" and got[0].is_nationwide is True
    assert got[1].holiday_date is None and got[2].holiday_date is None


def test_columns_matched_by_name(spark):
    canonical = _csv(spark, [("2025-01-01", "New Year", "DE", "true", "s")])
    shuffled = spark.createDataFrame([("s", "true", "extra", "DE", "New Year", "2025-01-01")],
                                     "source string, is_nationwide string, note string, region string, "
                                     "holiday_name string, holiday_date string")
    assert holiday_file.load_holidays(canonical).collect() == holiday_file.load_holidays(shuffled).collect()


def test_missing_columns_fail(spark):
    df = spark.createDataFrame([("2025-01-01", "x")], "holiday_date string, holiday_name string")
    with pytest.raises(ValueError, match="missing columns: is_nationwide, region, source"):
        holiday_file.load_holidays(df)


def test_validate_counts_each_rule(spark):
    df = _csv(spark, [("2025-13-01", " ", "DE", "maybe", None), ("2025-01-01", "x", "", "yes", None),
                      ("2025-01-01", None, None, None, None)])
    got = {r.rule: r.bad_row_count for r in holiday_file.validate_holidays(df).collect()}
    assert got == {"bad_date": 1, "blank_name": 2, "blank_region": 2, "bad_boolean": 2, "no_rows": 0}
    empty = holiday_file.validate_holidays(df.limit(0))
    assert {r.rule: r.bad_row_count for r in empty.collect()}["no_rows"] == 1


def test_read_holiday_file_round_trip(spark, tmp_path):
    path = tmp_path / "h.csv"
    path.write_text("note,is_nationwide,holiday_name,region,source,holiday_date\n"
                    "a,yes,  Christmas\t,de,,2025-12-25\n")
    got = holiday_file.load_holidays(holiday_file.read_holiday_file(spark, str(path))).collect()
    assert [(r.holiday_date, r.holiday_name, r.region, r.is_nationwide, r.source) for r in got] == \
        [(date(2025, 12, 25), "Christmas", "DE", True, None)]


def test_filter_pushes_to_scan(spark, sf0001):
    df = period.filter_period(spark.read.parquet(f"{sf0001}/measurements.parquet"), "2025-10-26 02:30")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(observation_timestamp), GreaterThanOrEqual(observation_timestamp" in plan


def test_latest_fetch_wins_over_a_better_labelled_older_one(spark):
    older = payload_rows(spark, ["old", "new"]).withColumn("chunk_timestamp_ms", F.lit(1735513200000))
    got = chunks.latest_chunk_payloads(older).collect()
    assert [r.payload for r in got] == ["new"]


def test_failed_requests_are_tried_again_without_the_others(spark, tmp_path):
    """The pages are files made for the test; one appears only after the first load."""
    from gridlens.sources.http import fetch_missing

    there, late = tmp_path / "there.json", tmp_path / "late.json"
    there.write_text("first")
    pages = spark.createDataFrame([(there.as_uri(),), (late.as_uri(),)], "source_url string")
    load = lambda: {r.source_url: r.body for r in fetch_missing(pages, str(tmp_path / "landed")).collect()}
    assert load() == {there.as_uri(): "first", late.as_uri(): None}
    there.write_text("changed")
    late.write_text("second")
    assert load() == {there.as_uri(): "first", late.as_uri(): "second"}
    asked = [r.source_url for r in spark.read.parquet(str(tmp_path / "landed")).collect()]
    assert asked.count(there.as_uri()) == 1 and asked.count(late.as_uri()) == 3
