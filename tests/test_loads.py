"""Loads into stored tables: idempotence, first write wins, resume, cascade, upserts."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from gridlens.functions import sizing
from gridlens.operators.holidays import generate_holidays
from gridlens.plans import holiday_load, ingest, maintenance
from gridlens.plans.store import TableStore
from gridlens.sources import chunks
from gridlens.sources.tables import Tables
from tests.builders import HOLIDAY_SCHEMA

KEY = ["source_system", "source_series_id", "region", "resolution", "observation_timestamp_ms"]
BASE = "https://chartdata.example.test/chart_data"
CATALOG = [("day_ahead_price", "Day ahead price", "market_price", "EUR/MWh", "4169", "DE-LU", "hour", True)]
CATALOG_COLUMNS = "series_name string, display_name string, category string, unit string, " \
                  "source_series_id string, region string, resolution string, active boolean"
PAYLOAD_COLUMNS = "source_url string, source_series_id string, region string, resolution string, " \
                  "chunk_timestamp_ms bigint, fetched_at timestamp, http_status int, payload string"
CHUNK = 1735513200000
H = 3_600_000


def _store(spark, tmp_path, **seeds):
    return TableStore(spark, str(tmp_path / "store"), seeds)


def _payload(spark, body, fetched_minute=0, chunk=CHUNK):
    url = f"{BASE}/4169/DE-LU/4169_DE-LU_hour_{chunk}.json"
    return spark.createDataFrame(
        [(url, "4169", "DE-LU", "hour", chunk, datetime(2025, 1, 2, 0, fetched_minute, tzinfo=timezone.utc), 200, body)],
        PAYLOAD_COLUMNS)


def test_ingest_twice_appends_nothing(spark, tmp_path, sf0001):
    t = Tables(spark, sf0001)
    store = _store(spark, tmp_path, raw_imports=t.raw_imports, measurements=t.measurements)
    first = ingest.ingest_series(store, t.series_catalog, t.chunk_index, t.chunk_payloads)
    assert first.agg(F.sum("measurement_row_count")).first()[0] > 0
    raw_after_first = store.read("raw_imports").count()
    again = ingest.ingest_series(store, t.series_catalog, t.chunk_index, t.chunk_payloads)
    assert again.agg(F.sum("measurement_row_count")).first()[0] == 0
    assert store.read("raw_imports").count() == raw_after_first
    keys = store.read("measurements").groupBy(*KEY).count()
    appended_keys = store.appended("measurements").select(*KEY)
    assert keys.join(appended_keys, KEY).filter("count > 1").count() == 0


def test_resume_after_stop_equals_uninterrupted(spark, tmp_path, sf0001):
    t = Tables(spark, sf0001)
    whole = _store(spark, tmp_path / "a", raw_imports=t.raw_imports, measurements=t.measurements)
    ingest.ingest_series(whole, t.series_catalog, t.chunk_index, t.chunk_payloads)
    resumed = _store(spark, tmp_path / "b", raw_imports=t.raw_imports, measurements=t.measurements)
    with pytest.raises(ingest.IngestStopped):
        ingest.ingest_series(resumed, t.series_catalog, t.chunk_index, t.chunk_payloads, waves=3, stop_after_waves=1)
    partial = resumed.appended("raw_imports").count()
    ingest.ingest_series(resumed, t.series_catalog, t.chunk_index, t.chunk_payloads, waves=3)
    cols = [*KEY, "value"]
    assert sorted(map(tuple, resumed.appended("measurements").select(*cols).collect())) == \
        sorted(map(tuple, whole.appended("measurements").select(*cols).collect()))
    raw_key = ["source_system", "source_series_id", "region", "resolution", "chunk_timestamp_ms"]
    assert resumed.appended("raw_imports").groupBy(*raw_key).count().filter("count > 1").count() == 0
    assert resumed.appended("raw_imports").count() == whole.appended("raw_imports").count() >= partial


def test_delete_cascades_children_first(spark, tmp_path, sf0001):
    t = Tables(spark, sf0001)
    store = _store(spark, tmp_path, raw_imports=t.raw_imports, measurements=t.measurements)
    deleted = maintenance.delete_raw_imports(store, "2025-10-27 00:00").collect()
    gone = {r.id for r in deleted}
    assert gone
    assert store.read("raw_imports").filter(F.col("id").isin(list(gone))).count() == 0
    assert store.read("measurements").filter(F.col("raw_import_id").isin(list(gone))).count() == 0
    before = t.measurements.count()
    assert store.read("measurements").count() == before - sum(r.measurement_rows_deleted for r in deleted)


def _holiday_csv(spark, rows):
    return spark.createDataFrame(rows, "holiday_date string, is_nationwide string, holiday_name string, "
                                       "region string, source string, note string")


def test_upsert_last_file_row_wins(spark, tmp_path):
    stored = spark.createDataFrame([(1, date(2020, 1, 1), "Old Name", "DE", True, "x")], HOLIDAY_SCHEMA)
    store = _store(spark, tmp_path, holidays=stored)
    raw = _holiday_csv(spark, [("2025-01-01", "true", "New Year", "DE", "a", None),
                               ("2025-01-01", "false", "New Year", "DE", None, None)])
    typed = holiday_load.load_holidays(holiday_load.with_file_order(raw), keep=("file_order",))
    table, n = holiday_load.upsert_holidays(store, typed)
    rows = {(r.holiday_date, r.holiday_name): (r.is_nationwide, r.source) for r in table.collect()}
    assert n == 2
    assert rows == {(date(2020, 1, 1), "Old Name"): (True, "x"), (date(2025, 1, 1), "New Year"): (False, None)}


def test_ingest_holidays_quarantines_and_is_idempotent(spark, tmp_path):
    # made-up file rows, two of them deliberately invalid
    raw = _holiday_csv(spark, [("2025-01-01", "yes", "  New Year\t", " de ", "a", "n"),
                               ("2025-02-30", "yes", "Bad Date", "DE", None, None),
                               ("2025-03-01", "maybe", "Bad Flag", "LU", None, None)])
    store = _store(spark, tmp_path)
    table, n = holiday_load.ingest_holidays(store, raw)
    assert n == 3
    assert [(r.holiday_name, r.region) for r in table.collect()] == [("New Year", "DE")]
    assert sorted(r.rule for r in store.read("holiday_quarantine").collect()) == ["bad_boolean", "bad_date"]
    again, _ = holiday_load.ingest_holidays(store, raw)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.collect()))


def test_calendar_export_round_trip(spark, tmp_path, sf0001):
    rules = Tables(spark, sf0001).holiday_rules
    path = str(tmp_path / "calendar")
    back = holiday_load.build_holiday_calendar(spark, rules, path)
    direct = generate_holidays(rules)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, direct.collect()))
    lines = [ln for f in sorted((tmp_path / "calendar").glob("part-*.csv")) for ln in f.read_text().splitlines()]
    assert lines[0] == "holiday_date,holiday_name,region,is_nationwide,source"
    body = [ln for ln in lines if not ln.startswith("holiday_date,")]
    assert body == sorted(body, key=lambda ln: (ln.split(",")[0], ln.split(",")[2], ln.split(",")[1]))


def test_easter_dates(spark):
    from gridlens.operators.holidays import easter_sunday
    years = spark.range(2020, 2027).select(F.col("id").cast("int").alias("y"))
    got = {r.y: r.e for r in years.select("y", easter_sunday(F.col("y")).alias("e")).collect()}
    assert got == {2020: date(2020, 4, 12), 2021: date(2021, 4, 4), 2022: date(2022, 4, 17),
                   2023: date(2023, 4, 9), 2024: date(2024, 3, 31), 2025: date(2025, 4, 20),
                   2026: date(2026, 4, 5)}


def test_strict_ingest_refuses_invalid_file(spark, tmp_path):
    # made-up file rows; the second is deliberately invalid
    raw = _holiday_csv(spark, [("2025-01-01", "yes", "New Year", "DE", None, None),
                               ("2025-01-02", "maybe", "Odd Day", "DE", None, None)])
    store = _store(spark, tmp_path)
    with pytest.raises(ValueError, match="bad_boolean: 1"):
        holiday_load.ingest_holidays(store, raw, strict=True)
    assert not store.exists("holidays")


def _files(tmp_path, name):
    return {str(p.relative_to(tmp_path)) for p in (tmp_path / "store" / name).rglob("part-*.parquet")}


def test_changes_write_only_touched_partitions_again(spark, tmp_path, sf0001):
    t = Tables(spark, sf0001)
    store = _store(spark, tmp_path, measurements=t.measurements, raw_imports=t.raw_imports)
    store.adopt("measurements")
    whole, before = sorted(map(tuple, store.read("measurements").select("id", "value").collect()), key=str), _files(tmp_path, "measurements")
    assert whole == sorted(((str(i), v) for i, v in t.measurements.select("id", "value").collect()), key=str)

    one = store.read("measurements").where("region = 'DE-LU'").orderBy("observation_timestamp_ms").limit(1).checkpoint()
    gone = one.first()
    store.rewrite("measurements", one, lambda rows: rows.where(F.col("region") != gone.region))
    changed = before - _files(tmp_path, "measurements")
    assert len({name.rsplit("/", 1)[0] for name in changed}) == 1 and "in_region=DE-LU" in next(iter(changed))
    assert len(_files(tmp_path, "measurements") & before) == len(before) - len(changed) > 0
    # all rows of the partition went, and nothing else
    month = F.floor(F.col("observation_timestamp_ms") / 2_629_746_000)
    same = (F.col("region") == gone.region) & (month == gone.observation_timestamp_ms // 2_629_746_000)
    left = sorted(((str(i), v) for i, v in t.measurements.where(~same).select("id", "value").collect()), key=str)
    assert sorted(map(tuple, store.read("measurements").select("id", "value").collect()), key=str) == left


def test_replaced_table_has_only_new_rows_and_shuffles_no_ids(spark, tmp_path, sf0001, monkeypatch):
    rows = Tables(spark, sf0001).measurements.drop("id")
    store, shuffled = _store(spark, tmp_path), []
    write = TableStore._write
    monkeypatch.setattr(TableStore, "_write", lambda self, name, rows, *rest: (shuffled.append(rows.columns), write(self, name, rows, *rest)))
    for part in (rows, rows.where("region = 'DE-LU'").limit(5).checkpoint()):
        store.replace("rebuilt_measurements", part, {"id": F.concat("region", F.lit("!"))})
        assert store.read("rebuilt_measurements").count() == part.count()
        assert "id" not in shuffled[-1]
    assert {r.id for r in store.read("rebuilt_measurements").collect()} == {"DE-LU!"}


def test_a_load_reads_only_the_months_of_its_batch(spark, tmp_path, sf0001):
    t = Tables(spark, sf0001)
    store = _store(spark, tmp_path, measurements=t.measurements)
    store.adopt("measurements")
    near = store.read("measurements", near=t.measurements.orderBy("observation_timestamp_ms").limit(3))
    assert len({file.split("in_month=")[1].split("/")[0] for file in near.inputFiles()}) == 1
    assert near.select("observation_timestamp_ms").distinct().count() <= 31 * 24


def test_a_load_compares_only_the_weeks_of_its_series(spark, tmp_path, sf0001, monkeypatch):
    t = Tables(spark, sf0001)
    store = _store(spark, tmp_path, measurements=t.measurements)
    batch = t.measurements.orderBy("observation_timestamp_ms", "source_series_id", "region", "resolution").limit(1)
    row = batch.first()
    near = ingest.stored_keys_near(store, batch).collect()
    assert {(r.source_series_id, r.region, r.resolution) for r in near} == {(row.source_series_id, row.region, row.resolution)}
    assert row.observation_timestamp_ms in {r.observation_timestamp_ms for r in near}
    # a batch of very many weeks is compared with all stored keys of its months
    monkeypatch.setattr(ingest, "BROADCAST_WEEKS", 0)
    assert ingest.stored_keys_near(store, batch).count() > len(near)


def _largest_task(rows):
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_a_longer_chunk_index_has_more_tasks_not_larger_ones(spark, sf0001, monkeypatch):
    index = Tables(spark, sf0001).chunk_index
    whole = chunks.chunk_index_entries(index).count()
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", whole // 40)
    entries = chunks.chunk_index_entries(index)
    assert entries.count() == whole
    assert _largest_task(entries) < whole / 10


def test_a_task_writes_few_measurements_however_many_share_a_month(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    rows = spark.range(4000).selectExpr(
        "id", "id as raw_import_id", "'s' as source_system", "cast(id % 40 as string) as source_series_id", "'day_ahead_price' as series_name",
        "'DE-LU' as region", "'hour' as resolution", "'EUR/MWh' as unit", f"{CHUNK} + (id div 40) * {H} as observation_timestamp_ms",
        "timestamp_millis(observation_timestamp_ms) as observation_timestamp", "cast(id as decimal(18,6)) as value")
    store = _store(spark, tmp_path, measurements=rows)
    store.adopt("measurements")
    task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    assert store.read("measurements").groupBy(task).count().agg(F.max("count")).first()[0] <= 400
    assert sorted(int(r.id) for r in store.read("measurements").select("id").collect()) == list(range(4000))


def test_resumed_load_equals_whole_one_with_overlapping_chunks_and_quarantines_once(spark, tmp_path, sf0001):
    t = Tables(spark, sf0001)
    # the same hours again under another chunk start, with other values
    again = t.chunk_payloads.withColumn("chunk_timestamp_ms", F.col("chunk_timestamp_ms") + 1).withColumn("payload", F.regexp_replace("payload", r",(\d)", ",1$1"))
    payloads = t.chunk_payloads.unionByName(again)
    starts = payloads.groupBy("source_series_id", "region", "resolution").agg(F.collect_set("chunk_timestamp_ms").alias("timestamps"))
    index = t.chunk_index.join(starts, ["source_series_id", "region", "resolution"]).withColumn("index_json", F.to_json(F.struct("timestamps"))).select(*t.chunk_index.columns)
    stores = [TableStore(spark, str(tmp_path / name), {}) for name in ("whole", "resumed")]
    ingest.ingest_series(stores[0], t.series_catalog, index, payloads)
    ingest.resume_ingest(stores[1], t.series_catalog, index, payloads, waves=3)
    values = [sorted((r.source_series_id, r.region, r.resolution, r.observation_timestamp_ms, str(r.value)) for r in s.read("measurements").collect()) for s in stores]
    assert values[0] and values[0] == values[1]
    bad = [s.read("payload_quarantine").count() for s in stores]
    assert bad[0] == bad[1] > 0
