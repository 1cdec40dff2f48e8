"""Runnable jobs: each takes a Spark session and a data set folder.

A data set folder holds the stored tables as ``<table>.parquet``.  Each job
reads what it needs and returns its result as a lazy DataFrame; jobs that
write tables do so under the session's shared work folder (see
``gridlens.session.work_root``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import events as ev
from gridlens.operators import features as ft
from gridlens.operators import holidays as hol
from gridlens.operators import planning
from gridlens.operators import quality as q
from gridlens.operators import quarter_hours as qh
from gridlens.operators import reports as rp
from gridlens.plans import holiday_load, ingest, maintenance, market_store, report_suite, revisions, views
from gridlens.plans.store import TableStore
from gridlens.session import new_run_dir
from gridlens.settings import DEFAULT_SETTINGS
from gridlens.sources import chunks, holiday_file, payloads, period
from gridlens.sources.catalog import active_series
from gridlens.sources.tables import Tables


def _system(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ft.hourly_system_features(t.measurements, t.holidays, DEFAULT_SETTINGS)


def _priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of the hours with a price, from price rows alone."""
    t = Tables(spark, tables_dir)
    return ft.hourly_system_features(t.measurements.filter("series_name = 'day_ahead_price'"), t.holidays, DEFAULT_SETTINGS)


def _priced_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.negative_price_hours(_priced(spark, tables_dir), DEFAULT_SETTINGS)


def _priced_event_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.negative_price_event_hours(_priced_negative(spark, tables_dir).select(*ev.PRICE_COLUMNS), DEFAULT_SETTINGS)


def _negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.negative_price_hours(_system(spark, tables_dir), DEFAULT_SETTINGS)


def _event_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.negative_price_event_hours(_negative(spark, tables_dir), DEFAULT_SETTINGS)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.negative_price_events(_priced_event_hours(spark, tables_dir))


# Hourly features ----------------------------------------------------------

def cleaned_measurements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored measurements with a value; repeats, negatives and orphans stay."""
    return ft.cleaned_measurements(Tables(spark, tables_dir).measurements)


def hourly_market_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine market series of every region pivoted to one row per hour."""
    return ft.hourly_market_features(Tables(spark, tables_dir).measurements)


def calendar_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide hourly rows with Berlin local time and calendar attributes."""
    return ft.calendar_features(hourly_market_features_job(spark, tables_dir))


def holiday_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per DE or LU holiday date: nationwide flag and joined names."""
    return ft.holiday_flags(Tables(spark, tables_dir).holidays)


def hourly_calendar_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar rows with the DE-LU holiday flags of their local date."""
    return ft.hourly_calendar_features(calendar_features_job(spark, tables_dir),
                                       holiday_flags_job(spark, tables_dir))


def residual_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind, wind-plus-solar and residual load per hour, actual and forecast."""
    return ft.residual_load(hourly_market_features_job(spark, tables_dir)).select(
        *ft.KEY, *ft.RESIDUAL_COLUMNS)


def renewable_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind-plus-solar to load ratio and solar and wind shares per hour."""
    wide = ft.residual_load(hourly_market_features_job(spark, tables_dir))
    return ft.renewable_shares(wide).select(*ft.KEY, *ft.SHARE_COLUMNS)


def hourly_system_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 44-column hourly feature row every report starts from."""
    return _system(spark, tables_dir)


def hourly_negative_price_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly feature rows priced strictly below zero."""
    return _negative(spark, tables_dir)


# Events --------------------------------------------------------------------

def assign_event_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event number of every negative-price hour."""
    return ev.assign_event_ids(_priced_negative(spark, tables_dir).select(*ev.PRICE_COLUMNS))


def negative_price_event_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-price hours with event number and position in the event."""
    return _priced_event_hours(spark, tables_dir).select(
        *ev.ZONE, "observation_timestamp", "event_id", "event_hour_index", "day_ahead_price")


def negative_price_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per negative-price event: bounds, duration, calendar, flags, prices."""
    return _events(spark, tables_dir)


def event_system_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event, mean load, wind, solar, residual load and shares."""
    return ev.event_system_state(_event_hours(spark, tables_dir))


def event_forecast_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event, forecast bias, mean absolute and largest absolute error."""
    return ev.event_forecast_errors(_event_hours(spark, tables_dir))


def yearly_negative_price_event_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and start year: event counts, durations, prices, conditions."""
    return ev.yearly_negative_price_event_summary(ev.event_table(_event_hours(spark, tables_dir)))


def quarter_hour_negative_price_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events on the quarter-hour price series, scaled by the 15-minute step."""
    return ev.quarter_hour_negative_price_events(Tables(spark, tables_dir).measurements)


# Reports -------------------------------------------------------------------

def negative_hours_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-price hours per region and local year, zero allowed."""
    return rp.negative_hours_per_year(_priced(spark, tables_dir))


def negative_hours_by_month_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-price hours per region, local month and hour."""
    return rp.negative_hours_by_month_hour(_priced_negative(spark, tables_dir))


def month_hour_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-price hours as a zero-filled 12 x 24 matrix per region."""
    return rp.month_hour_matrix(_system(spark, tables_dir))


def negative_share_by_calendar_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-price share among holiday, weekend and weekday hours."""
    return rp.negative_share_by_calendar_type(_priced(spark, tables_dir))


def residual_load_by_price_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with known price and forecast residual load, by price sign."""
    return rp.residual_load_by_price_group(_system(spark, tables_dir))


def residual_load_box_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of forecast residual load per price group."""
    return rp.residual_load_box_stats(rp.residual_load_by_price_group(_system(spark, tables_dir)))


def negative_share_by_residual_load_decile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-price share in exact equal-count residual-load deciles."""
    return rp.negative_share_by_residual_load_decile(_system(spark, tables_dir))


def wind_solar_share_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean forecast solar and wind share in negative hours, long form."""
    return rp.wind_solar_share_by_year(_negative(spark, tables_dir))


def hours_and_events_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative hours by own year beside events by start year, long form."""
    return rp.hours_and_events_by_year(_priced_event_hours(spark, tables_dir))


def event_duration_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of events per duration."""
    return rp.event_duration_distribution(_events(spark, tables_dir))


def yearly_event_duration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event count and median duration per region and start year."""
    return rp.yearly_event_duration(_events(spark, tables_dir))


def event_holiday_weekend_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and their mean duration by whether they touch a weekend or a holiday."""
    return rp.event_holiday_weekend_mix(_events(spark, tables_dir))


def duration_vs_price_integral_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event: start year, duration, absolute price integral."""
    return rp.duration_vs_price_integral(_events(spark, tables_dir))


def usable_events_by_runtime_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flexible-load screening: events at least 1, 2, 4 or 6 hours long."""
    return rp.usable_events_by_runtime(_events(spark, tables_dir))


def approx_price_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based price percentiles per region and year."""
    return rp.approx_price_quantiles(_priced(spark, tables_dir))


def approx_residual_load_deciles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based residual-load decile bounds with shares between them."""
    return rp.approx_residual_load_deciles(_system(spark, tables_dir))


def negative_price_zone_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top regions per year by negative-hour share, with event counts."""
    return rp.negative_price_zone_ranking(_priced(spark, tables_dir))


# Quality -------------------------------------------------------------------

def measurement_quality_issues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows labelled missing value, negative generation or load."""
    return q.measurement_quality_issues(Tables(spark, tables_dir).measurements)


def missing_hourly_measurements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected series-hours without a stored row."""
    return q.missing_hourly_measurements(Tables(spark, tables_dir).measurements)


def data_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored series: rows, nulls, flagged, missing hours, duplicates, orphans."""
    t = Tables(spark, tables_dir)
    return q.data_quality_report(t.measurements, t.raw_imports)


def check_constraints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the declared table constraints, one row per check."""
    t = Tables(spark, tables_dir)
    return q.check_constraints(t.raw_imports, t.measurements, t.holidays)


# Sources -------------------------------------------------------------------

# Period used by the period jobs: it starts at an ambiguous autumn wall time
# and ends at a nonexistent spring one, both read as Berlin local time.
PERIOD_START = "2025-10-26 02:30"
PERIOD_END = "2026-03-29 02:30"


def active_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The series to load: active catalog rows."""
    return active_series(Tables(spark, tables_dir).series_catalog)


def chunk_index_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk starts of the latest index fetch of every series."""
    return chunks.chunk_index_entries(Tables(spark, tables_dir).chunk_index)


def select_chunks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks that may hold hours of the job's period."""
    entries = chunks.chunk_index_entries(Tables(spark, tables_dir).chunk_index)
    return chunks.select_chunks(entries, PERIOD_START, PERIOD_END)


def latest_chunk_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest fetched payload of every chunk."""
    return chunks.latest_chunk_payloads(Tables(spark, tables_dir).chunk_payloads)


def raw_import_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest payloads wrapped as raw chunk records."""
    t = Tables(spark, tables_dir)
    return chunks.raw_import_records(chunks.latest_chunk_payloads(t.chunk_payloads), t.series_catalog)


def extract_measurements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement rows of every fetched payload; payloads without a series are reported."""
    t = Tables(spark, tables_dir)
    store = TableStore(spark, new_run_dir(spark, "extract_measurements"))
    store.append("payload_quarantine", payloads.payloads_without_series(t.chunk_payloads))
    return payloads.extract_measurements(t.chunk_payloads, t.series_catalog)


def validate_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched payloads that cannot be loaded, with their first issue."""
    return payloads.validate_payloads(Tables(spark, tables_dir).chunk_payloads)


def filter_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored measurements of the job's period, bounds inclusive."""
    return period.filter_period(Tables(spark, tables_dir).measurements, PERIOD_START, PERIOD_END)


def load_holidays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holiday file typed: dates, stripped text, booleans."""
    return holiday_file.load_holidays(Tables(spark, tables_dir).holiday_csv)


def validate_holidays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday file rows breaking each validation rule."""
    return holiday_file.validate_holidays(Tables(spark, tables_dir).holiday_csv)


def generate_holidays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DE and LU holidays for 2020-2026 from the rule table."""
    return hol.generate_holidays(Tables(spark, tables_dir).holiday_rules)


# Loads and maintenance -----------------------------------------------------

def _store(spark: SparkSession, tables_dir: str, purpose: str, *names: str) -> TableStore:
    t = Tables(spark, tables_dir)
    return TableStore(spark, new_run_dir(spark, purpose), {n: getattr(t, n) for n in names})


def insert_raw_imports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new chunk records to a run store seeded with the stored tables; one outcome per chunk."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, "insert_raw_imports", "raw_imports")
    records = chunks.raw_import_records(chunks.latest_chunk_payloads(t.chunk_payloads), t.series_catalog)
    return ingest.insert_raw_imports(store, records)


def insert_measurements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new measurements of every fetched payload; the appended rows."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, "insert_measurements", "measurements")
    return ingest.insert_measurements(store, payloads.explode_payloads(t.chunk_payloads, t.series_catalog), rows=payloads.most_pairs(t.chunk_payloads))


def ingest_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every active series into a run store seeded with the stored tables; counts per series."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, "ingest_series", "raw_imports", "measurements")
    return ingest.ingest_series(store, t.series_catalog, t.chunk_index, t.chunk_payloads)


def resume_ingest_after_stop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A load stopped after one wave and run again; the rows both appended."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, "resume_ingest", "raw_imports", "measurements")
    return ingest.resume_ingest(store, t.series_catalog, t.chunk_index, t.chunk_payloads)


def upsert_holidays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the holiday file into a run store seeded with the stored holidays."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, "upsert_holidays", "holidays")
    typed = holiday_file.load_holidays(holiday_load.with_file_order(t.holiday_csv), keep=("file_order",))
    return holiday_load.upsert_holidays(store, typed)[0]


def ingest_holidays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, quarantine and upsert the holiday file; the resulting table."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, "ingest_holidays", "holidays")
    return holiday_load.ingest_holidays(store, t.holiday_csv)[0]


def build_holiday_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate, export as CSV and read back the 2020-2026 calendar."""
    path = new_run_dir(spark, "holiday_calendar") + "/holidays_csv"
    calendar = holiday_load.build_holiday_calendar(spark, Tables(spark, tables_dir).holiday_rules, path)
    return calendar.orderBy("holiday_date", "region", "holiday_name")


# Deleting chunks that start before this local time (and their measurements).
DELETE_CUTOFF = "2025-10-27 00:00"


def delete_raw_imports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete chunk records before the cutoff with their measurements."""
    store = _store(spark, tables_dir, "delete_raw_imports", "raw_imports", "measurements")
    out = maintenance.delete_raw_imports(store, DELETE_CUTOFF)
    return out.select(F.col("id").cast("long").alias("id"), *[c for c in out.columns if c != "id"])


def publish_analysis_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the ten views for SQL; their row counts."""
    t = Tables(spark, tables_dir)
    views.publish_analysis_views(
        spark, {"raw_imports": t.raw_imports, "measurements": t.measurements, "holidays": t.holidays})
    return views.view_row_counts(spark)


def negative_price_report_suite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write shared features, events and all thirteen reports; rows per report."""
    t = Tables(spark, tables_dir)
    return report_suite.run_report_suite(spark, t.measurements, t.holidays,
                                         new_run_dir(spark, "report_suite"))


# Streaming -----------------------------------------------------------------

def live_negative_price_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run live event detection over the stored measurements read as a stream.

    The stream's events are kept in a run folder and read back once it has
    processed everything available.
    """
    from gridlens.sources.tables import table_path
    from gridlens.streaming import read_parquet_stream
    from gridlens.streaming.live_events import read_live_events, start_live_events

    run = new_run_dir(spark, "live_negative_price_events")
    schema = Tables(spark, tables_dir).measurements.schema
    stream = read_parquet_stream(spark, table_path(tables_dir, "measurements"), schema)
    start_live_events(stream, run).awaitTermination()
    return read_live_events(spark, run)


def negative_price_depth_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and lowest negative price per region, local month and hour."""
    return rp.negative_price_depth_by_hour(_priced_negative(spark, tables_dir))


def forecast_error_by_price_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast bias and MAE in negative versus non-negative price hours."""
    return rp.forecast_error_by_price_group(_system(spark, tables_dir))


def cheapest_run_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, local day and runtime, the cheapest consecutive hours to run in."""
    return planning.cheapest_run_windows(_priced(spark, tables_dir).where("day_ahead_price is not null"))


def negative_price_hour_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of a negative price for the last quarter of the stored time."""
    return planning.negative_price_forecast(_system(spark, tables_dir))


def quarter_hour_event_system_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, wind, solar and residual load during quarter-hour negative-price events."""
    t = Tables(spark, tables_dir)
    return qh.quarter_hour_event_system_state(t.measurements, t.quarter_hour_measurements)


def hourly_index_comparability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far hourly prices hide or overstate negative quarter-hour prices."""
    t = Tables(spark, tables_dir)
    return qh.hourly_index_comparability(t.measurements, t.quarter_hour_measurements)


def apply_measurement_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring a run store of the stored measurements up to date; one row per changed id."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, "apply_measurement_revisions", "measurements")
    changes = revisions.apply_measurement_revisions(store, t.chunk_payloads, t.series_catalog)
    return changes.withColumn("id", F.col("id").cast("long"))


def rebuild_measurements_from_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the measurements from the stored payloads, into a run store."""
    store = _store(spark, tables_dir, "rebuild_measurements", "raw_imports", "measurements")
    return revisions.rebuild_measurements(store).withColumn("raw_import_id", F.col("raw_import_id").cast("long"))


def chunk_refetch_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks worth fetching because stored hours are missing or null."""
    t = Tables(spark, tables_dir)
    return revisions.chunk_refetch_plan(t.series_catalog, t.chunk_index, t.raw_imports, t.measurements)


def load_market_store_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                          start: str | None = None, end: str | None = None) -> DataFrame:
    """Load holidays and a period of all series into a store folder (a new one by default) and publish its views."""
    t = Tables(spark, tables_dir)
    seeds = {name: getattr(t, name) for name in ("raw_imports", "measurements", "holidays")}
    store = TableStore(spark, store_dir or new_run_dir(spark, "market_store"), seeds)
    return market_store.load_market_store(store, t.holiday_csv, t.series_catalog, t.chunk_index, t.chunk_payloads, start, end)
