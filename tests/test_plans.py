"""Plan shape: scans are pruned, windows are partitioned, Python stays out of the hot path."""

import pytest

from gridlens import jobs

ANALYSIS_JOBS = [
    "hourly_system_features", "negative_price_events", "yearly_negative_price_event_summary",
    "negative_share_by_residual_load_decile", "residual_load_box_stats", "month_hour_matrix",
    "missing_hourly_measurements", "data_quality_report", "quarter_hour_negative_price_events",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSIS_JOBS)
def test_no_single_partition_work_and_no_python(spark, sf0001, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, sf0001))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_pivot_scan_reads_only_needed_columns(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(jobs.negative_hours_per_year_job(spark, sf0001))
    scan = [ln for ln in plan.splitlines() if "measurements.parquet" in ln][0]
    assert "ReadSchema: struct<series_name:string,region:string,resolution:string,observation_timestamp:timestamp,value" in scan
    assert "raw_import_id" not in scan and "source_url" not in scan
    for pushed in ("IsNotNull(resolution)", "IsNotNull(value)", "EqualTo(resolution,hour)", "EqualTo(series_name,day_ahead_price)"):
        assert pushed in scan.split("PushedFilters")[1]


def test_report_pivot_pruned_to_needed_series(spark, sf0001):
    plan = jobs.negative_hours_per_year_job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "= day_ahead_price)" in plan and "photovoltaics_generation" not in plan


@pytest.mark.parametrize("name", ["negative_hours_per_year", "negative_share_by_calendar_type", "approx_price_quantiles"])
def test_price_reports_scan_price_rows_only(spark, sf0001, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, sf0001))
    assert "EqualTo(series_name,day_ahead_price)" in plan
