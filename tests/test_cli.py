"""The command-line runner lists jobs and writes a job's result."""

from gridlens.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == available_jobs()
    assert "yearly_negative_price_event_summary" in listed and "ingest_series" in listed


def test_writes_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "result")
    assert main(["negative_hours_per_year", sf0001, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["region", "year", "negative_price_hours"]
    assert written.count() > 0
