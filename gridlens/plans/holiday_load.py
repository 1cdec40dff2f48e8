"""Holiday loads: upsert typed rows into the stored table, and calendar export.

Upserts apply file rows in file order, so the last row of a key sets the
flag and the source.  Only the years that occur in the file are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gridlens.operators.holidays import generate_holidays
from gridlens.plans.store import TableStore, append_unseen
from gridlens.session import ensure_checkpoint_dir
from gridlens.sources.chunks import natural_key_id
from gridlens.sources.holiday_file import (
    load_holidays, read_holiday_file, require_columns, require_valid, rule_violations,
)

HOLIDAY_KEY = ["holiday_date", "region", "holiday_name"]
HOLIDAY_COLUMNS = ["holiday_date", "holiday_name", "region", "is_nationwide", "source"]
CSV_HEADER = ["holiday_date", "holiday_name", "region", "is_nationwide", "source"]


def with_file_order(raw: DataFrame) -> DataFrame:
    """Attach the row's position in its file as ``file_order``.

    Parquet sources give the file path and row index; other sources fall back
    to the scan order of their partitions, which follows the file for one
    file.
    """
    try:
        meta = raw.select("*", F.col("_metadata.file_path").alias("_f"), F.col("_metadata.row_index").alias("_r"))
        meta.schema  # resolving the schema fails here when the source has no row index
    except AnalysisException:
        return raw.withColumn("file_order", F.struct(F.lit(""), F.monotonically_increasing_id()))
    return meta.withColumn("file_order", F.struct("_f", "_r")).drop("_f", "_r")


def upsert_holidays(store: TableStore, typed: DataFrame) -> tuple[DataFrame, int]:
    """Merge typed rows (with ``file_order``) into the stored holidays.

    Rows lacking a date, name, region or flag are skipped.  Returns the
    merged table and the number of input rows.
    """
    ensure_checkpoint_dir(store.spark)
    typed = typed.checkpoint(eager=True)
    n_input = typed.count()
    usable = typed.filter(
        F.col("holiday_date").isNotNull() & F.col("holiday_name").isNotNull() & (F.col("holiday_name") != "")
        & F.col("region").isNotNull() & (F.col("region") != "") & F.col("is_nationwide").isNotNull()
    )
    last = F.max(F.struct("file_order", "is_nationwide", "source")).alias("_last")
    newest = usable.groupBy(*HOLIDAY_KEY).agg(last).select(*HOLIDAY_KEY, "_last.is_nationwide", "_last.source")
    stored = store.read("holidays")
    kept_ids = stored.select(*HOLIDAY_KEY, "id")
    updates = newest.join(kept_ids, on=HOLIDAY_KEY, how="left").withColumn(
        "id", F.coalesce(F.col("id"), natural_key_id(*HOLIDAY_KEY)))
    updates = updates.select(*stored.columns).checkpoint()
    store.rewrite("holidays", updates, lambda rows: rows.join(updates.select(*HOLIDAY_KEY), on=HOLIDAY_KEY, how="left_anti").unionByName(updates))
    return store.read("holidays").select(*HOLIDAY_COLUMNS).checkpoint(), n_input


def ingest_holidays(store: TableStore, raw: DataFrame, strict: bool = False) -> tuple[DataFrame, int]:
    """Validate, type and upsert a holiday file read as text.

    Missing required columns fail the load.  Rows breaking a rule are
    written to the ``holiday_quarantine`` table with their first rule; the
    others are upserted.  With ``strict`` any broken rule refuses the whole
    file before anything is written.  Returns the resulting table and the
    number of file rows read.
    """
    require_columns(raw)
    if strict:
        require_valid(raw)
    ensure_checkpoint_dir(store.spark)
    ordered = with_file_order(raw).checkpoint(eager=True)
    tests = rule_violations(ordered)
    rule = F.lit(None).cast("string")
    for name in reversed(list(tests)):
        rule = F.when(tests[name], F.lit(name)).otherwise(rule)
    flagged = ordered.withColumn("rule", rule)
    append_unseen(store, "holiday_quarantine", flagged.filter(F.col("rule").isNotNull()).select(
        *[F.col(c).cast("string") for c in CSV_HEADER], "rule"))
    valid = flagged.filter(F.col("rule").isNull())
    table, _ = upsert_holidays(store, load_holidays(valid, keep=("file_order",)))
    return table, ordered.count()


def export_holidays_csv(calendar: DataFrame, path: str) -> None:
    """Write a calendar as CSV with a header, sorted by date, region and name."""
    calendar.select(
        F.date_format("holiday_date", "yyyy-MM-dd").alias("holiday_date"), "holiday_name", "region",
        F.when(F.col("is_nationwide"), F.lit("true")).otherwise(F.lit("false")).alias("is_nationwide"),
        F.lit(None).cast("string").alias("source"),
    ).orderBy("holiday_date", "region", "holiday_name").write.option("header", True).csv(path)


def build_holiday_calendar(spark: SparkSession, rules: DataFrame, path: str,
                           first_year: int = 2020, last_year: int = 2026) -> DataFrame:
    """Generate the calendar, export it as CSV and read it back through the file loader."""
    export_holidays_csv(generate_holidays(rules, first_year, last_year), path)
    return load_holidays(read_holiday_file(spark, path)).select(
        "holiday_date", "holiday_name", "region", "is_nationwide")
