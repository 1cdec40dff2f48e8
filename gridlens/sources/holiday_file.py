"""Reading and validating holiday files.

A holiday file is a CSV with a header.  Its columns are matched by name, in
any order; extra columns are ignored.  ``read_holiday_file`` reads it with
every column as text, and ``load_holidays`` types those text rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED_COLUMNS = ("holiday_date", "holiday_name", "region", "is_nationwide", "source")
# Accepted spellings of booleans, compared after trimming and lower-casing.
TRUE_WORDS = ("true", "t", "1", "yes", "y")
FALSE_WORDS = ("false", "f", "0", "no", "n")
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


class MissingColumnsError(ValueError):
    """The file lacks required columns."""


def read_holiday_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a holiday CSV with a header, every column as text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def require_columns(raw: DataFrame) -> None:
    """Fail naming the missing required columns in sorted order."""
    missing = sorted(set(REQUIRED_COLUMNS) - set(raw.columns))
    if missing:
        raise MissingColumnsError(f"Holiday file has missing columns: {', '.join(missing)}")


def strip(c: Column) -> Column:
    """Remove surrounding white space, tabs and other Unicode spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def parse_date(c: Column) -> Column:
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_boolean(c: Column) -> Column:
    word = F.lower(strip(c))
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def load_holidays(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed holiday rows: five named columns, dates parsed, text stripped, booleans parsed.

    Unparseable dates and booleans become null; rows are neither dropped nor
    merged here.  Columns named in ``keep`` are carried along unchanged.
    """
    require_columns(raw)
    return raw.select(
        *keep,
        parse_date(F.col("holiday_date")).alias("holiday_date"),
        strip(F.col("holiday_name")).alias("holiday_name"),
        F.upper(strip(F.col("region"))).alias("region"),
        parse_boolean(F.col("is_nationwide")).alias("is_nationwide"),
        F.col("source").cast("string").alias("source"),
    )


RULES = ("bad_date", "blank_name", "blank_region", "bad_boolean")


def rule_violations(raw: DataFrame) -> dict[str, Column]:
    """Per-row tests of the validation rules, on the raw text columns."""
    def blank(c: Column) -> Column:
        return c.isNull() | (strip(c) == "")

    return {
        "bad_date": parse_date(F.col("holiday_date")).isNull(),
        "blank_name": blank(F.col("holiday_name")),
        "blank_region": blank(F.col("region")),
        "bad_boolean": parse_boolean(F.col("is_nationwide")).isNull(),
    }


def validate_holidays(raw: DataFrame) -> DataFrame:
    """Rows breaking each validation rule, with ``no_rows`` for an empty file.

    One aggregation counts all rules; a row breaking two rules counts under both.
    """
    require_columns(raw)
    tests = rule_violations(raw)
    counts = raw.agg(
        *[F.count_if(t).alias(name) for name, t in tests.items()],
        F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("no_rows"),
    )
    return counts.unpivot([], [*RULES, "no_rows"], "rule", "bad_row_count").select(
        "rule", F.col("bad_row_count").cast("long"))


class InvalidHolidayFile(ValueError):
    """A strict load found rows breaking validation rules."""


def require_valid(raw: DataFrame) -> None:
    """Strict mode: refuse the file when any rule is broken, naming the counts."""
    broken = {r.rule: r.bad_row_count for r in validate_holidays(raw).collect() if r.bad_row_count}
    if broken:
        detail = ", ".join(f"{rule}: {n}" for rule, n in sorted(broken.items()))
        raise InvalidHolidayFile(f"Holiday file breaks validation rules ({detail})")
