"""Holiday calendars generated from rules.

A rule is either a fixed month/day or an offset from Western Easter Sunday,
valid for a range of years.  Rules are expanded per year with
``explode(sequence(...))`` over each rule's own valid years, so no join
against a year table is needed, and Easter is computed in column
arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_FIRST_YEAR = 2020
DEFAULT_LAST_YEAR = 2026


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` (anonymous Gregorian algorithm)."""
    a = year % 19
    b = F.floor(year / 100)
    c = year % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    n = h + l_ - 7 * m + 114
    return F.make_date(year.cast("int"), F.floor(n / 31).cast("int"), (n % 31 + 1).cast("int"))


def generate_holidays(rules: DataFrame, first_year: int = DEFAULT_FIRST_YEAR,
                      last_year: int = DEFAULT_LAST_YEAR) -> DataFrame:
    """Holidays of every country in the rules for an inclusive year range.

    Rules of one country falling on one date become one row: distinct names
    in binary order joined by ``"; "``, nationwide when any of them is.
    """
    lo = F.greatest(F.lit(first_year), F.col("valid_from_year"))
    hi = F.least(F.lit(last_year), F.coalesce(F.col("valid_to_year"), F.lit(last_year)))
    per_year = rules.filter(lo <= hi).withColumn("year", F.explode(F.sequence(lo, hi)))
    fixed = F.try_to_date(
        F.format_string("%04d-%02d-%02d", F.col("year"), F.col("month"), F.col("day")), "yyyy-MM-dd")
    moving = F.date_add(easter_sunday(F.col("year")), F.col("easter_offset_days"))
    dated = per_year.withColumn(
        "holiday_date",
        F.when(F.col("kind") == "fixed", fixed).when(F.col("kind") == "easter", moving),
    ).filter(F.col("holiday_date").isNotNull())
    return dated.groupBy("holiday_date", F.col("country").alias("region")).agg(
        F.array_join(F.array_sort(F.collect_set("holiday_name")), "; ").alias("holiday_name"),
        F.bool_or("is_nationwide").alias("is_nationwide"),
    ).select("holiday_date", "holiday_name", "region", "is_nationwide")
