"""Stored tables as plain Parquet folders, partitioned so that a change touches few files.

Market tables are partitioned by region and month, holidays by year.  Loads append; a
revision or a delete reads the partitions that hold affected rows, and Spark's dynamic
partition overwrite replaces exactly those from a checkpointed result.  A job that dies
before its commit leaves the table as it was and can be run again.

A store may have read-only seeds, existing tables whose rows come before its own.  One
writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.sizing import broadcast_if_small, deal_in_order
from gridlens.schemas import STORE_SCHEMAS, conform
from gridlens.session import ensure_checkpoint_dir

#: A mean month of the Gregorian calendar; month numbers count these from 1970, in any time zone.
MONTH_MS = 2_629_746_000


#: The time that loads compare a batch by.
TIMES = {"measurements": "observation_timestamp_ms", "rebuilt_measurements": "observation_timestamp_ms", "raw_imports": "chunk_timestamp_ms"}

MEASUREMENT_TABLES = ("measurements", "rebuilt_measurements")


def _market(time: str) -> dict[str, str]:
    return {"in_month": f"cast(floor({time} / {MONTH_MS}) as int)", "in_region": "region"}


#: Partition columns of each table and what they follow from.
PARTITIONS = {
    **{name: _market(time) for name, time in TIMES.items()},
    "holidays": {"in_year": "year(holiday_date)"},
    "series_loads": {"in_resolution": "resolution"},
    "payload_quarantine": {"in_month": f"cast(floor(chunk_timestamp_ms / {MONTH_MS}) as int)"},
    "holiday_quarantine": {"in_rule": "rule"},
}
#: False in the one row that marks a rewritten partition, so that it exists even without other rows.
IS_ROW = "is_row"


class TableStore:
    """Partitioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})

    def exists(self, name: str, file: str = "") -> bool:
        """Whether anything was written to a table."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/{file}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def _own(self, name: str) -> DataFrame:
        """The rows written to a table, with their partition columns."""
        kinds = {"in_month": "int", "in_year": "int"}
        parts = ", ".join(f"{column} {kinds.get(column, 'string')}" for column in PARTITIONS[name])
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORE_SCHEMAS[name].fields)
        schema = f"{fields}, {IS_ROW} boolean, {parts}"
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}").where(IS_ROW)

    def appended(self, name: str) -> DataFrame:
        """The rows written to a table, without its seed."""
        return conform(self._own(name), STORE_SCHEMAS[name])

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """The current content; with ``near`` only that of the months in which rows of ``near`` lie."""
        own, seed = self._own(name), self.seeds.get(name)
        if near is not None:
            month = F.expr(PARTITIONS[name]["in_month"])
            months = [r[0] for r in near.select(month).distinct().collect() if r[0] is not None]
            own = own.where(F.col("in_month").isin(months))
            if seed is not None:  # its files know only the time itself
                time = F.col(TIMES[name])
                seed = seed.where((time >= min(months) * MONTH_MS) & (time < (max(months) + 1) * MONTH_MS) & month.isin(months)) if months else seed.limit(0)
        own = conform(own, STORE_SCHEMAS[name])
        return own if seed is None else conform(seed, STORE_SCHEMAS[name]).unionByName(own)

    def _write(self, name: str, rows: DataFrame, mode: str, late: dict[str, Column] | None = None) -> None:
        """Write rows; ``late`` columns are computed after the shuffle.  Zstandard halves hexadecimal ids.

        Each task sorts its rows by partition.  Measurements take many times their packed
        size in memory, so they are dealt out by their number; other rows by their size.
        """
        parts = list(PARTITIONS[name])
        dealt = deal_in_order(rows, *parts, TIMES[name]) if name in MEASUREMENT_TABLES else rows.hint("rebalance", *parts)
        placed = dealt.withColumns(late or {})
        placed.write.mode(mode).option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy(*parts).parquet(f"{self.root}/{name}")

    def _placed(self, name: str, rows: DataFrame) -> DataFrame:
        return conform(rows, STORE_SCHEMAS[name]).withColumns({IS_ROW: F.lit(True)} | {column: F.expr(rule) for column, rule in PARTITIONS[name].items()})

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a table."""
        self._write(name, self._placed(name, rows), "append")

    def adopt(self, name: str) -> None:
        """Copy a table's seed into the store, once, so that its rows can be changed.

        A copy that was stopped is made again by the next call.
        """
        if name in self.seeds and not self.exists("adopted", f"{name}/_SUCCESS"):
            # of all writes only appends leave Spark's mark of success: without it there are no rows yet
            rows = self.read(name).checkpoint() if self.exists(name, "_SUCCESS") else self.seeds[name]
            self._write(name, self._placed(name, rows), "overwrite")
            self.spark.range(0).write.mode("append").parquet(f"{self.root}/adopted/{name}")
        self.seeds.pop(name, None)

    def replace(self, name: str, rows: DataFrame, late: dict[str, Column]) -> None:
        """Replace a table's whole content by ``rows``, which must not be read from it.

        ``late`` gives columns that follow from others; being computed as the rows are
        written, they are not shuffled.
        """
        self.seeds.pop(name, None)
        marks = self._own(name).select(*PARTITIONS[name]).distinct().withColumn(IS_ROW, F.lit(False)).checkpoint()
        placed = self._placed(name, rows.withColumns({column: F.lit(None) for column in late})).drop(*late)
        self._write(name, placed.unionByName(marks, allowMissingColumns=True), "overwrite", late)

    def rewrite(self, name: str, affected: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the partitions that ``affected`` rows belong to by what ``change`` makes of their rows.

        ``affected`` has the columns that the partition columns follow from.  What
        ``change`` returns must belong to the same partitions.
        """
        ensure_checkpoint_dir(self.spark)
        self.adopt(name)
        parts = list(PARTITIONS[name])
        places = affected.select(*[F.expr(rule).alias(column) for column, rule in PARTITIONS[name].items()]).distinct().checkpoint()
        own = self._own(name)
        firsts = [r[0] for r in places.select(parts[0]).distinct().collect()]
        near = own.where(F.col(parts[0]).isin([v for v in firsts if v is not None]) | (F.col(parts[0]).isNull() if None in firsts else F.lit(False)))
        here = [near[column].eqNullSafe(places[column]) for column in parts]
        stored = near.join(broadcast_if_small(places), here, "left_semi")
        rows = self._placed(name, change(conform(stored, STORE_SCHEMAS[name])))
        marks = places.withColumn(IS_ROW, F.lit(False))
        self._write(name, rows.unionByName(marks, allowMissingColumns=True).checkpoint(), "overwrite")


def append_unseen(store: TableStore, name: str, rows: DataFrame) -> None:
    """Append the rows that the table does not hold yet, so that a repeated load adds none."""
    stored = store.read(name)
    same = [rows[c].eqNullSafe(stored[c]) for c in rows.columns]
    store.append(name, rows.join(stored, same, "left_anti").checkpoint())
