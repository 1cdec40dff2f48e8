"""Fetching the chart-data service: chunk indexes, then the selected chunk payloads.

Downloads run in executor Python workers through ``mapInPandas``: the
manifest of URLs is a DataFrame, repartitioned so that at most
``max_parallel_fetches`` tasks talk to the service at once.  Each request
has a timeout; a failed request is recorded with its status and error, and
tried again without the others.  What was landed counts as fetched, so a
stopped load goes on where it was.  If requests still fail, the load refuses
to continue by default, as a partial index or chunk set must not be mistaken
for a complete one; with ``on_error="record"`` the failures are returned next
to the successes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

from gridlens.session import ensure_checkpoint_dir
from gridlens.settings import DEFAULT_SETTINGS, MarketSettings
from gridlens.sources.catalog import SERIES_KEY, active_series
from gridlens.sources.chunks import CHUNK_KEY, chunk_index_entries, select_chunks

DEFAULT_TIMEOUT_SECONDS = 20.0

# Ship this module's task functions by value, so executors need not have the
# package installed to run a fetch.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FetchFailed(RuntimeError):
    """Some requests of a fetch step failed."""


def _fetcher(url_col: str, timeout: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from urllib.error import HTTPError, URLError
        from urllib.request import urlopen

        for pdf in batches:
            bodies, statuses, errors, times = [], [], [], []
            for url in pdf[url_col]:
                body, status, error = None, None, None
                try:
                    with urlopen(url, timeout=timeout) as response:
                        body = response.read().decode("utf-8")
                        status = int(getattr(response, "status", None) or 200)
                except HTTPError as exc:
                    status, error = int(exc.code), str(exc)
                except (URLError, OSError, ValueError) as exc:
                    error = str(exc)
                bodies.append(body)
                statuses.append(status)
                errors.append(error)
                times.append(pd.Timestamp.now(tz="UTC"))
            yield pdf.assign(body=bodies, http_status=statuses, fetch_error=errors, fetched_at=times)
    return fetch


def fetch_urls(manifest: DataFrame, url_col: str = "source_url",
               timeout: float = DEFAULT_TIMEOUT_SECONDS, max_parallel_fetches: int = 8) -> DataFrame:
    """Add ``body``, ``http_status``, ``fetch_error`` and ``fetched_at`` to every manifest row."""
    schema = T.StructType(manifest.schema.fields + [
        T.StructField("body", T.StringType()), T.StructField("http_status", T.IntegerType()),
        T.StructField("fetch_error", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    ])
    return manifest.repartition(max_parallel_fetches, url_col).mapInPandas(_fetcher(url_col, timeout), schema)


def fetch_missing(manifest: DataFrame, folder: str, timeout: float = DEFAULT_TIMEOUT_SECONDS,
                  max_parallel_fetches: int = 8, attempts: int = 2) -> DataFrame:
    """Fetch the URLs of ``manifest`` that ``folder`` lacks, and add them to it.

    Each attempt asks only for what no earlier one brought.  Returns one row per URL of
    ``manifest``: the first success, else the last failure.
    """
    spark = manifest.sparkSession
    schema = fetch_urls(manifest).schema
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    exists = lambda: path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    landed = lambda: spark.read.schema(schema).parquet(folder) if exists() else spark.createDataFrame([], schema)
    succeeded = F.coalesce(F.col("fetch_error").isNull() & (F.col("http_status") == 200), F.lit(False))
    manifest = manifest.checkpoint()
    for _ in range(attempts):
        left = manifest.join(landed().where(succeeded).select("source_url"), "source_url", "left_anti").select(*manifest.columns)
        if left.isEmpty():
            break
        fetch_urls(left, timeout=timeout, max_parallel_fetches=max_parallel_fetches).write.mode("append").parquet(folder)
    time = F.unix_micros("fetched_at")
    best = F.max_by(F.struct(*schema.names), F.struct(succeeded, F.when(succeeded, -time).otherwise(time))).alias("best")
    return landed().join(manifest.select("source_url").distinct(), "source_url", "left_semi").groupBy("source_url").agg(best).select("best.*")


def _require_success(fetched: DataFrame, what: str) -> None:
    failed = fetched.filter(F.col("fetch_error").isNotNull() | (F.col("http_status") != 200)).limit(5).collect()
    if failed:
        raise FetchFailed(f"{what}: failed requests, e.g. {[r.asDict() for r in failed]}")


def fetch_payloads_http(spark: SparkSession, catalog: DataFrame, base_url: str, land_dir: str,
                        start: datetime | str | None = None, end: datetime | str | None = None,
                        timeout: float = DEFAULT_TIMEOUT_SECONDS, max_parallel_fetches: int = 8,
                        on_error: str = "fail", attempts: int = 2, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fetch the index of every active series, then every selected chunk, and land both.

    Index rows land in ``<land_dir>/chunk_index`` and payloads in
    ``<land_dir>/chunk_payloads``.  Requests are tried up to ``attempts`` times; with a
    ``land_dir`` that an earlier load left, only what it lacks is fetched.  Returns the
    selected chunks in the layout of the stored payloads, with ``fetch_error`` set on
    failed ones when ``on_error`` is ``"record"``.
    """
    if on_error not in ("fail", "record"):
        raise ValueError("on_error must be 'fail' or 'record'")
    ensure_checkpoint_dir(spark)
    base = base_url.rstrip("/")
    series = active_series(catalog).select(*SERIES_KEY).distinct()
    index_manifest = series.withColumn("source_url", F.format_string(
        f"{base}/%s/%s/index_%s.json", "source_series_id", "region", "resolution"))
    limits = {"timeout": timeout, "max_parallel_fetches": max_parallel_fetches, "attempts": attempts}
    landed_index = fetch_missing(index_manifest, f"{land_dir}/chunk_index", **limits).withColumnRenamed("body", "index_json").drop("source_url")
    if on_error == "fail":
        _require_success(landed_index, "index fetch")
    entries = chunk_index_entries(landed_index.filter(F.col("fetch_error").isNull()).drop("http_status", "fetch_error"))
    selected = select_chunks(entries, start, end, settings) if start is not None else entries.select(*CHUNK_KEY)
    payload_manifest = selected.withColumn("source_url", F.format_string(
        f"{base}/%s/%s/%s_%s_%s_%d.json", "source_series_id", "region", "source_series_id", "region",
        "resolution", "chunk_timestamp_ms"))
    landed = fetch_missing(payload_manifest, f"{land_dir}/chunk_payloads", **limits).select(
        "source_url", *CHUNK_KEY, "fetched_at", "http_status", F.col("body").alias("payload"), "fetch_error")
    if on_error == "fail":
        _require_success(landed, "payload fetch")
    return landed
