"""Streaming measurement load: fetched payloads in, new measurement rows out.

Payload files are read with Structured Streaming and every micro-batch runs
the batch load's own steps through ``foreachBatch``: quarantine payloads
without a ``series`` member, explode the rest, keep the first write of each
natural key and append the keys not yet stored.  Because the append is an
anti-join against the stored table, a micro-batch replayed after a failure
appends nothing twice, and a restart from the checkpoint continues where
the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridlens.plans.ingest import insert_measurements, quarantine_payloads
from gridlens.plans.store import TableStore
from gridlens.sources.payloads import explode_payloads, most_pairs, payloads_without_series
from gridlens.streaming import read_parquet_stream

PAYLOAD_STREAM_SCHEMA = T.StructType([
    T.StructField("source_url", T.StringType()), T.StructField("source_series_id", T.StringType()),
    T.StructField("region", T.StringType()), T.StructField("resolution", T.StringType()),
    T.StructField("chunk_timestamp_ms", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("payload", T.StringType()),
])


def series_from_raw_imports(raw_imports: DataFrame) -> DataFrame:
    """Name and unit of every series id with stored chunk records, whatever the region."""
    return raw_imports.groupBy("source_series_id").agg(
        F.min("series_name").alias("series_name"), F.min("unit").alias("unit"))


def start_measurement_ingest(spark: SparkSession, source_dir: str, store: TableStore,
                             series: DataFrame, checkpoint_location: str,
                             files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream over payload Parquet files that appends new measurements.

    Files are picked up oldest first, ``files_per_trigger`` per micro-batch or all
    that are there.  Within a micro-batch the earliest fetch of a key wins.
    The query processes what is available and stops (``availableNow``).
    """
    stream = read_parquet_stream(spark, source_dir, PAYLOAD_STREAM_SCHEMA, files_per_trigger)
    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        quarantine_payloads(store, payloads_without_series(batch))
        insert_measurements(store, explode_payloads(batch, series=series), rows=most_pairs(batch))

    return (
        stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
