"""Live event detection equals the batch events it mirrors."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from gridlens import jobs
from gridlens.operators import events as ev
from gridlens.sources.tables import table_path
from gridlens.streaming import read_parquet_stream
from tests.builders import utc

PRICE_ROWS = "series_name string, region string, resolution string, observation_timestamp timestamp, value decimal(18,6)"


def price_rows(spark, region, prices, start=utc(2025, 1, 1)):
    return spark.createDataFrame([("day_ahead_price", region, "hour", start + timedelta(hours=k), None if p is None else Decimal(p))
                                  for k, p in enumerate(prices)], PRICE_ROWS)


def test_only_events_at_their_regions_last_hour_are_held_back(spark, sf001):
    live = jobs.live_negative_price_events_job(spark, sf001)
    m = spark.read.parquet(table_path(sf001, "measurements"))
    prices = m.filter((F.col("series_name") == "day_ahead_price") & (F.col("resolution") == "hour") & F.col("value").isNotNull()).groupBy(
        "region", "resolution", "observation_timestamp").agg(F.max("value").alias("day_ahead_price"))
    last = {r[0]: r[1] for r in prices.groupBy("region").agg(F.max("observation_timestamp")).collect()}
    batch = ev.number_runs(prices.filter("day_ahead_price < 0")).groupBy("region", "resolution", "event_id").agg(
        F.min("observation_timestamp").alias("start"), F.max("observation_timestamp").alias("end"), F.count(F.lit(1)).alias("hours"),
        F.sum("day_ahead_price").cast("decimal(38,6)").alias("price_integral")).collect()
    want = sorted((r.region, r.start, r.end, r.hours, r.price_integral) for r in batch if r.end < last[r.region])
    assert sorted(map(tuple, live.select("region", "event_start_utc", "event_last_hour_utc", "duration_hours", "price_integral").collect())) == want


def test_stream_reader_accepts_a_folder(spark, sf0001, tmp_path):
    folder = str(tmp_path / "measurements")
    spark.read.parquet(table_path(sf0001, "measurements")).write.parquet(folder)
    schema = spark.read.parquet(folder).schema
    stream = read_parquet_stream(spark, folder, schema, files_per_trigger=1)
    query = (stream.writeStream.format("parquet").option("path", str(tmp_path / "copy"))
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "copy")).count() == spark.read.parquet(folder).count()
