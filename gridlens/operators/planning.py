"""Looking ahead: cheap blocks of hours to run in, and the odds of a negative price."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.settings import DEFAULT_SETTINGS, MarketSettings

HOUR_MICROS = 3_600_000_000
#: What is known of an hour beforehand, each as a number.
FORECAST_INPUTS = {
    "renewables": "forecasted_wind_solar_load_ratio",
    "solar": "forecasted_solar_share_of_wind_solar",
    "load": "forecasted_grid_load",
    "residual": "forecasted_residual_load",
    "hour": "local_hour",
    "month": "month",
    "weekday": "day_of_week",
    "holiday": "is_holiday_de_lu",
}


def cheapest_run_windows(priced_hours: DataFrame, settings: MarketSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per region, local day and runtime, the consecutive hours with the lowest mean price.

    ``priced_hours`` are calendar rows with a known price.  Hours follow each other
    as instants, so a missing hour breaks a block and a clock change does not.  Of
    equally cheap blocks the earliest is taken; days without a long enough block have
    no row for that runtime.
    """
    hours = priced_hours.select("region", "local_date", F.unix_micros("observation_timestamp").alias("_us"), F.col("day_ahead_price").alias("_price"))
    day = Window.partitionBy("region", "local_date")
    hours = hours.withColumn("day_avg_price", F.sum("_price").over(day).cast("double") / F.count("_price").over(day))
    in_order = Window.partitionBy("region", "local_date", F.col("_us") % HOUR_MICROS).orderBy("_us")
    blocks = []
    for runtime in settings.minimum_runtimes_hours:
        block = in_order.rowsBetween(0, runtime - 1)
        blocks.append(F.struct(
            F.lit(runtime).alias("runtime_hours"), F.sum("_price").over(block).alias("total"), F.col("_us").alias("start"),
            F.sum((F.col("_price") < 0).cast("long")).over(block).alias("negative_hours"), F.count("_us").over(block).alias("hours"), F.max("_us").over(block).alias("last")))
    found = hours.select("region", "local_date", "day_avg_price", F.array(*blocks).alias("_blocks")).select("region", "local_date", "day_avg_price", F.inline("_blocks"))
    whole = found.where("hours = runtime_hours").where(F.col("last") - F.col("start") == (F.col("runtime_hours") - 1) * F.lit(HOUR_MICROS))
    best = whole.groupBy("region", "local_date", "runtime_hours").agg(
        F.min(F.struct("total", "start", "negative_hours")).alias("best"), F.first("day_avg_price").alias("day_avg_price"))
    return best.select(
        "region", "local_date", "runtime_hours", F.timestamp_micros("best.start").alias("window_start_utc"),
        (F.col("best.total").cast("double") / F.col("runtime_hours")).alias("window_avg_price"),
        "best.negative_hours", "day_avg_price")


def negative_price_forecast(system: DataFrame, learning_share: float = 0.75) -> DataFrame:
    """The probability of a negative price for every hour after the learning time.

    ``system`` holds hourly system features.  Boosted trees learn from the hours with
    a known price in the first ``learning_share`` of the time span, and judge the
    later ones by forecasts and calendar alone.  Without both kinds of hours to learn
    from, every hour gets their share of negative ones, 0 if there are none.
    """
    hours = system.select(
        "region", "observation_timestamp", (F.col("day_ahead_price") < 0).alias("is_negative"),
        *[F.coalesce(F.col(column).cast("double"), F.lit(-1e9)).alias(name) for name, column in FORECAST_INPUTS.items()])
    first, last = system.agg(F.min(F.unix_micros("observation_timestamp")), F.max(F.unix_micros("observation_timestamp"))).first()
    split = F.timestamp_micros(F.lit(0 if first is None else first + int((last - first) * learning_share)))
    learning = hours.where((F.col("observation_timestamp") < split) & F.col("is_negative").isNotNull()).withColumn("label", F.col("is_negative").cast("double"))
    scored = hours.where(F.col("observation_timestamp") >= split)
    share = learning.agg(F.avg("label")).first()[0] or 0.0
    probability = F.lit(share)
    if 0 < share < 1:
        trees = GBTClassifier(maxIter=15, maxDepth=4, seed=1)
        scored = Pipeline(stages=[VectorAssembler(inputCols=list(FORECAST_INPUTS), outputCol="features"), trees]).fit(learning).transform(scored)
        probability = vector_to_array("probability")[1]
    return scored.select("region", "observation_timestamp", "is_negative", probability.alias("negative_price_probability"))
