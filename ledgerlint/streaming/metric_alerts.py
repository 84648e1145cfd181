"""Alerts on published figures that jump between two refreshes.

The stream keeps each capture that holds a number, exactly once, and its
progress in a checkpoint.  Alerts are derived from the kept captures in the
order of their capture times.  So a capture that arrives late takes its place
between its neighbours, and an alert that it proves wrong is gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint import schemas
from ledgerlint.plans import storage

METRIC = ["report_name", "metric"]


def run_capture_stream(
    spark: SparkSession, landing: str, store_dir: str, checkpoint_dir: str, files_per_trigger: int = 100
) -> DataFrame:
    """Take in every capture that landed since the last run, and return all captures kept so far."""
    stream = spark.readStream.schema(schemas.METRIC_HISTORY).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    numbers = stream.where(F.col("value").isNotNull() & ~F.isnan("value"))
    writer = numbers.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer.trigger(availableNow=True).start(store_dir).awaitTermination()
    if not storage.exists(spark, store_dir):
        return spark.createDataFrame([], schemas.METRIC_HISTORY)
    return spark.read.schema(schemas.METRIC_HISTORY).parquet(store_dir)


def with_previous_value(captures: DataFrame) -> DataFrame:
    """Add ``previous_value``: the same figure's value in the capture just before.

    Captures are ordered within a day.  The first one of a day continues from
    the last one of the latest earlier day, so a figure with a long history is
    never ordered as a whole.
    """
    days = captures.withColumn("day", F.to_date("captured_at"))
    last = F.max_by("value", F.struct("captured_at", "capture_id")).alias("last_value")
    earlier = days.groupBy(*METRIC, "day").agg(last).select(
        *METRIC, "day", F.lag("last_value").over(Window.partitionBy(*METRIC).orderBy("day")).alias("day_before")
    )
    within = Window.partitionBy(*METRIC, "day").orderBy("captured_at", "capture_id")
    return (
        days.withColumn("same_day", F.lag("value").over(within)).join(earlier, [*METRIC, "day"])
        .withColumn("previous_value", F.coalesce("same_day", "day_before")).drop("day", "same_day", "day_before")
    )


def metric_alerts(captures: DataFrame, threshold: float = 5) -> DataFrame:
    """Captures that differ by more than ``threshold`` percent from the one before.

    Any change from 0 is an alert without a percentage.
    """
    value, previous = F.col("value"), F.col("previous_value")
    change = F.when(previous != 0, F.lit(100.0) * (value - previous) / F.abs(previous))
    jumped = (F.abs("change_percent") > threshold) & ~F.isnan("change_percent")
    return (
        with_previous_value(captures).withColumn("change_percent", change)
        .where(jumped | ((previous == 0) & (value != 0)))
        .select("capture_id", "captured_at", *METRIC, "previous_value", "value", "change_percent")
    )


STREAM_METRIC_ALERTS_SQL = """
WITH numbers AS (
  SELECT *, lag(value) OVER (PARTITION BY report_name, metric ORDER BY captured_at, capture_id) AS previous_value
  FROM metric_history WHERE value IS NOT NULL AND NOT isnan(value)
), changes AS (
  SELECT *, CASE WHEN previous_value <> 0 THEN 100 * (value - previous_value) / abs(previous_value) END AS change
  FROM numbers
)
SELECT capture_id, captured_at, report_name, metric, previous_value, value, change FROM changes
WHERE abs(change) > 5 OR (previous_value = 0 AND value <> 0)
"""
