"""Alerts when a key sends unusually many records within an hour, from a topic read as a stream.

A record raises an alert if it makes its key's records of the last hour as many as the
threshold, and the record before it had not done so. Records may arrive in any order and however
late, so an alert can still come or go. Whether a record raises one depends only on its key's
records of the two hours before. So a micro-batch stores its records and judges anew just the
hours of those keys that it touched; the newest judgement of a key's hour counts.

Each micro-batch writes under its own number and replaces what an interrupted try left there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

PLACE = ["topic", "partition", "offset"]
#: Hours of records that are stored together.
PERIOD = 30 * 24


@dataclass(frozen=True)
class AlertPaths:
    """Where an alert stream keeps its progress, its records and its judgements."""

    checkpoint: str
    records: str
    judged: str


def _hours(records: DataFrame) -> DataFrame:
    """``records`` with the number of the hour that each belongs to."""
    return records.withColumn("hour", F.datediff("timestamp", F.lit("1970-01-01").cast("date")) * 24 + F.hour("timestamp"))


def alerts_of_hours(records: DataFrame, hours: DataFrame, threshold: int = 3) -> DataFrame:
    """The alerts in the given ``hours`` (key, hour), from records of these and the two hours before.

    Only a key's records of three hours meet, however many it sends. The last of as many records
    as the threshold is within an hour of the first if it is less than 60 minutes younger.
    """
    reach = records.withColumn("own", F.col("hour")).withColumn("hour", F.explode(F.sequence("hour", F.col("hour") + 2)))
    in_order = Window.partitionBy("key", "hour").orderBy("timestamp", *PLACE)
    hour = F.expr("INTERVAL 60 MINUTES")
    ago = lambda n: F.lag("timestamp", n).over(in_order) if n else F.col("timestamp")
    full = lambda n: F.coalesce(ago(n + threshold - 1) + hour > ago(n), F.lit(False))
    judged = reach.join(hours, ["key", "hour"], "left_semi").withColumn("full", full(0)).withColumn("was_full", full(1))
    return judged.where((F.col("own") == F.col("hour")) & F.col("full") & ~F.col("was_full")).select("key", "hour", "timestamp", *PLACE)


def start_rate_alerts(records: DataFrame, paths: AlertPaths, threshold: int = 3) -> StreamingQuery:
    """Start judging a stream of topic records; those without a key are ignored. Stops when all is read."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = _hours(batch.where(F.col("key").isNotNull()).select("key", "timestamp", *PLACE)).withColumn("period", F.floor(F.col("hour") / PERIOD))
        new.write.mode("overwrite").partitionBy("period").parquet(f"{paths.records}/batch={batch_id}")
        new = spark.read.schema(new.schema).parquet(f"{paths.records}/batch={batch_id}")
        touched = new.select("key", F.explode(F.sequence("hour", F.col("hour") + 2)).alias("hour")).distinct()
        first, last = touched.agg(F.floor((F.min("hour") - 2) / PERIOD), F.floor(F.max("hour") / PERIOD)).first()
        if first is None:
            return
        # Only periods within reach of the new records are read.
        stored = spark.read.schema(new.withColumn("batch", F.lit(0)).schema).parquet(paths.records)
        near = stored.where((F.col("batch") <= batch_id) & F.col("period").between(first, last)).drop("batch", "period")
        alerts = alerts_of_hours(near, touched, threshold)
        # An hour without alerts is written too, to take back those that it had before.
        touched.join(alerts, ["key", "hour"], "left").write.mode("overwrite").parquet(f"{paths.judged}/batch={batch_id}")

    return records.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start()


def current_alerts(spark: SparkSession, paths: AlertPaths) -> DataFrame:
    """The alerts after all micro-batches so far: (customer_id, alert_at, topic, partition, offset)."""
    judged = spark.read.parquet(paths.judged)
    newest = judged.groupBy("key", "hour").agg(F.max("batch").alias("batch"))
    alerts = judged.where(F.col("offset").isNotNull()).join(newest, ["key", "hour", "batch"], "left_semi")
    return alerts.select(F.decode("key", "UTF-8").alias("customer_id"), F.col("timestamp").cast("timestamp_ntz").alias("alert_at"), *PLACE)
