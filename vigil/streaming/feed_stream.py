"""The transaction feed as Structured Streaming jobs.

``start_feed_quality_stream`` validates every micro-batch with the same functions as the
batch job and appends, per micro-batch, its dead-letter rows and its clean rows. Each
micro-batch writes into a folder named after its batch id and replaces that folder, so a
batch replayed after a restart (Spark replays the last uncommitted one from the checkpoint)
overwrites its own output instead of adding a second copy. ``clean_feed`` reads the final
result: clean rows whose ``txn_id`` has no violation in any batch.

``start_violation_counts`` keeps running counts of violations per transaction day, field and
check type in Spark's state store (checkpointed, exactly once), and writes the complete
counts after every micro-batch; ``latest_violation_counts`` reads the newest ones. Counts are
kept for every day: no watermark, so late messages still count, and the state is one row per
day, field and check type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from vigil.operators.joins import drop_failing_records
from vigil.operators.quarantine import distinct_failing, quarantine
from vigil.plans import feed
from vigil.session import RunContext


@dataclass(frozen=True)
class FeedStreamPaths:
    """Where a feed stream keeps its progress and its outputs."""

    checkpoint: str
    dead_letter: str
    clean: str


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_feed_quality_stream(
    records: DataFrame,
    ctx: RunContext,
    lookups,
    paths: FeedStreamPaths,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start validating a stream of topic records (Kafka's seven record columns)."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = feed.parse_messages(batch).persist()
        failing = None
        try:
            dl_path = f"{paths.dead_letter}/batch_id={batch_id}"
            feed.feed_violations(parsed, ctx, lookups).write.mode("overwrite").parquet(dl_path)
            written = spark.read.parquet(dl_path)
            # Kept for this batch alone, so that a long-running stream leaves no files behind.
            failing = distinct_failing(written, feed.SOURCE_NAME).persist()
            clean = drop_failing_records(feed.well_formed(parsed), feed.RECORD_ID, failing)
            clean.write.mode("overwrite").parquet(f"{paths.clean}/batch_id={batch_id}")
        finally:
            parsed.unpersist()
            if failing is not None:
                failing.unpersist()

    writer = records.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def feed_dead_letter(spark: SparkSession, paths: FeedStreamPaths) -> DataFrame | None:
    dl = _read_or_none(spark, paths.dead_letter)
    return dl.drop("batch_id") if dl is not None else None


def clean_feed(spark: SparkSession, paths: FeedStreamPaths) -> DataFrame | None:
    """Clean rows of all processed batches, without any ``txn_id`` that failed in any batch."""
    clean = _read_or_none(spark, paths.clean)
    if clean is None:
        return None
    clean = clean.drop("batch_id")
    dl = feed_dead_letter(spark, paths)
    return quarantine(clean, dl, feed.SOURCE_NAME, feed.RECORD_ID) if dl is not None else clean


def feed_revenue(spark: SparkSession, ctx: RunContext, paths: FeedStreamPaths) -> DataFrame | None:
    """Clean revenue per day and currency over all processed batches.

    Each transaction counts once, by its last message, however late it came. One that was
    counted is taken back once another of its messages fails a rule.
    """
    clean = clean_feed(spark, paths)
    return None if clean is None else feed.revenue_per_day(clean, ctx)


def violation_counts(records: DataFrame, ctx: RunContext, lookups) -> DataFrame:
    """Running counts of violations per event day, field and check type (a streaming frame)."""
    parsed = feed.parse_messages(records)
    return feed.feed_violations_by_day(parsed, ctx, lookups).groupBy("event_day", "field_name", "check_type").agg(
        F.count(F.lit(1)).alias("violations")
    )


def start_violation_counts(
    records: DataFrame,
    ctx: RunContext,
    lookups,
    checkpoint: str,
    output: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the running counts; after each micro-batch the complete counts are written to
    ``<output>/epoch=<batch id>``."""

    def publish(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(f"{output}/epoch={batch_id:012d}")

    writer = (
        violation_counts(records, ctx, lookups)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def latest_violation_counts(spark: SparkSession, output: str) -> DataFrame | None:
    """The counts published by the newest micro-batch."""
    published = _read_or_none(spark, output)
    if published is None:
        return None
    newest = published.agg(F.max("epoch").alias("e")).first()["e"]
    return published.where(F.col("epoch") == newest).drop("epoch")
