"""Kafka topics, read in batch or as a stream, and written by appending messages.

A batch read runs from the configured starting offsets to the latest ones and returns Spark's
seven record columns with key and value as undecoded bytes. Writing sends one message per row
from the row's ``key`` and ``value`` columns cast to text; a topic is only ever appended to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class KafkaTopic:
    bootstrap_servers: str
    topic: str
    offset: str = "earliest"
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None
    extra: tuple = ()

    def read_options(self) -> dict[str, str]:
        out = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": self.offset,
            "failOnDataLoss": "true",
        }
        if self.max_offsets_per_trigger:
            out["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        if self.min_partitions:
            # Splits large topic partitions (a hot key's partition) over several tasks.
            out["minPartitions"] = str(self.min_partitions)
        return out | dict(self.extra)

    def write_options(self) -> dict[str, str]:
        """Options for a write; of the extra ones, those of the Kafka client, such as its security."""
        client = {k: v for k, v in self.extra if k.startswith("kafka.")}
        return {"kafka.bootstrap.servers": self.bootstrap_servers, "topic": self.topic, **client}

    @staticmethod
    def from_config(config: dict) -> "KafkaTopic":
        return KafkaTopic(
            config["bootstrap_servers"],
            config["topic"],
            config.get("offset", config.get("starting_offsets", "earliest")),
            config.get("max_offsets_per_trigger"),
            config.get("min_partitions"),
            tuple(sorted((config.get("options") or {}).items())),
        )


def read_kafka(spark: SparkSession, topic: KafkaTopic) -> DataFrame:
    """Bounded read of the topic from its starting offsets to the latest offsets."""
    opts = {k: v for k, v in topic.read_options().items() if k != "maxOffsetsPerTrigger"}
    return spark.read.format("kafka").options(**opts).option("endingOffsets", "latest").load()


def read_kafka_stream(spark: SparkSession, topic: KafkaTopic) -> DataFrame:
    return spark.readStream.format("kafka").options(**topic.read_options()).load()


def message_columns(df: DataFrame) -> DataFrame:
    """The ``key`` and ``value`` columns cast to text; other columns are dropped."""
    missing = [c for c in ("key", "value") if c not in df.columns]
    if missing:
        raise ValueError(f"a Kafka sink needs columns key and value; missing: {', '.join(missing)}")
    return df.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def write_kafka(df: DataFrame, topic: KafkaTopic) -> None:
    """Append one message per row; the topic is never replaced."""
    message_columns(df).write.format("kafka").options(**topic.write_options()).mode("append").save()
