"""Kafka sources and sinks for keyed JSON topics."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.routing import route
from tillroll.schemas import CARD, GPAY
from tillroll.sources.tables import MicroBatch

# Default topic names for the input feeds and output sinks.
FEED_TOPICS = {CARD: "card-transactions", GPAY: "gpay-transactions"}
SINK_TOPICS = {
    "dead_letter": "failed-transactions-dlq",
    "unified": "unified-transactions",
    "card": "transactions-card",
    "gpay": "transactions-gpay",
}

# Schema of the records read from Spark's Kafka source.
TOPIC_RECORD_SCHEMA = (
    StructType()
    .add("key", "binary")
    .add("value", "binary")
    .add("partition", "integer")
    .add("offset", "long")
    .add("timestamp", "timestamp")
)


class Broker(Protocol):
    """Interface for consuming from and producing to topics."""

    def subscribe(self, topic: str) -> DataFrame:
        """Return a streaming DataFrame with the columns of `TOPIC_RECORD_SCHEMA`."""

    def produce(self, records: DataFrame, batch: MicroBatch | None) -> None:
        """Publish records with ``topic``, ``key``, ``value`` and ``headers`` columns."""


@dataclass(frozen=True)
class KafkaBroker:
    """A `Broker` backed by Kafka. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Offsets are committed in the job's checkpoint. Delivery is at-least-once, so a batch that
    is replayed after a crash is sent again.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, topic: str) -> DataFrame:
        # Without minPartitions, parsing parallelism is limited to the topic's partition count.
        min_partitions = str(self.spark.sparkContext.defaultParallelism)
        defaults = {"startingOffsets": "earliest", "minPartitions": min_partitions}
        options = {**defaults, **self._options(), "subscribe": topic}
        return self.spark.readStream.format("kafka").options(**options).load()

    def produce(self, records: DataFrame, batch: MicroBatch | None) -> None:
        records.write.format("kafka").options(**self._options()).save()

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


@dataclass(frozen=True)
class TopicSinks:
    """Topic-based sinks. Record keys are preserved, and the record time is sent as a header."""

    broker: Broker
    topics: Mapping[str, str] = field(default_factory=lambda: dict(SINK_TOPICS))

    def append(self, payments: DataFrame, batch: MicroBatch | None = None) -> None:
        """Route payments and produce them to all four topics in one write."""
        topic_by_sink = F.map_from_arrays(
            F.lit(list(self.topics)), F.lit(list(self.topics.values()))
        )
        epoch_micros = F.unix_micros("record_ts").cast("string").cast("binary")
        header = F.struct(F.lit("record_ts").alias("key"), epoch_micros.alias("value"))
        records = route(payments, as_json=True).select(
            topic_by_sink[F.col("sink_name")].alias("topic"),
            F.col("record_key").cast("binary").alias("key"),
            F.col("payload").cast("binary").alias("value"),
            F.array(header).alias("headers"),
        )
        self.broker.produce(records, batch)


def consume_feed(broker: Broker, topic: str) -> DataFrame:
    """Read a topic as a raw feed. ``seq`` is null because there is no ordering across partitions."""
    return broker.subscribe(topic).select(
        F.lit(None).cast("long").alias("seq"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("key").cast("string").alias("record_key"),
        F.col("timestamp").alias("record_ts"),
        F.col("value").cast("string").alias("payload"),
    )
