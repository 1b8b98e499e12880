"""The broker-backed payment application, with two input topics and four output topics."""

import json
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import MINUTE, period_start, time_literal
from tillroll.operators.aggregates import WINDOW_KEY, add_stored_totals, window_counts
from tillroll.operators.lateness import mark_late
from tillroll.schemas import METHODS
from tillroll.sources.outputs import Outputs
from tillroll.sources.tables import MicroBatch, Table
from tillroll.sources.topics import (
    FEED_TOPICS,
    SINK_TOPICS,
    Broker,
    TopicSinks,
    consume_feed,
)
from tillroll.streaming.application.payments import PaymentApplication

_PARTITION_CLOCKS = "partition_clocks"


class BrokeredApplication(PaymentApplication):
    """Publishes sinks to topics and stores rejects, totals, counts and offsets in ``folder``.

    Start it with ``job.start(*job.feeds())``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        broker: Broker,
        strict: bool = False,
        feed_topics: Mapping[str, str] = FEED_TOPICS,
        sink_topics: Mapping[str, str] = SINK_TOPICS,
    ):
        tables = Outputs.under(spark, folder, "rejects", "totals", "counts")
        outputs = replace(tables, sinks=TopicSinks(broker, sink_topics))
        super().__init__(spark, folder, outputs, strict, PerPartitionCountStrategy())
        self.broker = broker
        self.feed_topics = feed_topics

    def feeds(self) -> list[DataFrame]:
        """Return streaming DataFrames for the card and GPay topics."""
        return [
            consume_feed(self.broker, self.feed_topics[method]) for method in METHODS
        ]


class PerPartitionCountStrategy:
    """Counts with one watermark per topic partition, since there is no ordering across partitions.

    A payment is late if one with a lower offset in the same partition falls in a later minute.
    Watermarks are stored in each commit, so the counts do not depend on batch boundaries.
    """

    def update(self, counts: Table, payments: DataFrame, batch: MicroBatch) -> None:
        """Update the counts with the accepted payments of a batch that is not yet committed."""
        watermarks = counts.latest().progress.get(_PARTITION_CLOCKS, {})
        minute = F.col("minute")
        events = payments.withColumns(
            {
                "clock": F.concat_ws("/", "payment_method", "topic_partition"),
                "seq": F.col("topic_offset"),
                "minute": F.unix_micros(period_start("record_ts", MINUTE)),
            }
        )
        minute_ranges = (
            events.groupBy("clock").agg(F.min(minute), F.max(minute)).collect()
        )
        watermark = F.from_json(F.lit(json.dumps(watermarks)), "map<string,long>")[
            F.col("clock")
        ]
        on_time = mark_late(events, clock_per=["clock"]).filter(
            ~F.col("is_late") & (watermark.isNull() | (minute >= watermark))
        )
        min_open_minute = min(
            (watermarks.get(key, first) for key, first, _ in minute_ranges),
            default=None,
        )
        stored_counts = None
        if counts.is_ready():
            stored_counts = counts.read(
                where=F.col("window_start") >= time_literal(min_open_minute)
            )
        new_watermarks = {
            key: max(last, watermarks.get(key, last)) for key, _, last in minute_ranges
        }
        updates = add_stored_totals(
            window_counts(on_time), stored_counts, WINDOW_KEY, ["tx_count"]
        )
        counts.upsert(updates, batch, {_PARTITION_CLOCKS: watermarks | new_watermarks})
