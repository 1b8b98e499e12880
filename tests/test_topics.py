"""Tests for the topic-to-topic application, using a file-backed broker and synthetic records."""

import json
from itertools import count
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tests.builders import at
from tests.compare import collect_rows, collect_sorted_tuples
from tillroll.sources.inputs import read_parquet_stream
from tillroll.sources.tables import MicroBatch, Table
from tillroll.sources.topics import TOPIC_RECORD_SCHEMA, KafkaBroker
from tillroll.streaming.application.brokered import BrokeredApplication

# Partition, offset, timestamp and status. Only 0/1 and 1/93 are behind their partition's stream time.
RECORDS = [
    (0, 0, "00:03", "OK"),
    (0, 1, "00:02", "OK"),
    (1, 90, "00:01", "OK"),
    (1, 91, "00:09", "FAILED"),
    (1, 92, "00:03", "OK"),
    (1, 93, "00:01", "OK"),
]


class FolderBroker:
    """Fake broker that consumes Parquet files from ``<path>/<topic>`` and produces to a table."""

    def __init__(self, spark: SparkSession, path: Path):
        self._spark = spark
        self._path = path
        self._files = count()
        self.produced = Table(spark, f"{path}/produced", partition_by=["topic"])

    def subscribe(self, topic: str) -> DataFrame:
        (self._path / topic).mkdir(parents=True, exist_ok=True)
        return read_parquet_stream(
            self._spark, f"{self._path}/{topic}", TOPIC_RECORD_SCHEMA
        )

    def produce(self, records: DataFrame, batch: MicroBatch | None) -> None:
        self.produced.append(records, batch)

    def send(self, topic: str, records: list[tuple[int, int, str, str]]) -> None:
        rows = [
            {
                "key": f"{partition}/{offset}".encode(),
                "value": json.dumps({"status": status}).encode(),
                "partition": partition,
                "offset": offset,
                "timestamp": at(time),
            }
            for partition, offset, time, status in records
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(TOPIC_RECORD_SCHEMA))
        pq.write_table(table, self._path / topic / f"{next(self._files)}.parquet")


@pytest.mark.parametrize("cuts", [(0, 6), (0, 1, 5, 6)])
def test_topics_are_consumed_once_and_counted_regardless_of_batch_boundaries(
    spark, tmp_path, cuts
):
    broker = FolderBroker(spark, tmp_path / "broker")
    for start, stop in zip(cuts, cuts[1:]):
        job = BrokeredApplication(spark, str(tmp_path), broker)
        feeds = job.feeds()
        broker.send("card-transactions", RECORDS[start:stop])
        job.catch_up(*feeds)

    counts = collect_sorted_tuples(
        job.outputs.counts.read(), "window_start", "tx_count"
    )
    assert counts == [(at("00:01"), 1), (at("00:03"), 2)]
    keys = [b"0/0", b"0/1", b"1/90", b"1/92", b"1/93"]
    assert collect_sorted_tuples(broker.produced.read(), "topic", "key") == [
        ("failed-transactions-dlq", b"1/91"),
        *(("transactions-card", key) for key in keys),
        *(("unified-transactions", key) for key in keys),
    ]
    assert all(
        json.loads(row["value"])["amount"] == 0
        for row in collect_rows(broker.produced.read())
    )


def test_kafka_subscribe_reads_from_earliest_offset_with_custom_options():
    spark = MagicMock(**{"sparkContext.defaultParallelism": 64})
    KafkaBroker(spark, "broker.example:9092", {"maxOffsetsPerTrigger": "5"}).subscribe(
        "payments"
    )
    spark.readStream.format.assert_called_once_with("kafka")
    assert spark.readStream.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "payments",
        "startingOffsets": "earliest",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "5",
    }


def test_kafka_produce_writes_once_with_custom_options():
    records = MagicMock()
    KafkaBroker(MagicMock(), "broker.example:9092", {"kafka.acks": "all"}).produce(
        records, None
    )
    records.write.format.assert_called_once_with("kafka")
    options = records.write.format().options
    options.assert_called_once_with(
        **{"kafka.bootstrap.servers": "broker.example:9092", "kafka.acks": "all"}
    )
    options().save.assert_called_once_with()
