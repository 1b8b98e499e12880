"""Ingest raw feeds into typed tables. A bad record is either quarantined or halts its partition."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.codec import decode, get_rejected_records
from tillroll.operators.joins import join_lookup
from tillroll.operators.unify import decode_outcomes, union_all
from tillroll.schemas import (
    CARD,
    ENVELOPE_COLUMNS,
    FEED_FIELDS,
    GPAY,
    METHODS,
    UNIFIED_FIELDS,
)
from tillroll.sources import inputs
from tillroll.sources.tables import Table, overwrite_table
from tillroll.workspace import run_folder, run_concurrently

logger = logging.getLogger(__name__)

_PARTITION_KEY = ("payment_method", "topic_partition")


class IngestedFeed:
    """One payment method's feed, stored as typed payments and rejected records.

    Payments and rejects are partitions of the same table, so both are written in a single pass and
    committed atomically, without caching the feed or parsing it twice.
    """

    def __init__(self, spark: SparkSession, path: str, method: str):
        self.method = method
        self.table = Table(spark, path, partition_by=["kind"])

    def load(self, feed: DataFrame) -> None:
        """Decode a raw feed and overwrite the table with the result."""
        kind = F.when(F.col("reason").isNull(), "payments").otherwise("rejects")
        decoded = decode(feed, FEED_FIELDS[self.method])
        self.table.replace(
            _with_payment_method(decoded, self.method).withColumn("kind", kind)
        )

    def payments(self) -> DataFrame:
        """Return the successfully decoded records with typed columns."""
        return _select_typed_columns(
            self.table.read().filter(F.col("kind") == "payments"), self.method
        )

    def rejects(self) -> DataFrame:
        """Return the raw rejected records with their rejection reason."""
        return get_rejected_records(
            self.table.read().filter(F.col("kind") == "rejects")
        )


def ingest_strictly(feeds: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Consume each topic partition up to its first bad record and return per-partition progress.

    Writes a typed table of consumed records per method and a ``progress`` table under ``folder``,
    and logs an error for each halted partition. The first pass parses only the fields that can
    cause a rejection; only the consumed records are then fully decoded.
    """
    offset = F.col("topic_offset")
    raw_records = union_all(
        *(_with_payment_method(feed, method) for method, feed in feeds.items())
    )
    rejects = get_rejected_records(decode(raw_records, UNIFIED_FIELDS, only=()))
    halt_offsets = rejects.groupBy(*_PARTITION_KEY).agg(
        F.min(offset).alias("halt_offset")
    )
    records = join_lookup(raw_records, halt_offsets, _PARTITION_KEY)

    is_consumed = F.coalesce(offset < F.col("halt_offset"), F.lit(True))
    report = records.groupBy(*_PARTITION_KEY, "halt_offset").agg(
        F.count_if(is_consumed).alias("consumed"),
        F.count_if(~is_consumed).alias("held_back"),
    )
    progress_table = Table(raw_records.sparkSession, f"{folder}/progress")

    def consume_feed(method: str) -> None:
        consumed = records.filter(is_consumed & (F.col("payment_method") == method))
        overwrite_table(
            _select_typed_columns(decode(consumed, FEED_FIELDS[method]), method),
            f"{folder}/{method.lower()}",
        )

    run_concurrently(
        raw_records.sparkSession, *(partial(consume_feed, method) for method in feeds)
    )
    progress_table.replace(report)

    halted = progress_table.read().filter(F.col("halt_offset").isNotNull())
    for row in halted.select(
        *_PARTITION_KEY, "halt_offset", "held_back"
    ).toLocalIterator():
        logger.error(
            "%s feed, partition %d halted at offset %d; %d records held back", *row
        )
    return progress_table.read()


def card_feed_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the card feed and return its valid records with typed columns."""
    return _ingest_feed(spark, data_dir, folder, CARD)


def gpay_feed_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the GPay feed and return its valid records with typed columns."""
    return _ingest_feed(spark, data_dir, folder, GPAY)


def feed_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine both feeds' bad records with their reasons, for producers to fix and resend."""
    rejects = get_rejected_records(
        decode_outcomes(*inputs.read_raw_feeds(spark, data_dir))
    )
    return overwrite_table(rejects, folder or run_folder(spark, "rejects"))


def feed_strict_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest both feeds in strict mode and return one progress row per topic partition."""
    feeds = dict(zip(METHODS, inputs.read_raw_feeds(spark, data_dir), strict=True))
    return ingest_strictly(feeds, folder or run_folder(spark, "strict-ingest"))


def _ingest_feed(
    spark: SparkSession, data_dir: str, folder: str | None, method: str
) -> DataFrame:
    ingested = IngestedFeed(spark, folder or run_folder(spark, "ingest"), method)
    ingested.load(inputs.read_raw_feed(spark, data_dir, method))
    return ingested.payments()


def _with_payment_method(records: DataFrame, method: str) -> DataFrame:
    return records.withColumn("payment_method", F.lit(method))


def _select_typed_columns(records: DataFrame, method: str) -> DataFrame:
    return records.select(*ENVELOPE_COLUMNS, *FEED_FIELDS[method].values())
