"""Feed audits for record counts, offset gaps, partition load and schema drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import sum_where
from tillroll.functions.payloads import infer_field_types, parse_json_fields
from tillroll.functions.status import is_accepted
from tillroll.functions.times import HOUR, period_start
from tillroll.operators.lateness import mark_late
from tillroll.operators.ordered import previous, scan
from tillroll.operators.unify import union_by_method, decode_outcomes
from tillroll.schemas import FEED_FIELDS
from tillroll.sources import inputs
from tillroll.workspace import materialise


def feed_flow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received records per method and hour, split into bad, declined, counted and late."""
    is_bad = F.col("reason").isNotNull()
    # Detecting late records takes two passes, so materialise their columns to avoid parsing twice.
    records = materialise(
        decode_outcomes(*inputs.read_raw_feeds(spark, data_dir)).select(
            "payment_method",
            "seq",
            "record_ts",
            is_bad.alias("is_bad"),
            (~is_bad & is_accepted()).alias("is_accepted"),
        )
    )
    bad_flag = F.col("is_bad")
    accepted_flag = F.col("is_accepted")
    late_flag = F.col("is_late")
    return (
        mark_late(records, clock_setters=records.filter(accepted_flag))
        .groupBy("payment_method", period_start("record_ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("received"),
            F.count_if(bad_flag).alias("bad"),
            F.count_if(~bad_flag & ~accepted_flag).alias("declined"),
            F.count_if(accepted_flag & ~late_flag).alias("counted"),
            F.count_if(accepted_flag & late_flag).alias("late"),
        )
    )


def feed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing offset ranges per topic partition, with the adjacent records' timestamps."""
    records = union_by_method(*inputs.read_raw_feeds(spark, data_dir, spread=False))
    partition_key = ["payment_method", "topic_partition"]
    with_previous = scan(
        records,
        partition_key,
        ["topic_offset"],
        before=previous("topic_offset", "record_ts"),
    )
    gap_start = F.col("before.topic_offset") + 1
    gap_end = F.col("topic_offset") - 1
    return with_previous.filter(gap_start <= gap_end).select(
        *partition_key,
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        (gap_end - gap_start + 1).alias("missing_records"),
        F.col("before.record_ts").alias("before_ts"),
        F.col("record_ts").alias("after_ts"),
    )


def feed_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's load and how many of its records have no ordering guarantee.

    The broker only guarantees order within a partition. A status update can therefore arrive before
    its payment if the record has no key, or if its key also occurs in another partition.
    """
    key = F.col("record_key")
    record_count = F.col("records")
    # The input is pre-aggregated, so even a hot key has just one row per topic partition here.
    partitions_per_key = F.count("*").over(Window.partitionBy("payment_method", key))
    return (
        union_by_method(*inputs.read_raw_feeds(spark, data_dir, spread=False))
        .groupBy("payment_method", key, "topic_partition")
        .agg(F.count("*").alias("records"))
        .withColumn("is_split", key.isNotNull() & (partitions_per_key > 1))
        .groupBy("payment_method", "topic_partition")
        .agg(
            F.sum(record_count).alias("records"),
            F.count(key).alias("distinct_keys"),
            F.max(F.when(key.isNotNull(), record_count).otherwise(0)).alias(
                "busiest_key_records"
            ),
            sum_where(key.isNull(), record_count).alias("keyless_records"),
            sum_where(F.col("is_split"), record_count).alias("split_key_records"),
        )
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's observed top-level fields and JSON types, flagging fields in its schema."""
    payload = F.col("payload")
    method = F.col("payment_method")
    in_schema_checks = (
        F.when(method == name, F.col("field_name").isin(*fields))
        for name, fields in FEED_FIELDS.items()
    )
    observed_fields = F.when(
        parse_json_fields(payload, []).isNotNull(), infer_field_types(payload)
    )
    return (
        union_by_method(*inputs.read_raw_feeds(spark, data_dir))
        .select(method, "record_ts", F.inline(observed_fields))
        .groupBy(method, "field_name", "json_type")
        .agg(
            F.count("*").alias("payloads"),
            F.min("record_ts").alias("first_seen"),
            F.max("record_ts").alias("last_seen"),
        )
        .withColumn("in_schema", F.coalesce(*in_schema_checks))
    )
