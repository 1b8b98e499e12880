"""Single-pass, sketch-based estimates of active users, heavy hitters and amount quantiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.sketches import distinct_estimate, distinct_sketch
from tillroll.functions.times import utc_date
from tillroll.operators.routing import accepted
from tillroll.sources import inputs
from tillroll.sources.tables import overwrite_table
from tillroll.workspace import run_folder

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# At this size, a frequent-items sketch has a count error of at most 0.05% of its input rows.
_MAX_TRACKED_USERS = 6_000
# Pre-merge partial sketches in this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 256


def daily_user_sketches(payments: DataFrame) -> DataFrame:
    """Build an HLL sketch of paying users per method and day. Sketches merge losslessly."""
    return (
        accepted(payments)
        .filter(F.col("user_id").isNotNull())
        .groupBy("payment_method", utc_date("record_ts").alias("record_date"))
        .agg(distinct_sketch("user_id").alias("users"))
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day active users using only the daily sketches."""
    window_end_dates = F.sequence("record_date", F.date_add("record_date", 6))
    is_same_day = F.col("age") == 0
    return (
        sketches.select(
            "users", F.posexplode(window_end_dates).alias("age", "record_date")
        )
        .groupBy("record_date")
        .agg(
            F.bool_or(is_same_day).alias("is_active"),
            F.hll_union_agg(F.when(is_same_day, F.col("users"))).alias("day"),
            F.hll_union_agg("users").alias("week"),
        )
        .filter("is_active")
        .select(
            "record_date",
            distinct_estimate("day").alias("approx_users_1d"),
            distinct_estimate("week").alias("approx_users_7d"),
        )
    )


def approx_rolling_active_users(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the archive's daily sketches, and estimate daily and weekly active users from them."""
    sketches = daily_user_sketches(inputs.archive(spark, data_dir))
    return estimate_active_users(
        overwrite_table(sketches, folder or run_folder(spark, "user-sketches"))
    )


def approx_daily_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of accepted amounts per method and day, with exact min and max."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "amount", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        accepted(inputs.archive(spark, data_dir))
        .groupBy("payment_method", utc_date("record_ts").alias("record_date"))
        .agg(
            F.count("*").alias("payments"),
            F.min("amount").alias("min_amount"),
            *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
            F.max("amount").alias("max_amount"),
        )
    )


def approx_heavy_users(
    spark: SparkSession, data_dir: str, min_share: float = 0.004
) -> DataFrame:
    """Return users estimated to account for at least ``min_share`` of a method's payments."""
    max_tracked = F.lit(_MAX_TRACKED_USERS)
    top_k = F.lit(min(_MAX_TRACKED_USERS, int(2 / min_share)))
    sketch = F.call_function("approx_top_k_accumulate", "user_id", max_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_tracked)
    return (
        inputs.archive(spark, data_dir)
        .filter(F.col("user_id").isNotNull())
        .select("payment_method", "user_id")
        .groupBy("payment_method", F.spark_partition_id() % _MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("payments"))
        .groupBy("payment_method")
        .agg(merged_sketch.alias("sketch"), F.sum("payments").alias("method_payments"))
        .select(
            "*", F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k))
        )
        .filter(F.col("count") >= F.col("method_payments") * min_share)
        .select(
            "payment_method",
            F.col("item").alias("user_id"),
            F.col("count").alias("approx_payments"),
            "method_payments",
        )
    )
