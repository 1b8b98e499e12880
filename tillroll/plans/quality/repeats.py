"""Detect double-counted and double-charged payments, since the application never deduplicates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import sum_where
from tillroll.functions.times import MINUTE, shift_timestamp, utc_date
from tillroll.operators.ordered import Timeline, previous, running_count, scan
from tillroll.operators.routing import accepted
from tillroll.operators.states import TRANSACTION_KEY, get_first_arrivals
from tillroll.sources import inputs


def duplicate_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum accepted payments that duplicate an earlier id, per method and day."""
    payments = accepted(inputs.archive(spark, data_dir))
    is_duplicate = F.col("transaction_id").isNotNull() & (F.col("arrival") > 1)
    return (
        scan(payments, TRANSACTION_KEY, ["seq"], arrival=running_count())
        .groupBy("payment_method", utc_date("record_ts").alias("record_date"))
        .agg(
            F.count("*").alias("accepted"),
            F.sum("amount").alias("total_amount"),
            F.count_if(is_duplicate).alias("repeats"),
            sum_where(is_duplicate, F.col("amount")).alias("repeat_amount"),
        )
    )


def double_charge_suspects(
    spark: SparkSession, data_dir: str, within: timedelta = MINUTE
) -> DataFrame:
    """Find charges that match a recent one on user, card or wallet, and amount but not on id.

    Resent records are deduplicated first, so only distinct transactions are compared.
    """
    charge_key = ["payment_method", "user_id", "payment_reference", "amount"]
    charges = (
        accepted(inputs.archive(spark, data_dir))
        .filter(F.col("amount") > 0)
        .select(*charge_key, "transaction_id", "record_ts", "seq")
        .dropna()
    )
    with_previous = Timeline(charges, charge_key, ["record_ts", "seq"]).scan(
        get_first_arrivals(charges, TRANSACTION_KEY),
        before=previous("transaction_id", "record_ts"),
    )
    return with_previous.filter(
        F.col("before.record_ts") >= shift_timestamp("record_ts", -within)
    ).select(
        "payment_method",
        "seq",
        "transaction_id",
        "user_id",
        "amount",
        "record_ts",
        F.col("before.transaction_id").alias("previous_transaction_id"),
        F.col("before.record_ts").alias("previous_ts"),
    )
