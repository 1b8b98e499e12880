"""Decline breakdowns by provider and card validity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.instruments import card_state, provider
from tillroll.functions.money import sum_where
from tillroll.functions.status import is_accepted, is_declined
from tillroll.functions.times import HOUR, period_start, utc_date
from tillroll.sources import inputs


def decline_rate_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly decline rate of each card network and wallet bank."""
    return (
        inputs.archive(spark, data_dir)
        .groupBy(
            "payment_method",
            provider().alias("provider"),
            period_start("record_ts", HOUR).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("payments"), F.count_if(is_declined()).alias("declined")
        )
        .withColumn("decline_rate", F.col("declined") / F.col("payments"))
    )


def expired_card_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily outcomes and accepted amounts for valid, expired and unreadable cards."""
    return (
        inputs.read_card_archive(spark, data_dir)
        .groupBy(
            utc_date("record_ts").alias("record_date"), card_state().alias("card_state")
        )
        .agg(
            F.count("*").alias("payments"),
            F.count_if(is_declined()).alias("declined"),
            sum_where(is_accepted(), F.col("amount")).alias("accepted_amount"),
        )
    )
