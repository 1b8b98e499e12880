"""Running totals of accepted payments per user."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import round_to_cents, amount_overflow_reason
from tillroll.operators.routing import accepted
from tillroll.streaming.job import AggregateJob
from tillroll.streaming.replay import DEFAULT_DELIVERIES, replay_archive
from tillroll.workspace import run_folder


class UserTotals(AggregateJob):
    """Aggregates accepted payments by user and method: count, cent-exact total, latest timestamp."""

    key = ("user_id", "payment_method")

    def unusable(self) -> Column:
        return amount_overflow_reason()

    def aggregate(self, payments_df: DataFrame) -> DataFrame:
        return (
            accepted(payments_df)
            .filter(F.col("user_id").isNotNull())
            .groupBy(*self.key)
            .agg(
                F.count("*").alias("payments"),
                F.sum(round_to_cents()).alias("total_amount"),
                F.max("record_ts").alias("last_record_ts"),
            )
        )


def stream_user_totals(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the archive into a running total per user and method."""
    job = UserTotals(spark, folder or run_folder(spark, "user-totals"))
    replay_archive(job, data_dir, deliveries, "user_id", "amount", "status")
    return job.table.read()
