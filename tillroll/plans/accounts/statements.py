"""Per-user statements and spend rankings, accurate to the cent."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import round_to_cents, sum_where
from tillroll.functions.status import is_accepted, is_declined
from tillroll.functions.times import utc_date, utc_month
from tillroll.operators.routing import accepted
from tillroll.schemas import CARD, GPAY
from tillroll.sources import inputs
from tillroll.sources.tables import Table
from tillroll.workspace import run_folder


def write_statements(payments: DataFrame, path: str) -> Table:
    """Write monthly user statements from all payments to date; reruns replace month partitions."""
    method = F.col("payment_method")
    # Each window partition is small: one row per month for a single user.
    user_window = Window.partitionBy("user_id").orderBy("month_start")
    statements = (
        payments.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", utc_month("record_ts").alias("month_start"))
        .agg(
            F.count_if(is_accepted()).alias("accepted"),
            F.count_if(is_declined()).alias("declined"),
            sum_where(is_accepted() & (method == CARD), round_to_cents()).alias(
                "card_amount"
            ),
            sum_where(is_accepted() & (method == GPAY), round_to_cents()).alias(
                "gpay_amount"
            ),
        )
        .withColumn(
            "amount_to_date",
            F.sum(F.col("card_amount") + F.col("gpay_amount")).over(user_window),
        )
    )
    table = Table(payments.sparkSession, path, partition_by=["month_start"])
    table.replace_partitions(statements)
    return table


def user_monthly_statement(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build each user's monthly statement across both methods, with a running total."""
    folder = folder or run_folder(spark, "statements")
    return write_statements(inputs.archive(spark, data_dir), folder).read()


def top_users_per_day(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the top users by accepted amount per method and day, breaking ties by lowest id."""
    day_key = ["payment_method", "record_date"]
    # Spark applies the limit in each task before the shuffle, so no task gets all of a day's users.
    rank_window = Window.partitionBy(*day_key).orderBy(
        F.desc("total_amount"), "user_id"
    )
    return (
        accepted(inputs.archive(spark, data_dir))
        .filter(F.col("user_id").isNotNull())
        .withColumn("record_date", utc_date("record_ts"))
        .groupBy(*day_key, "user_id")
        .agg(
            F.count("*").alias("payments"),
            F.sum(round_to_cents()).alias("total_amount"),
        )
        .withColumn("spend_rank", F.row_number().over(rank_window))
        .filter(F.col("spend_rank") <= top_n)
        .select(*day_key, "spend_rank", "user_id", "payments", "total_amount")
    )
