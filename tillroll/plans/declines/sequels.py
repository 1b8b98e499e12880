"""User behaviour after a decline: recoveries, decline streaks and payment method switches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.status import is_accepted, is_declined, outcome
from tillroll.functions.times import MINUTE, shift_timestamp
from tillroll.operators.ordered import (
    last_non_null,
    previous,
    running_count,
    running_sum,
    scan,
)
from tillroll.schemas import CARD
from tillroll.sources import inputs
from tillroll.workspace import materialise

# Order by record time; on ties, CARD sorts before GPAY.
_USER_ORDER = ("record_ts", "payment_method", "seq")


def dead_letter_recovery(
    spark: SparkSession, data_dir: str, within: timedelta = 10 * MINUTE
) -> DataFrame:
    """Match each decline to the user's next accepted payment of the same amount.

    The recovery columns are null if there is no such payment in the ``within`` interval.
    """
    # Sort newest first, with declines before accepted payments at the same timestamp, so the last
    # accepted payment seen is the earliest one strictly after the decline.
    sort_cols = {
        "age": -F.unix_micros("record_ts"),
        "is_accepted": is_accepted(),
        "is_card": F.col("payment_method") == CARD,
        "reverse_seq": F.bitwise_not("seq"),
    }
    payments = (
        inputs.archive(spark, data_dir)
        .filter(is_declined() | F.col("user_id").isNotNull())
        .withColumns(sort_cols)
    )
    accepted = F.when(
        F.col("is_accepted"), F.struct("payment_method", "seq", "record_ts")
    )
    matched = scan(
        payments, ["user_id", "amount"], list(sort_cols), paid=last_non_null(accepted)
    )

    recovery = F.when(
        F.col("paid.record_ts") <= shift_timestamp("record_ts", within), F.col("paid")
    )
    return matched.filter(~F.col("is_accepted")).select(
        "payment_method",
        "seq",
        "transaction_id",
        "user_id",
        "amount",
        recovery["payment_method"].alias("recovered_method"),
        recovery["seq"].alias("recovered_seq"),
        recovery["record_ts"].alias("recovered_ts"),
    )


def decline_streaks(
    spark: SparkSession, data_dir: str, min_declines: int = 3
) -> DataFrame:
    """Find each user's runs of consecutive declines, with the time of the next accepted payment."""
    payments = _payments_with_user(spark, data_dir).withColumn(
        "declined", is_declined()
    )
    record_ts = F.col("record_ts")
    declined = F.col("declined")
    accepted_flag = (~declined).cast("long")
    # Gaps and islands: a streak and the payment that ends it have the same number of preceding
    # accepted payments.
    streaks = materialise(
        scan(payments, ["user_id"], _USER_ORDER, accepted=running_sum(accepted_flag))
        .groupBy(
            "user_id", (F.col("accepted") - accepted_flag).alias("accepted_before")
        )
        .agg(
            F.count_if(declined).alias("declines"),
            F.min(record_ts).alias("started_at"),
            F.max(F.when(declined, record_ts)).alias("ended_at"),
            F.max(F.when(~declined, record_ts)).alias("next_accepted_at"),
        )
        .filter(F.col("declines") >= max(min_declines, 1))
    )
    return scan(
        streaks, ["user_id"], ["accepted_before"], streak_no=running_count()
    ).select(
        "user_id",
        F.col("streak_no").cast("int"),
        *("declines", "started_at", "ended_at", "next_accepted_at"),
    )


def method_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the method transition matrix of users' consecutive payments, by previous outcome."""
    payments = _payments_with_user(spark, data_dir).withColumn("outcome", outcome())
    # This window runs over at most eight rows, one per matrix cell.
    from_state_window = Window.partitionBy("from_method", "from_outcome")
    return (
        scan(
            payments,
            ["user_id"],
            _USER_ORDER,
            before=previous("payment_method", "outcome"),
        )
        .filter(F.col("before").isNotNull())
        .groupBy(
            F.col("before.payment_method").alias("from_method"),
            F.col("before.outcome").alias("from_outcome"),
            F.col("payment_method").alias("to_method"),
        )
        .agg(F.count("*").alias("transitions"))
        .withColumn(
            "transition_share",
            F.col("transitions") / F.sum("transitions").over(from_state_window),
        )
    )


def _payments_with_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.archive(spark, data_dir).filter(F.col("user_id").isNotNull())
