"""Trade-off analysis for the pending transaction timeout and the deduplication TTL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import MINUTE, to_micros
from tillroll.operators.lateness import mark_late
from tillroll.operators.ordered import first_value, running_count, scan
from tillroll.operators.states import TRANSACTION_KEY, pending_period_aggregates
from tillroll.sources import inputs

HORIZON_MINUTES = (1, 5, 15, 60, 360, 1440)


def pending_timeout_tradeoff(
    spark: SparkSession, data_dir: str, minutes: Sequence[int] = HORIZON_MINUTES
) -> DataFrame:
    """Count the false alarms that each candidate timeout would raise on pending transactions.

    ``false_alarms`` counts transactions resolved after the timeout. ``never_decided`` counts
    those with no ``SUCCESS`` or ``FAILED`` record, which are reported regardless of the timeout.
    """
    pending_micros = F.unix_micros("decided_at") - F.unix_micros("pending_since")
    timeout_micros = F.col("timeout_minutes").cast("long") * to_micros(MINUTE)
    return (
        inputs.archive(spark, data_dir)
        .filter(F.col("transaction_id").isNotNull())
        .groupBy(*TRANSACTION_KEY)
        .agg(*pending_period_aggregates())
        .filter(F.col("pending_since").isNotNull())
        .withColumn("timeout_minutes", F.explode(F.lit(list(minutes))))
        .groupBy("payment_method", "timeout_minutes")
        .agg(
            F.count("*").alias("pending"),
            F.count_if(pending_micros <= timeout_micros).alias("decided_in_time"),
            F.count_if(pending_micros > timeout_micros).alias("false_alarms"),
            F.count_if(pending_micros.isNull()).alias("never_decided"),
        )
    )


def resend_memory_tradeoff(
    spark: SparkSession, data_dir: str, minutes: Sequence[int] = HORIZON_MINUTES
) -> DataFrame:
    """Count the resends that a consumer would miss with each candidate deduplication TTL.

    The sinks do not drop resends, so each consumer must deduplicate by method, id and status.
    A record's state is assumed to expire once the method's latest record time is
    ``memory_minutes`` past the end of that record's minute. Resends do not reset the TTL.
    """
    payments = inputs.archive(spark, data_dir)
    numbered_records = scan(
        payments.filter(F.col("transaction_id").isNotNull()),
        [*TRANSACTION_KEY, "status"],
        ["seq"],
        copy_no=running_count(),
        original_ts=first_value(F.col("record_ts")),
    )
    # A resend is missed exactly when its original, arriving in its place, would be marked late.
    resends = numbered_records.filter(F.col("copy_no") > 1).withColumn(
        "record_ts", F.col("original_ts")
    )
    ttls = {str(ttl_minutes): ttl_minutes * MINUTE for ttl_minutes in minutes}
    return (
        mark_late(resends, ttls, clock_setters=payments)
        .groupBy("payment_method")
        .agg(
            F.count("*").alias("resends"),
            *(F.count_if(name).alias(name) for name in ttls)
        )
        .unpivot(["payment_method", "resends"], list(ttls), "memory_minutes", "missed")
        .select(
            "payment_method", F.col("memory_minutes").cast("int"), "resends", "missed"
        )
    )
