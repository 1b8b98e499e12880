"""Daily peak payment count over a sliding 60-second window.

Per-second counts give lower and upper bounds on each window's count. Exact counts are computed
only for the seconds that could contain a daily peak, so the full archive is never shuffled.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    to_micros,
    micros_since_period_start,
    period_index,
    utc_date,
)
from tillroll.operators.joins import join_lookup
from tillroll.sources import inputs

_WINDOW_SECONDS = MINUTE // SECOND
_SECONDS_PER_DAY = DAY // SECOND


def daily_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak load per method and day, and the time it was first reached.

    A payment's load is the count of same-method payments in the 60-second window ending with it.
    """
    payments = inputs.archive(spark, data_dir).select(
        "payment_method",
        period_index("record_ts", SECOND).alias("second"),
        micros_since_period_start("record_ts", SECOND).alias("offset"),
    )
    sliding_counts = _exact_window_counts(payments, _candidate_seconds(payments))
    first_peak_ts = F.min_by("at", F.struct(-F.col("load"), "at"))
    return sliding_counts.groupBy(
        "payment_method", utc_date("at").alias("record_date")
    ).agg(F.max("load").alias("peak_count"), first_peak_ts.alias("peak_ts"))


def _candidate_seconds(payments: DataFrame) -> DataFrame:
    """Find the seconds that may contain a peak; ``base`` is the count for the prior 60 seconds."""
    second, count = F.col("second"), F.col("count")
    record_day = F.floor(second / _SECONDS_PER_DAY)
    window_end_day = F.floor((second + _WINDOW_SECONDS) / _SECONDS_PER_DAY)
    day_window = Window.partitionBy("payment_method", "day")
    ordered_window = day_window.orderBy(second)
    return (
        payments.groupBy("payment_method", second)
        .count()
        .withColumn("day", F.explode(F.sequence(record_day, window_end_day)))
        .withColumns(
            {
                "base": F.nvl(
                    F.sum(count).over(
                        ordered_window.rangeBetween(-_WINDOW_SECONDS, -1)
                    ),
                    F.lit(0),
                ),
                "surely_reached": F.sum(count).over(
                    ordered_window.rangeBetween(1 - _WINDOW_SECONDS, 0)
                ),
            }
        )
        .filter(F.col("day") == record_day)
        .withColumn("to_beat", F.max("surely_reached").over(day_window))
        .filter(F.col("base") + count >= F.col("to_beat"))
        .select("payment_method", second.alias("candidate"), "base")
    )


def _exact_window_counts(payments: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the exact sliding-window count at each payment time in the candidate seconds."""
    candidate = F.col("candidate")
    boundary_seconds = candidates.withColumn(
        "second", F.explode(F.array(candidate, candidate - _WINDOW_SECONDS))
    )
    is_entering = F.col("second") == candidate
    # Ties are aggregated first, so a partition has at most one row per microsecond of one second.
    running_window = Window.partitionBy("payment_method", candidate).orderBy("offset")
    return (
        join_lookup(payments, boundary_seconds, ["payment_method", "second"], "inner")
        .groupBy("payment_method", candidate, "base", "offset")
        .agg(
            F.count_if(is_entering).alias("entering"),
            F.count_if(~is_entering).alias("leaving"),
        )
        .withColumn(
            "change", F.sum(F.col("entering") - F.col("leaving")).over(running_window)
        )
        .filter(F.col("entering") > 0)
        .select(
            "payment_method",
            F.timestamp_micros(candidate * to_micros(SECOND) + F.col("offset")).alias(
                "at"
            ),
            (F.col("base") + F.col("change")).alias("load"),
        )
    )
