"""Point-in-time results for logged lookup requests, based on record time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import (
    MINUTE,
    period_start,
    timestamp_sequence,
    shift_timestamp,
)
from tillroll.operators.aggregates import WINDOW_KEY
from tillroll.operators.joins import join_lookup
from tillroll.operators.lateness import mark_late
from tillroll.operators.lookups import (
    LOOK_BACK,
    TOTAL_AMOUNT_ENDPOINT,
    TX_COUNT,
    get_endpoint_calls,
)
from tillroll.operators.routing import accepted
from tillroll.operators.temporal import sums_as_of
from tillroll.sources import inputs
from tillroll.workspace import materialise


def total_amount_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each total-amount call, the method's accepted payments and money up to its time."""
    return sums_as_of(
        materialise(
            get_endpoint_calls(
                inputs.lookup_requests(spark, data_dir), TOTAL_AMOUNT_ENDPOINT
            )
        ),
        accepted(inputs.archive(spark, data_dir)),
        ["payment_method"],
        {"payments": F.lit(1), "total_amount": F.col("amount")},
    )


def recent_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per count request and recent minute; the open window has a partial count."""
    requests = materialise(
        get_endpoint_calls(inputs.lookup_requests(spark, data_dir), TX_COUNT)
    )
    request_minute = period_start("requested_at", MINUTE)
    request_windows = requests.select(
        "payment_method", request_minute, F.lit(True)
    ).toDF(*WINDOW_KEY, "asked")
    on_time = (
        mark_late(accepted(inputs.archive(spark, data_dir)))
        .filter(~F.col("is_late"))
        .withColumn("window_start", period_start("record_ts", MINUTE))
    )
    # Keep per-timestamp granularity only for windows that contain a request.
    pre_aggregated = materialise(
        join_lookup(on_time, request_windows.distinct(), WINDOW_KEY)
        .groupBy(
            *WINDOW_KEY, F.when(F.col("asked"), F.col("record_ts")).alias("record_ts")
        )
        .agg(F.count("*").alias("payments"), F.min("seq").alias("seq"))
    )

    prior_minutes = timestamp_sequence(
        shift_timestamp(request_minute, -MINUTE), LOOK_BACK // MINUTE, -MINUTE
    )
    look_back_windows = requests.withColumn(
        "window_start", F.explode(prior_minutes)
    ).filter(F.col("window_start") >= shift_timestamp("requested_at", -LOOK_BACK))
    minute_counts = pre_aggregated.groupBy(*WINDOW_KEY).agg(
        F.sum("payments").alias("tx_count")
    )
    closed_windows = join_lookup(look_back_windows, minute_counts, WINDOW_KEY, "inner")

    open_windows = sums_as_of(
        requests.withColumn("window_start", request_minute),
        pre_aggregated.filter(F.col("record_ts").isNotNull()),
        WINDOW_KEY,
        {"tx_count": F.col("payments")},
    ).filter(F.col("tx_count") > 0)

    columns = ["request_id", *WINDOW_KEY, "tx_count"]
    return closed_windows.select(*columns).union(open_windows.select(*columns))
