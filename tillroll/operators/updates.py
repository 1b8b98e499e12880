"""Running total and open-window count after each payment, computed with one shuffle.

Each method's payments are split into slices of consecutive ``seq``. A small aggregation computes
the metrics at the start of each slice, and window functions accumulate from there within it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.times import MINUTE, period_start
from tillroll.operators.ordered import SLICE_COLUMN, Timeline

_SLICE_KEY = ("payment_method", SLICE_COLUMN)


def add_running_metrics(payments: DataFrame) -> DataFrame:
    """Add ``total_amount``, ``window_start`` and ``tx_count`` to accepted payments.

    A late payment updates the total but not a window count, so its ``tx_count`` is null.
    """
    timeline = Timeline(payments, ["payment_method"], ["seq"])
    sliced = timeline.sliced(payments).withColumn(
        "window_start", period_start("record_ts", MINUTE)
    )

    minute = F.col("window_start")
    prior_open = F.col("was_open")
    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy("seq")
    running_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.nvl("total_before", F.lit(0.0)) + F.sum("amount").over(running_frame)
    open_minute = F.greatest(prior_open["minute"], F.max(minute).over(running_frame))
    prior_count = F.when(minute == prior_open["minute"], prior_open["count"]).otherwise(
        0
    )
    row_num = F.row_number().over(
        Window.partitionBy(*_SLICE_KEY, minute).orderBy("seq")
    )
    # Safe to broadcast: one row per slice, bounded by MAX_SLICES.
    return sliced.join(
        F.broadcast(_prior_slice_metrics(sliced)), list(_SLICE_KEY), "left"
    ).select(
        *payments.columns,
        total.alias("total_amount"),
        minute,
        F.when(minute == open_minute, prior_count + row_num).alias("tx_count"),
    )


def _prior_slice_metrics(df: DataFrame) -> DataFrame:
    """Return ``total_before`` and the open minute and count (``was_open``) at each slice start."""
    method_window = Window.partitionBy("payment_method").orderBy(SLICE_COLUMN)
    preceding_frame = method_window.rowsBetween(Window.unboundedPreceding, -1)
    # While a minute is open, it is the latest minute in every slice that contains it.
    minute_window = Window.partitionBy("payment_method", "minute").orderBy(SLICE_COLUMN)
    return (
        df.groupBy(*_SLICE_KEY, "window_start")
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("count"))
        .groupBy(*_SLICE_KEY)
        .agg(
            F.sum("amount").alias("amount"),
            F.max("window_start").alias("minute"),
            F.max_by("count", "window_start").alias("count"),
        )
        .withColumn("total_before", F.sum("amount").over(preceding_frame))
        .withColumn("count", F.sum("count").over(minute_window))
        .withColumn(
            "was_open", F.max(F.struct("minute", "count")).over(preceding_frame)
        )
        .select(*_SLICE_KEY, "total_before", "was_open")
    )
