"""Consistency checks across a deployment's outputs, to run after a crash, restore or upgrade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import sum_where
from tillroll.functions.status import is_declined
from tillroll.operators.routing import DEAD_LETTER, METHOD_SINKS, UNIFIED
from tillroll.operators.unify import union_all
from tillroll.sources.outputs import Outputs

# Floating-point sums vary with order, but by far less than this fraction of the gross amount.
_ROUNDING_TOLERANCE = 1e-9


def check_outputs(outputs: Outputs) -> DataFrame:
    """Return each output's control totals per method, with failed checks listed in ``problems``.

    The outputs commit sequentially, so run this while the application is stopped. Tables seeded
    from an archive without a backfill of the sinks are also reported, as intended.
    """
    sink, amount = F.col("sink_name"), F.col("amount")
    sink_metrics = (
        outputs.sinks.read(only=["payment_method", "amount", "status"])
        .groupBy("payment_method")
        .agg(
            F.count_if(sink == UNIFIED).alias("unified_rows"),
            F.count_if(sink.isin(*METHOD_SINKS.values())).alias("method_rows"),
            F.count_if(is_declined() != (sink == DEAD_LETTER)).alias("misrouted_rows"),
            sum_where(sink == UNIFIED, amount).alias("unified_amount"),
            sum_where(sink == UNIFIED, F.abs(amount)).alias("moved"),
        )
    )
    counts = outputs.counts.read().select(
        "payment_method", F.col("tx_count").alias("counted")
    )
    metrics = union_all(sink_metrics, outputs.totals.read(), counts)

    difference = F.abs(F.col("total_amount") - F.col("unified_amount"))
    checks = {
        "misrouted": F.col("misrouted_rows") > 0,
        "method_sink_differs": F.col("method_rows") != F.col("unified_rows"),
        "total_differs": difference > _ROUNDING_TOLERANCE * F.col("moved"),
        "counted_too_many": F.col("counted") > F.col("unified_rows"),
    }
    failures = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    return (
        metrics.groupBy("payment_method")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in metrics.drop("payment_method").columns
            )
        )
        .fillna(0)
        .withColumn("problems", failures)
        .drop("moved")
    )
