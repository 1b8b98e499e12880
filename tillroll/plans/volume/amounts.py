"""The distribution of accepted amounts, for setting limits and review thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ordered import running_sum, scan
from tillroll.operators.routing import accepted
from tillroll.sources import inputs
from tillroll.workspace import materialise

PER_MILLE = (10, 250, 500, 750, 900, 990, 999)


def amount_percentiles(
    spark: SparkSession, data_dir: str, per_mille: Sequence[int] = PER_MILLE
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the accepted amounts per method.

    Spark's exact percentile collects all of a group's values in one task. To avoid that, this
    counts each distinct amount and derives its rank range from a distributed running sum.
    """
    amount_counts = materialise(
        accepted(inputs.archive(spark, data_dir))
        .groupBy("payment_method", "amount")
        .count()
    )
    method_counts = amount_counts.groupBy("payment_method").agg(
        F.sum("count").alias("payments")
    )
    ranked = scan(
        amount_counts, ["payment_method"], ["amount"], up_to=running_sum(F.col("count"))
    )

    count_below = F.col("up_to") - F.col("count")
    cumulative_count = F.col("up_to")
    scaled_rank = F.col("per_mille") * F.col("payments")
    # Safe to broadcast: there is only one row per method.
    return (
        ranked.join(F.broadcast(method_counts), "payment_method")
        .withColumn("per_mille", F.explode(F.lit(list(per_mille))))
        .filter(
            (count_below * 1000 < scaled_rank)
            & (scaled_rank <= cumulative_count * 1000)
        )
        .select("payment_method", "per_mille", "payments", "amount")
    )
