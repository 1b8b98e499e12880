"""Samples for manual audit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.status import outcome
from tillroll.functions.times import utc_date
from tillroll.sources import inputs

_STRATUM = ("payment_method", "record_date", "outcome")
# Per-task candidates are first reduced in this many salt buckets, so no single task receives them
# all. Bucket assignment does not affect the sample.
_SAMPLE_BUCKETS = 256


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample ``size`` payments per method, day and outcome, weighted to represent the stratum.

    Selection uses a hash of each payment's key, so the sample is deterministic.
    """
    payments = inputs.archive(spark, data_dir).withColumns(
        {"record_date": utc_date("record_ts"), "outcome": outcome()}
    )
    stratum_counts = payments.groupBy(*_STRATUM).agg(F.count("*").alias("payments"))
    hashed = payments.withColumns(
        {
            "lot": F.xxhash64(F.lit(seed), "payment_method", "seq"),
            "heat": F.spark_partition_id() % _SAMPLE_BUCKETS,
        }
    )
    candidates = _bottom_k_per_key(hashed, [*_STRATUM, "heat"], size)
    weight = F.col("payments") / F.least("payments", F.lit(size))
    return (
        _bottom_k_per_key(candidates, _STRATUM, size)
        .join(stratum_counts, list(_STRATUM))
        .select(
            "payment_method",
            "seq",
            "record_date",
            "outcome",
            "transaction_id",
            "amount",
            weight.alias("sample_weight"),
        )
    )


def _bottom_k_per_key(df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` rows with the lowest hash per key.

    Spark applies the limit in each task before the shuffle, so no task receives all of a key's rows.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy("lot", "seq"))
    return df.withColumn("place", row_num).filter(F.col("place") <= k)
