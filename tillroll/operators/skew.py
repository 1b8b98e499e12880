"""Detection of hot keys: keys with too many rows for a single task.

Like Spark's range partitioning, this uses a sample sized by the number of shuffle partitions
rather than the data volume. The sample only affects how work is partitioned, never the results.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.workspace import materialise

SAMPLES_PER_SLICE = 16
SLICES_PER_PARTITION = 4
MAX_SLICES = 32_768
MAX_SAMPLED_SHARE = 0.25

_INITIAL_SAMPLE_FRACTION = 0.01


def slice_count(spark: SparkSession) -> int:
    """Return the number of equal slices per table. A key with more rows than one slice is hot."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return min(MAX_SLICES, SLICES_PER_PARTITION * num_partitions)


def sample_for_planning(df: DataFrame) -> list[Row]:
    """Collect a uniform sample of about `SAMPLES_PER_SLICE` rows per slice.

    A single pass counts the rows and materialises an initial sample. The input is scanned again
    only if that sample is too small.
    """
    target_size = SAMPLES_PER_SLICE * slice_count(df.sparkSession)
    observation = Observation()
    observed = df.observe(observation, F.count("*").alias("rows"))
    initial_sample = materialise(
        observed.sample(fraction=_INITIAL_SAMPLE_FRACTION, seed=1)
    )
    fraction = min(MAX_SAMPLED_SHARE, target_size / max(observation.get["rows"], 1))
    if fraction <= _INITIAL_SAMPLE_FRACTION:
        df = initial_sample
        fraction = fraction / _INITIAL_SAMPLE_FRACTION
    return df.sample(fraction=fraction, seed=0).collect()


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each hot key. There are fewer hot keys than slices."""
    key_counts = Counter(
        key_hash for key_hash, in sample_for_planning(df.select(F.xxhash64(*keys)))
    )
    return [
        key_hash for key_hash, count in key_counts.items() if count > SAMPLES_PER_SLICE
    ]
