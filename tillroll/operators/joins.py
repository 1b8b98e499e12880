"""Joins of large, possibly skewed DataFrames to lookup tables with few rows per key."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.sizes import estimate_memory_size
from tillroll.operators.skew import find_hot_key_hashes
from tillroll.workspace import IntermediateTable

# Applies unless the session sets a threshold. Spark's own default is lower because it is meant
# for estimates, whereas these sizes are measured.
DEFAULT_BROADCAST_LIMIT = "128m"


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table with an in-memory ``size`` in bytes.

    It is broadcast if that size is within ``spark.sql.autoBroadcastJoinThreshold``.
    """

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialise ``df`` and measure its size.

        Otherwise Spark would shuffle both sides of the join before knowing the size.
        """
        materialised = IntermediateTable(df, size=estimate_memory_size(df.schema))
        return cls(materialised.rows, materialised.measures["size"])

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= _broadcast_limit(self.rows.sparkSession)

    def renamed(self, **columns: str) -> "Lookup":
        """Return this lookup with the given columns renamed."""
        return Lookup(self.rows.withColumnsRenamed(columns), self.size)

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` (the left side) to the lookup table.

        Args:
            like: a DataFrame with the same join keys that is cheaper to sample for hot keys.
                Only used when the table is too large to broadcast.
        """
        if self.is_small:
            return df.join(F.broadcast(self.rows), list(keys), how)
        hot_hashes = find_hot_key_hashes(df if like is None else like, keys)
        return join_skewed(df, self.rows, keys, how, hot_hashes)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that is likely, but not guaranteed, to be small."""
    return Lookup.of(lookup_df).join(df, keys, how)


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``df`` to a large table, with a broadcast join for hot keys and a shuffle for the rest.

    Rows with hot keys are not shuffled. The broadcast size is bounded by the number of slices
    times the lookup table's rows per key.

    Args:
        hot_hashes: the result of `find_hot_key_hashes` for ``df``, if already computed.
    """
    hot_hashes = find_hot_key_hashes(df, keys) if hot_hashes is None else hot_hashes
    if not hot_hashes:
        return df.join(lookup_df, list(keys), how)
    is_hot = F.xxhash64(*keys).isin(*hot_hashes)
    hot_joined = df.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), list(keys), how
    )
    return df.filter(~is_hot).join(lookup_df, list(keys), how).unionByName(hot_joined)


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold", DEFAULT_BROADCAST_LIMIT
    )
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")
