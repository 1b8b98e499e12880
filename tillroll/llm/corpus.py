"""Helpers for reading, hashing, partitioning and deduplicating the corpus tables."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import Lookup

_ROW_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def text_key() -> Column:
    """Return the first 128 bits of the text's SHA-256, to shuffle in place of the full text."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def text_size() -> Column:
    """Return the text's size in bytes plus row overhead, so empty texts have a nonzero size."""
    return F.octet_length(text_or_empty()).cast("long") + _ROW_OVERHEAD_BYTES


def corpus_size(documents: DataFrame) -> int:
    """Return the sum of `text_size` over all documents."""
    return documents.select(F.sum(text_size())).first()[0] or 0


def partition_count(total_size: int, target_size: int) -> int:
    """Return the number of partitions of about ``target_size`` for ``total_size``, at least 1."""
    return max(1, ceil(total_size / target_size))


def hash_partition_id(key: str, num_partitions: int) -> Column:
    """Hash the key to a partition id below ``num_partitions``, regardless of input partitioning."""
    return F.pmod(F.xxhash64(key), F.lit(num_partitions))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``order_by`` value per id.

    Only the ids are shuffled to detect duplicates, and usually there are none.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_ids = df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    if duplicate_ids.isEmpty():
        return df
    lookup = Lookup.of(duplicate_ids)
    row = F.struct(*map(column, df.columns))
    deduplicated = (
        lookup.join(df, [key], "left_semi")
        .groupBy(key)
        .agg(F.max_by(row, F.struct(order_by, F.to_json(row))).alias("row"))
    )
    return deduplicated.select("row.*").unionByName(lookup.join(df, [key], "left_anti"))
