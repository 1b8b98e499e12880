"""A Bloom filter of transaction ids, stored as a table.

Spark's built-in Bloom filter is a single array in one process and does not scale to billions of
ids. This is a split-block filter (Putze, Sanders and Singler, 2007): each id hashes to one row and
to one bit in each of that row's words. The filter is built with an aggregation and probed with a
join, both on a uniformly distributed hash key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import inputs
from tillroll.sources.tables import Table
from tillroll.workspace import run_folder

# Eight 64-bit words for 36 ids: under two bytes per id, and about 0.2% false positives.
_WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))
_IDS_PER_BLOCK = 36


class IdBloomFilter:
    """A table-backed Bloom filter of ids, with no false negatives and a low false positive rate."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    def build(self, payments: DataFrame) -> None:
        """Build the filter from non-null ``transaction_id`` values, replacing any existing one."""
        ids = payments.select("transaction_id").dropna()
        (distinct_count,) = ids.agg(F.approx_count_distinct("transaction_id")).first()
        num_blocks = distinct_count // _IDS_PER_BLOCK + 1
        words = (
            F.bit_or(_bit_mask(index)).alias(name)
            for index, name in enumerate(_WORD_COLUMNS)
        )
        self.table.replace(
            ids.groupBy(_block_index(num_blocks)).agg(*words),
            progress={"blocks": num_blocks},
        )

    def screen(self, ids: DataFrame) -> DataFrame:
        """Probe the filter and add ``maybe_known``. Expects distinct ``transaction_id`` values."""
        commit = self.table.latest()
        blocks = self.table.read(commit)
        hits = (
            F.col(name).bitwiseAND(_bit_mask(index)) != 0
            for index, name in enumerate(_WORD_COLUMNS)
        )
        return (
            ids.select("*", _block_index(commit.progress["blocks"]))
            .join(blocks, "block", "left")
            .select(
                *ids.columns, F.nvl(F.least(*hits), F.lit(False)).alias("maybe_known")
            )
        )


def approx_known_id_screen(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Test imported ids against a Bloom filter of the archive; only hits need an exact check."""
    bloom_filter = IdBloomFilter(spark, folder or run_folder(spark, "known-ids"))
    bloom_filter.build(inputs.archive(spark, data_dir))
    imported_ids = (
        inputs.unified_imports(spark, data_dir).select("transaction_id").dropna()
    )
    return bloom_filter.screen(
        imported_ids.groupBy("transaction_id").agg(F.count("*").alias("import_rows"))
    )


def _block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("transaction_id"), F.lit(num_blocks)).alias("block")


def _bit_mask(word_index: int) -> Column:
    """Return the id's single-bit mask for a word, positioned by six bits of a second hash."""
    position = F.shiftright(
        F.xxhash64("transaction_id", F.lit(1)), 6 * word_index
    ).bitwiseAND(63)
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
