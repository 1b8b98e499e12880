"""Exact top-k maximum inner product search for any number of queries and vectors.

Vectors are hash-partitioned into shards and queries into blocks. Each task searches one shard's
ball tree for one query block. Shards are processed in batches of increasing size. After each
batch, every query's current kth-best score becomes a lower bound that later shards use to prune
tree nodes and vectors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.ball_tree import NO_SCORE, BallTree, TreeSearch
from tillroll.llm.corpus import hash_partition_id, deduplicate_by_id, partition_count
from tillroll.llm.tasks import arrow_schema, ship_library
from tillroll.workspace import IntermediateTable, materialise

# Each batch grows the total shards searched by this factor, returning about 7 * k rows per query.
BATCH_GROWTH_FACTOR = 8

_HITS_SCHEMA = "query_id long, vec_id long, score long"
# The maximum long value, minus a margin for floating-point rounding error.
_MAX_SQUARED_NORM = 2.0**63 * (1 - 1e-12)
_MIN_WIDTH = 32


def quantise(embedding: Column, scale: int = 256) -> Column:
    """Map each component x to floor(scale * x), or null if non-finite or too large for a long."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(embedding, quantise_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    part_values: int = 1 << 19,
    leaf_size: int = 64,
) -> DataFrame:
    """Return up to k best matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``, so scores are exact. A query never
    matches its own id, and ties are broken by the smaller id. Shorter vectors, including empty
    ones, are zero-padded. A row is dropped if its id, its vector or any component is null, or if
    its squared norm would overflow. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored.

    Args:
        part_values: target number of components per vector shard and per query block.
    """
    if k < 1 or leaf_size < 1:
        raise ValueError("Both k and the leaf size must be at least 1")
    spark = vectors.sparkSession
    ship_library(spark)
    queries, num_blocks = _prepare_vectors(queries, part_values)
    vectors, num_shards = _prepare_vectors(vectors, part_values)
    queries = queries.select(
        F.col("vec_id").alias("query_id"),
        "vector",
        hash_partition_id("vec_id", num_blocks).alias("block"),
    )
    vectors = vectors.withColumn("shard", hash_partition_id("vec_id", num_shards))
    empty_hits = arrow_schema(_HITS_SCHEMA).empty_table()

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return (
            _search_shard(block, shard, k, leaf_size)
            if len(block) and len(shard)
            else empty_hits
        )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top_k = spark.createDataFrame(empty_hits).withColumn("rank", F.lit(0))
    batch_end = 0
    while batch_end < num_shards:
        batch_start = batch_end
        batch_end = min(num_shards, max(1, BATCH_GROWTH_FACTOR * batch_end))
        lower_bounds = top_k.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        queries_with_bounds = queries.join(lower_bounds, "query_id", "left")
        batch_vectors = vectors.filter(
            F.col("shard").between(batch_start, batch_end - 1)
        )
        hits = (
            queries_with_bounds.withColumn(
                "shard", _explode_range(batch_start, batch_end)
            )
            .groupBy("shard", "block")
            .cogroup(
                batch_vectors.withColumn(
                    "block", _explode_range(0, num_blocks)
                ).groupBy("shard", "block")
            )
            .applyInArrow(search, _HITS_SCHEMA)
        )
        ranked = hits.unionByName(top_k.drop("rank")).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        top_k = materialise(ranked.filter(F.col("rank") <= k))
    return top_k.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, part_values: int) -> tuple[DataFrame, int]:
    """Materialise the valid, deduplicated vectors and return them with their partition count."""
    vector = F.col("vector").cast("array<long>")
    squared_norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_vectors = df.filter(squared_norm < _MAX_SQUARED_NORM).select(
        F.col("vec_id").cast("long"), vector
    )
    table = IntermediateTable(
        deduplicate_by_id(valid_vectors, "vec_id", "vector"),
        count=F.count("*"),
        width=F.max(F.size("vector")),
    )
    width = max(table.measures["width"] or 0, _MIN_WIDTH)
    return table.rows, partition_count(table.measures["count"] * width, part_values)


def _explode_range(start: int, stop: int) -> Column:
    return F.explode(
        F.sequence(F.lit(start).cast("long"), F.lit(stop - 1).cast("long"))
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int, leaf_size: int) -> pa.Table:
    all_vectors = pa.concat_arrays(
        table["vector"].combine_chunks() for table in (block, shard)
    )
    sizes = all_vectors.value_lengths().to_numpy()
    padded = np.zeros((len(all_vectors), sizes.max()), np.int64)
    padded[np.arange(sizes.max()) < sizes[:, None]] = all_vectors.flatten().to_numpy()

    tree = BallTree(shard["vec_id"].to_numpy(), padded[len(block) :], leaf_size)
    query_ids = block["query_id"].to_numpy()
    lower_bounds = block["floor"].fill_null(NO_SCORE).to_numpy()
    results = TreeSearch(tree, query_ids, padded[: len(block)], k, lower_bounds)
    hit_indices = np.nonzero(results.scores != NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[hit_indices[0]],
            "vec_id": results.ids[hit_indices],
            "score": results.scores[hit_indices],
        }
    )
