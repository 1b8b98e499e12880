"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import deduplicate_by_id

MAX_TRAINING_ROWS = 20_000


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents, deduplicated by id, with a ``label`` of 0.0 or 1.0.

    ``labels`` must have ``doc_id`` and ``label`` columns. Rows with a null id or a label other than
    0 or 1 are ignored, and conflicting labels resolve to 1. The ids with the smallest hashes are
    selected, so the sample is independent of partitioning and ``max_rows`` bounds the broadcast.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("label").cast("double"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0.0, 1.0))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id")
        .limit(max_rows)
    )
    return deduplicate_by_id(
        documents.drop("label").join(F.broadcast(sampled_labels), "doc_id")
    )
