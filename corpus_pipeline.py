"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is checkpointed as Parquet in the shared directory and read back, so losing an executor
never requires recomputing more than one stage.

Every stage accepts an empty table, nulls in any column and texts of any length. Columns outside
the ``documents`` schema are dropped regardless of name. The deduplication stage also drops rows
with a null id and keeps only one row per id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import deduplicate_by_id, read_table
from tillroll.llm.jaccard import JaccardJoin
from tillroll.llm.mixing import mix_documents
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality_rules import clean_lines
from tillroll.llm.queries import (
    TRAINING_MIX,
    TRAINING_SHARE,
    with_checksum,
    with_topic_and_size,
)
from tillroll.llm.secrets import find_secrets, mask_secrets
from tillroll.llm.shingles import SimilarityConfig
from tillroll.workspace import materialise, run_folder, scratch_space

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are null, empty or fail the quality rules."""
    valid_df = clean_lines(docs.select(*DOCUMENT_COLUMNS)).filter("kept")
    return _to_document_schema(valid_df.withColumn("text", F.col("clean_text")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    groups_df = JaccardJoin(docs, SimilarityConfig(words=5, threshold=0.8)).groups()
    duplicates_df = materialise(
        groups_df.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    return docs.join(duplicates_df, "doc_id", "left_anti")


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each reported credential with a placeholder for its verdict. No rows are dropped."""
    return _to_document_schema(
        mask_secrets(find_secrets(docs.select(*DOCUMENT_COLUMNS)))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token shares by topic, language and source."""
    enriched_df = with_topic_and_size(docs.select(*DOCUMENT_COLUMNS))
    mixed_df = mix_documents(enriched_df, TRAINING_MIX, TRAINING_SHARE)
    return mixed_df.filter("selected").select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into cost-balanced 2048-token sequences; one row per piece, with its ids."""
    return with_checksum(pack_documents(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scans", mask_credentials),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    run_dir = run_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        with scratch_space(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{run_dir}/{name}")
    return docs


def _to_document_schema(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
