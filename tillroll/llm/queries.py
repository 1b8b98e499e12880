"""Queries that run each corpus operator with production parameters on a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_table
from tillroll.llm.jaccard import JaccardJoin
from tillroll.llm.mixing import Marginal, keyword_topic, mix_documents, word_count
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality_model import QualityFeatures, QualityModel
from tillroll.llm.quality_rules import clean_lines, line_deletions
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.search import quantise, top_inner_products
from tillroll.llm.secrets import find_secrets
from tillroll.llm.shingles import SimilarityConfig
from tillroll.llm.token_counts import TokenCounter
from tillroll.llm.toxicity import ToxicityModel
from tillroll.workspace import materialise

# Downweight large topics and languages moderately, and large sources more strongly.
TRAINING_MIX = (
    Marginal("topic", exponent=0.7),
    Marginal("lang", exponent=0.7),
    Marginal("source", exponent=0.5),
)
TRAINING_SHARE = 0.6

PREDICTION_THRESHOLD = 0.3


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return with_checksum(pieces).drop("token_ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 25% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _id_checksum() % 4 == 2
    model = ToxicityModel.fit(documents, _labels(spark, data_dir, "toxic", is_held_out))
    return _predictions(model.score(documents.select("doc_id", "text")), is_held_out)


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's training mix sampling probability and whether it was sampled."""
    enriched = with_topic_and_size(read_table(spark, data_dir, "documents"))
    metadata = materialise(
        enriched.select("doc_id", "source", "lang", "topic", "n_tokens")
    )
    return mix_documents(metadata, TRAINING_MIX, TRAINING_SHARE)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return JaccardJoin(documents, SimilarityConfig(words=3, threshold=0.9)).groups()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte windows; return per-document counts and a hash of the kept bytes."""
    removed_bytes = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credentials per document, treating documents as repositories and sources as owners."""

    def count_secrets(field: str, value: str) -> Column:
        matching = F.filter("secrets", lambda secret: secret[field] == value)
        return F.size(matching).cast("long").alias(f"n_{value}")

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return find_secrets(documents).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in ("assign", "access", "hex")),
        F.sha2(format_spans(F.filter("secrets", lambda s: s.is_base)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            count_secrets("verdict", verdict)
            for verdict in ("live", "example", "inert")
        ),
    )


def tokens_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after the quality rules remove lines."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    token_counts = TokenCounter().count_and_edit(documents, line_deletions)
    return token_counts.select(
        "doc_id",
        F.col("n_tokens_before").alias("n_tokens"),
        F.col("n_tokens").alias("n_clean_tokens"),
        "n_edits",
        "reencoded_chars",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return clean_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "lost_chars"),
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% of the labels."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "n_chars"
    )
    is_held_out = _id_checksum() % 5 == 0
    labels = _labels(spark, data_dir, "quality", is_held_out)
    model = QualityModel.fit(documents, labels, QualityFeatures(metadata=["n_chars"]))
    return _predictions(model.score(documents), is_held_out)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by integer inner product."""
    vector = quantise(F.col("embedding")).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


ALL_QUERIES = (
    packed_pieces,
    toxicity_scores,
    mixed_sample,
    near_duplicate_groups,
    repeated_passages,
    secret_findings,
    tokens_after_cleaning,
    quality_verdicts,
    quality_scores,
    nearest_embeddings,
)


def with_topic_and_size(documents: DataFrame) -> DataFrame:
    """Add the ``topic`` and ``n_tokens`` columns used to fit `TRAINING_MIX`."""
    return documents.withColumns({"topic": keyword_topic(), "n_tokens": word_count()})


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so readers can verify each packed piece's token ids."""
    leading_columns = ("doc_id", "start", "length")
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        *leading_columns, checksum, *pieces.drop(*leading_columns).columns
    )


def _id_checksum() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary"))


def _labels(
    spark: SparkSession, data_dir: str, label_column: str, is_held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out).select(
        "doc_id", F.col(label_column).alias("label")
    )


def _predictions(scored: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= PREDICTION_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
