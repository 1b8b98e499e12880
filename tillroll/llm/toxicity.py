"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is also learnt from the labels, so it adapts to the languages in the corpus. To avoid
target leakage, each training document's features use an out-of-fold lexicon. One fold is held out
from tree training and used for calibration.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import column, partition_count
from tillroll.llm.tasks import to_list_array, with_computed_columns
from tillroll.llm.toxic_features import STRENGTHS, Lexicon, Terms
from tillroll.llm.training import MAX_TRAINING_ROWS, labelled_sample
from tillroll.llm.words import Words
from tillroll.sources.files import Folder
from tillroll.workspace import IntermediateTable, scratch_space

NUM_FOLDS = 5

_ROWS_PER_TASK = 10_000
# The z-score of the Wilson interval, which discounts the toxic rate of rare terms.
_CAUTION = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. If the labels lack either class, it predicts the base rate for every text."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        max_terms: int = 50_000,
        num_trees: int = 12,
        max_depth: int = 3,
    ) -> "ToxicityModel":
        """Fit on a sample of at most ``max_rows`` labelled documents; see `labelled_sample`.

        Args:
            max_terms: the maximum size of the lexicon, which is sent to every task.
        """
        texts = documents.select("doc_id", "text")
        with scratch_space(texts.sparkSession):
            sample = _drop_near_duplicates(labelled_sample(texts, labels, max_rows))
            base_rate = sample.measures["toxic_share"] or 0.0
            if base_rate in (0.0, 1.0):
                return cls(base_rate)
            *out_of_fold_lexicons, lexicon = _learn_lexicons(
                sample.rows, base_rate, max_terms
            )

            def compute_out_of_fold_features(
                batch: pa.RecordBatch,
            ) -> dict[str, object]:
                terms = Terms.of(batch["text"])
                fold_features = np.stack(
                    [lex.features(terms) for lex in out_of_fold_lexicons]
                )
                return {
                    "features": _rows(
                        fold_features[batch["fold"].to_numpy(), np.arange(len(batch))]
                    )
                }

            features_df = with_computed_columns(
                sample.rows,
                compute_out_of_fold_features,
                "features array<double>",
                ["text"],
            )
            train_df, calibration_df = _split_train_calibration(
                features_df, sample.measures["count"]
            )
            # The minimum node weight prevents leaves from overfitting a few mislabelled rows.
            gbt_model = GBTClassifier(
                maxIter=num_trees,
                maxDepth=max_depth,
                stepSize=0.3,
                minWeightFractionPerNode=0.01,
                seed=0,
            ).fit(train_df)
            isotonic = IsotonicRegression(
                featuresCol="probability", featureIndex=1, predictionCol="score"
            )
            return cls(
                base_rate,
                lexicon,
                gbt_model,
                isotonic.fit(gbt_model.transform(calibration_df)),
            )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. It cannot be loaded until the write completes."""
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")
        metadata = [self.toxic_share, self.lexicon and self.lexicon.items()]
        Folder(spark, path).publish_text("about", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model from ``path``."""
        base_rate, terms = json.loads(Folder(spark, path).read_text("about"))
        if terms is None:
            return cls(base_rate)
        gbt_model = GBTClassificationModel.load(f"{path}/trees")
        calibration = IsotonicRegressionModel.load(f"{path}/calibration")
        return cls(base_rate, Lexicon(dict(terms)), gbt_model, calibration)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a row's text is toxic.

        The score depends only on the full text, so identical texts get identical scores and nulls
        in other columns have no effect. All features are 0 for a null or empty text.
        """
        if self.trees is None:
            return documents.withColumn("score", F.lit(self.toxic_share))
        lexicon = self.lexicon

        def compute_features(batch: pa.RecordBatch) -> dict[str, object]:
            return {"score": _rows(lexicon.features(Terms.of(batch["text"])))}

        # Stage the features in "score", the only name that cannot collide with a retained column.
        row_struct = F.struct(*map(column, documents.drop("score").columns)).alias(
            "row"
        )
        features_df = with_computed_columns(
            documents, compute_features, "score array<double>"
        ).select(row_struct, array_to_vector(F.col("score")).alias("features"))
        return self.calibration.transform(self.trees.transform(features_df)).select(
            "row.*", "score"
        )


def _drop_near_duplicates(sample: DataFrame) -> IntermediateTable:
    """Keep one document per near-duplicate cluster and label, and assign folds.

    Otherwise every word in a heavily duplicated toxic document would look toxic. Documents are
    clustered by the MinHash of their five-word shingles, which near-duplicates usually share.
    """

    def compute_minhash(batch: pa.RecordBatch) -> dict[str, object]:
        shingles, offsets = Words.of(batch["text"]).shingles(5)
        hashes_per_text = np.split(shingles.view(np.int64), offsets[1:-1])
        return {
            "family": [hashes.min() if len(hashes) else 0 for hashes in hashes_per_text]
        }

    deduplicated_df = (
        with_computed_columns(sample, compute_minhash, "family long")
        .groupBy("family", "label")
        .agg(F.min_by("text", "doc_id").alias("text"))
        .withColumn("fold", F.pmod(F.xxhash64("family"), F.lit(NUM_FOLDS)))
    )
    return IntermediateTable(
        deduplicated_df, toxic_share=F.avg("label"), count=F.count("*")
    )


def _learn_lexicons(
    sample: DataFrame, base_rate: float, max_terms: int
) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by one learnt from all folds."""

    def extract_terms(batch: pa.RecordBatch) -> dict[str, object]:
        return dict(
            zip(("words", "stems"), Terms.of(batch["text"]).per_text(), strict=True)
        )

    def out_of_fold_strength(fold: int) -> Column:
        is_train = F.col("fold") != fold
        n_docs = F.count_if(is_train)
        n_toxic = F.count_if(is_train & (F.col("label") == 1))
        # Lower bound of the Wilson score interval for the toxic rate of documents with this term.
        variance = (
            n_toxic * (1 - n_toxic / F.greatest(n_docs, F.lit(1))) + _CAUTION**2 / 4
        )
        lower_bound = (n_toxic + _CAUTION**2 / 2 - _CAUTION * F.sqrt(variance)) / (
            n_docs + _CAUTION**2
        )
        return (lower_bound - base_rate) / (1 - base_rate)

    top_terms = (
        with_computed_columns(
            sample, extract_terms, "words array<long>, stems array<long>", ["text"]
        )
        .select("fold", "label", F.explode(F.concat("words", "stems")).alias("term"))
        .groupBy("term")
        .agg(
            F.array(*map(out_of_fold_strength, range(NUM_FOLDS + 1))).alias("strengths")
        )
        .filter(F.array_max("strengths") >= STRENGTHS[0])
        .orderBy(F.array_max("strengths").desc(), "term")
        .limit(max_terms)
        .collect()
    )
    return [
        Lexicon({term: s[fold] for term, s in top_terms})
        for fold in range(NUM_FOLDS + 1)
    ]


def _split_train_calibration(
    features_df: DataFrame, num_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split into training and calibration sets. If either lacks a class, use all rows for both."""
    is_calibration = F.col("fold") == 0
    materialised = IntermediateTable(
        features_df, kinds=F.collect_set(F.struct(is_calibration, "label"))
    )
    df = (
        materialised.rows.coalesce(partition_count(num_rows, _ROWS_PER_TASK))
        .sortWithinPartitions("family", "label")
        .withColumn("features", array_to_vector(F.col("features")))
    )
    if len(materialised.measures["kinds"]) < 4:
        return df, df
    return df.filter(~is_calibration), df.filter(is_calibration)


def _rows(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
