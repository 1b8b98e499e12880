"""Quality scoring with a factorisation machine over hashed words, text structure and metadata.

Feature interactions let one signal depend on another. For example, a high symbol count is acceptable
in a text that also contains source code keywords. Each task trains a model replica on one shard of
a labelled sample, and the parameters are averaged after every epoch (McDonald, Hall and Mann, 2010).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import column, hash_partition_id, partition_count
from tillroll.llm.factorisation import FactorisationMachine, SparseRows
from tillroll.llm.tasks import (
    to_binary_array,
    to_numpy_mask,
    lengths_to_offsets,
    flatten_bytes,
    with_computed_columns,
)
from tillroll.llm.training import MAX_TRAINING_ROWS, labelled_sample
from tillroll.llm.words import Words, count_characters, hash_strings
from tillroll.workspace import IntermediateTable, scratch_space

_ENCODED_SCHEMA = "features binary, values binary"
_MODEL_SCHEMA = "metadata array<string>, buckets int, parameters binary"
_NUM_STRUCTURE_FEATURES = 13
_ROWS_PER_SHARD = 2_500
# Word features are numerous and sparse, so they use a lower learning rate to avoid overfitting.
_STRUCTURE_RATE, _HASHED_RATE = 0.5, 0.1
_NON_PROSE_CHARS = "#$%&*+/<=>@\\^_`{|}~"


@dataclass(frozen=True)
class QualityFeatures:
    """Feature extractor for the quality model.

    Attributes:
        metadata: additional input columns. Each value is hashed to a feature; numeric values are
            first binned by magnitude.
        buckets: the number of hash buckets for word and metadata features.
    """

    metadata: Sequence[str] = ()
    buckets: int = 1 << 16

    def __len__(self) -> int:
        return _NUM_STRUCTURE_FEATURES + self.buckets

    def of(self, texts: pa.Array, metadata: Sequence[pa.Array]) -> SparseRows:
        """Extract sparse feature vectors from texts and their metadata column values."""
        words = Words.of(texts)
        all_rows = np.arange(len(texts))
        row_indices, features, counts = words.distinct(
            self._hashed(pc.utf8_lower(words.vocabulary))
        )
        structure = _compute_structure_features(
            texts, words, np.bincount(row_indices, minlength=len(texts))
        )
        blocks = [
            (*np.indices(structure.shape).reshape(2, -1), structure.ravel()),
            (row_indices, features, np.sqrt(counts / words.count()[row_indices])),
        ]
        for name, values in zip(self.metadata, metadata, strict=True):
            feature_names = pa.array(
                [f"{name}={_to_category(value)}" for value in values.to_pylist()]
            )
            blocks.append((all_rows, self._hashed(feature_names), np.ones(len(texts))))
        row_indices, features, values = map(np.concatenate, zip(*blocks, strict=True))
        order = np.argsort(row_indices, kind="stable")
        return SparseRows(
            features[order].astype(np.int32),
            values[order].astype(np.float32),
            lengths_to_offsets(np.bincount(row_indices)),
        )

    def _hashed(self, strings: pa.Array) -> np.ndarray:
        return _NUM_STRUCTURE_FEATURES + (hash_strings(strings) % self.buckets).astype(
            np.int64
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality model. With no labels, it stays untrained and scores every text near 0.5."""

    features: QualityFeatures
    machine: FactorisationMachine

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        features: QualityFeatures = QualityFeatures(),
        max_rows: int = MAX_TRAINING_ROWS,
        rank: int = 8,
        epochs: int = 3,
    ) -> "QualityModel":
        """Train on a sample of at most ``max_rows`` labelled documents; see `labelled_sample`."""
        metadata_cols = [f"metadata_{i}" for i in range(len(features.metadata))]
        inputs = documents.select("doc_id", "text", *map(column, features.metadata))

        def encode(batch: pa.RecordBatch) -> dict[str, object]:
            vectors = features.of(batch["text"], batch.select(metadata_cols).columns)
            return {
                "features": to_binary_array(vectors.features, vectors.offsets),
                "values": to_binary_array(vectors.values, vectors.offsets),
            }

        model = FactorisationMachine.untrained(len(features), rank)
        with scratch_space(documents.sparkSession):
            sample = labelled_sample(
                inputs.toDF("doc_id", "text", *metadata_cols), labels, max_rows
            )
            encoded = with_computed_columns(
                sample, encode, _ENCODED_SCHEMA, drop=["text", *metadata_cols]
            )
            training_table = IntermediateTable(encoded, count=F.count("*"))
            num_shards = partition_count(
                training_table.measures["count"], _ROWS_PER_SHARD
            )
            sharded = training_table.rows.withColumn(
                "shard", hash_partition_id("doc_id", num_shards)
            )
            for seed in range(epochs if training_table.measures["count"] else 0):
                model = _average_shard_models(model, sharded, seed)
        return cls(features, model)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as Parquet to ``path``, which must not already exist."""
        row = (
            list(self.features.metadata),
            self.features.buckets,
            bytes(self.machine.parameters),
        )
        spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model from ``path``."""
        metadata, num_buckets, parameter_bytes = spark.read.parquet(path).first()
        features = QualityFeatures(metadata, num_buckets)
        parameters = np.frombuffer(parameter_bytes, np.float32).reshape(
            -1, len(features)
        )
        return cls(features, FactorisationMachine(parameters))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability that a document is high quality.

        The score depends only on the full text and the metadata, so identical inputs get identical
        scores. A null or empty text has no word features and its structure statistics are 0. Null
        metadata is treated as its own category.
        """

        def predict(batch: pa.RecordBatch) -> dict[str, object]:
            vectors = self.features.of(
                batch["text"], [batch[name] for name in self.features.metadata]
            )
            return {"score": self.machine.probabilities(vectors)}

        return with_computed_columns(documents, predict, "score double")


def _average_shard_models(
    model: FactorisationMachine, sharded: DataFrame, seed: int
) -> FactorisationMachine:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        (features, offsets), (values, _) = flatten_bytes(
            shard["features"]
        ), flatten_bytes(shard["values"])
        vectors = SparseRows(
            features.view(np.int32), values.view(np.float32), offsets // 4
        )
        learning_rates = np.full(model.parameters.shape[1], _HASHED_RATE)
        learning_rates[:_NUM_STRUCTURE_FEATURES] = _STRUCTURE_RATE
        trained = model.trained(
            vectors, shard["label"].to_numpy(), learning_rates, seed
        )
        return pa.table(
            {"shard": shard["shard"][:1], "parameters": [trained.parameters.tobytes()]}
        )

    replicas = (
        sharded.groupBy("shard")
        .applyInArrow(train_shard, "shard long, parameters binary")
        .collect()
    )
    mean_params = np.mean(
        [np.frombuffer(params, np.float32) for _, params in sorted(replicas)], axis=0
    )
    return FactorisationMachine(mean_params.reshape(model.parameters.shape))


def _compute_structure_features(
    texts: pa.Array, words: Words, distinct_counts: np.ndarray
) -> np.ndarray:
    """Return a bias term and statistics in [0, 1] for each text, most normalised by word count."""
    vocabulary = words.vocabulary
    word_counts = words.count()
    is_adjacent_duplicate = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    totals = [
        words.total(pc.utf8_length(vocabulary)) / 20,
        pc.count_substring(texts, "\n").fill_null(0).to_numpy(),
        distinct_counts,
        words.count(np.flatnonzero(is_adjacent_duplicate)),
        words.count(words.in_repeated_triple()),
        words.total(to_numpy_mask(pc.utf8_is_alpha(vocabulary))),
        words.total(to_numpy_mask(pc.utf8_is_upper(vocabulary))),
        *(
            words.total(count_characters(vocabulary, chars) > 0)
            for chars in (".", "!?", string.digits, _NON_PROSE_CHARS)
        ),
    ]
    ratios = np.column_stack(totals) / np.maximum(word_counts, 1)[:, None]
    return np.column_stack(
        [np.ones(len(word_counts)), np.log1p(word_counts) / 10, ratios]
    ).clip(max=1)


def _to_category(value: object) -> str:
    if isinstance(value, int | float) and not isinstance(value, bool):
        return f"{np.sign(value) * np.log2(1 + abs(float(value))):.0f}"
    return repr(value)
