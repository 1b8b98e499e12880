"""Unit tests and held-out accuracy tests for the toxicity and quality models."""

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_rows, collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_prose,
    stored,
    with_conflicting_columns,
)
from tillroll.llm.factorisation import FactorisationMachine, SparseRows
from tillroll.llm.quality_model import QualityFeatures, QualityModel
from tillroll.llm.queries import quality_scores, toxicity_scores
from tillroll.llm.toxic_features import Lexicon, Terms
from tillroll.llm.toxicity import ToxicityModel
from tillroll.llm.training import labelled_sample

LABELS_SCHEMA = "doc_id long, label int"
ROWS = SparseRows(
    np.array([0, 2, 3, 0, 1]), np.array([1, 0.5, -2, 1, 3]), np.array([0, 3, 5])
)


def make_random_fm() -> FactorisationMachine:
    return FactorisationMachine(np.random.default_rng(0).normal(0, 0.4, (4, 4)))


def test_sum_of_squares_identity_matches_pairwise_interactions():
    fm, row = make_random_fm(), {0: 1, 2: 0.5, 3: -2}
    weights = fm.parameters[0]
    factors = fm.parameters[1:].T
    logit = sum(weights[i] * x for i, x in row.items())
    logit += sum(
        factors[i] @ factors[j] * row[i] * row[j] for i, j in combinations(row, 2)
    )
    assert fm.probabilities(ROWS)[0] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_log_loss_gradient_matches_finite_differences():
    def log_loss(fm: FactorisationMachine) -> float:
        positive_prob, negative_prob = fm.probabilities(ROWS)
        return -np.log(positive_prob * (1 - negative_prob))

    _, gradient = make_random_fm().gradient(ROWS, np.array([1, 0]))
    for index in np.ndindex(gradient.shape):
        perturbed = make_random_fm()
        perturbed.parameters[index] += 1e-6
        assert gradient[index] == pytest.approx(
            (log_loss(perturbed) - log_loss(make_random_fm())) / 1e-6, abs=1e-4
        )


def test_quality_model_learns_word_metadata_interaction(spark):
    rows = [
        (i, ["alpha", "beta"][i % 2], None, None, [9, 9000][i // 2 % 2])
        for i in range(80)
    ]
    labels = [(i, int(i % 2 == i // 2 % 2)) for i in range(80)]
    documents = make_documents_df(spark, rows)
    features = QualityFeatures(metadata=["n_chars"])
    model = QualityModel.fit(
        documents, spark.createDataFrame(labels[:60], LABELS_SCHEMA), features
    )
    scores = collect_sorted_tuples(model.score(documents), "doc_id", "score")
    assert [(doc_id, round(score)) for doc_id, score in scores] == labels


def test_toxic_features_match_expected_values():
    # Synthetic insults used as test data.
    texts = ["You 1d10t, YOU I.D.I.O.T!!", "idiooot a b c d e you", "idiot", None]
    word_hashes, _ = Terms.of(pa.array(["idiot"])).hashes()
    features = Lexicon({word_hashes[0]: 0.6}).features(Terms.of(pa.array(texts)))
    assert features[0, :10].tolist() == [0.5, 0.5, 0.5, 0, 0] * 2
    assert features[0, 10:].tolist() == [0.5, 0.5, 0.5, 0.5, 1.75, 0.5, 0.5, 0.6, 2]
    assert (7 * features[1, 10:17]).tolist() == [1, 0, 0, 0, 0, 1, 1]
    assert features[2, 10:].tolist() == [0, 0, 0, 0, 0, 0, 0, 0.6, 1]
    assert not features[3].any()


def test_labelled_sample_is_bounded_and_deduplicated_by_id(spark):
    labels = [
        (0, 0),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (3, 0),
        (3, 0),
        (4, 1),
        (99, 1),
    ]
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    documents = with_conflicting_columns(
        make_documents_df(spark, [*enumerate("abcde"), (3, "d"), (3, "z")])
    )
    sample = collect_sorted_tuples(
        labelled_sample(documents, labels, 9), "doc_id", "text", "label"
    )
    assert sample == [(0, "a", 1), (3, "z", 0), (4, "e", 1)]
    assert labelled_sample(documents, labels, 2).count() <= 2


@pytest.mark.parametrize(
    ("model", "mark"),
    [(ToxicityModel, " you numbskull"), (QualityModel, " $$$ ### $$$")],
)
def test_saved_model_scores_edge_case_rows_by_text_only(spark, tmp_path, model, mark):
    texts = [make_prose(20, i) + mark * (i % 2) for i in range(120)]
    labels = [(i, i % 2) for i in range(100)] + [(200, 0), (201, 0)]
    long_text = " ".join(make_prose(20, i) + mark for i in range(5000))
    rows = [*enumerate(texts), *enumerate([*EDGE_CASE_TEXTS, long_text], 200)]
    rows += [(1, texts[1]), (None, texts[1], "fr", "elsewhere")]
    documents = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "probability", "prediction"
    )
    model.fit(documents, spark.createDataFrame(labels, LABELS_SCHEMA)).save(
        spark, f"{tmp_path}/model"
    )
    scored = collect_rows(model.load(spark, f"{tmp_path}/model").score(documents))
    assert_conflicting_columns_preserved(scored)
    assert len(scored) == len(rows) and all(0 <= row["score"] <= 1 for row in scored)
    scores = {row["doc_id"]: row["score"] for row in scored}
    assert [round(scores[i]) for i in (*range(100, 120), 206)] == [0, 1] * 10 + [1]
    assert scores[200] == scores[201]
    assert len({row["score"] for row in scored if row["text"] == texts[1]}) == 1


@pytest.mark.parametrize(
    ("model", "label", "score"),
    [
        (ToxicityModel, None, 0),
        (ToxicityModel, 1, 1),
        (QualityModel, None, 0.5),
        (QualityModel, 0, 0),
    ],
)
def test_fit_handles_missing_label_classes(spark, model, label, score):
    documents = make_documents_df(spark, [(0, "some text")])
    fitted = model.fit(documents, spark.createDataFrame([(0, label)], LABELS_SCHEMA))
    assert fitted.score(documents).first().score == pytest.approx(score, abs=0.02)


@pytest.mark.parametrize("label", ["toxic", "quality"])
def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir, label):
    query = {"toxic": toxicity_scores, "quality": quality_scores}[label]
    scored = {row["doc_id"]: row for row in collect_rows(query(spark, large_dir))}
    assert len(scored) == pq.read_metadata(f"{large_dir}/documents.parquet").num_rows
    labelled = (scored[row["doc_id"]] | row for row in stored(large_dir, "labels"))
    held_out = [row for row in labelled if row["held_out"]]
    assert np.mean([(row["score"] - row[label]) ** 2 for row in held_out]) < 0.02
    # Low-quality text generated from a toxic document keeps the label even if no insults remain.
    eval_rows = [
        row for row in held_out if label == "quality" or row["quality"] >= row["toxic"]
    ]
    for target in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == target
                    for row in eval_rows
                    if row[label] == target
                ]
            )
            > 0.97
        )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    labels = stored(sample_dir, "labels")
    held_out = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    scores = collect_sorted_tuples(quality_scores(spark, sample_dir))
    assert collect_sorted_tuples(quality_scores(spark, str(tmp_path))) == scores
    assert {row["doc_id"] for row in held_out} <= {
        doc_id for doc_id, is_held_out, *_ in scores if is_held_out
    }
