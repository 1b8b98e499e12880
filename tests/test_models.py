"""Tests for model quality and persistence. Predictions are evaluated on holdout data."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import StreamInputDir, at, make_dataframe, record, write_tables
from tests.compare import collect_rows, sql_rows, collect_sorted_tuples
from tillroll.models import declines
from tillroll.models.anomalies import payment_anomaly_scores
from tillroll.models.forecast import forecast_latest_day, hourly_volume_forecast
from tillroll.models.segments import (
    Segments,
    build_user_features,
    user_payment_segments,
)
from tillroll.schemas import CARD_PAYMENTS_SCHEMA, RAW_FEED_SCHEMA
from tillroll.sources import inputs
from tillroll.sources.tables import Table
from tillroll.streaming.application.scoring import (
    DeclineScoring,
    stream_decline_scoring,
)


@pytest.fixture(params=["sample_dir", "large_dir"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def roc_auc(scored_pdf: pd.DataFrame) -> float:
    num_positive = scored_pdf.declined.sum()
    num_negative = (~scored_pdf.declined).sum()
    positive_ranks = scored_pdf.decline_probability.rank()[scored_pdf.declined]
    return (positive_ranks.sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


def test_predicts_declines_for_last_two_days(spark, data):
    scored_df = declines.decline_prediction(spark, data)
    query = """
        SELECT payment_method, seq, is_declined FROM payments
        QUALIFY dense_rank() OVER (ORDER BY record_date DESC) <= 2 ORDER BY ALL
    """
    holdout_rows = [tuple(row.values()) for row in sql_rows(query, data)]
    assert (
        collect_sorted_tuples(scored_df, "payment_method", "seq", "declined")
        == holdout_rows
    )

    scored_pdf = scored_df.toPandas()
    assert scored_pdf.decline_probability.between(0, 1).all()
    assert roc_auc(scored_pdf) >= 0.7
    assert scored_pdf.decline_probability.mean() == pytest.approx(
        scored_pdf.declined.mean(), abs=0.08
    )
    assert declines.quality(scored_df).first().roc_auc == pytest.approx(
        roc_auc(scored_pdf), abs=1e-3
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path, sample_dir):
    attempts_df = declines.card_attempts(inputs.read_card_archive(spark, sample_dir))
    scored_df = declines.backtest(attempts_df, f"{tmp_path}/real")
    relabeled_df = attempts_df.join(
        scored_df.select("seq", "declined"), "seq", "left"
    ).withColumn(
        "status", F.when(~F.col("declined"), "FAILED").otherwise(F.col("status"))
    )
    rescored_df = declines.backtest(
        relabeled_df.drop("declined"), f"{tmp_path}/flipped"
    )
    columns = ("seq", "decline_probability")
    assert collect_sorted_tuples(rescored_df, *columns) == collect_sorted_tuples(
        scored_df, *columns
    )
    assert (
        Table.open(spark, f"{tmp_path}/flipped/quality").read().first().decline_share
        == 1
    )


def test_stream_scoring_meets_auc_threshold(spark, sample_dir):
    scored_pdf = stream_decline_scoring(spark, sample_dir).toPandas()
    query = "SELECT seq FROM feed_payments WHERE payment_method = 'CARD' ORDER BY seq"
    valid_rows = sql_rows(query, sample_dir, "feed_payments")
    assert sorted(scored_pdf.seq) == [row["seq"] for row in valid_rows]
    assert scored_pdf.decline_probability.between(0, 1).all()
    assert roc_auc(scored_pdf) >= 0.7


def test_stream_scores_ignore_status_and_batch_with_single_class_training(
    spark, tmp_path
):
    accepted_df = make_dataframe(spark, [{}] * 5, CARD_PAYMENTS_SCHEMA)
    declines.train(declines.card_attempts(accepted_df), f"{tmp_path}/model")
    feed = StreamInputDir(spark, tmp_path / "feed", RAW_FEED_SCHEMA)
    for records in ([record(), record(amount=None)], [record(status="FAILED")]):
        job = DeclineScoring(spark, str(tmp_path), f"{tmp_path}/model")
        job.catch_up(feed.drop(*records))
    (first_seq, first_score), (second_seq, second_score) = collect_sorted_tuples(
        job.scores.read(), "seq", "decline_probability"
    )
    assert (first_seq, second_seq) == (0, 2) and 0 < first_score == second_score < 0.5
    assert collect_sorted_tuples(job.rejects.read(), "seq") == [(1,)]


def test_retraining_replaces_saved_model_without_affecting_loaded_model(
    spark, tmp_path
):
    def make_attempts(status: str):
        rows = [{"user_id": "u", "status": status}] * 5
        return declines.card_attempts(make_dataframe(spark, rows, CARD_PAYMENTS_SCHEMA))

    models = []
    for status in ("SUCCESS", "FAILED"):
        declines.train(make_attempts(status), str(tmp_path))
        models.append(declines.DeclineModel(spark, str(tmp_path)))
    old_score, new_score = (
        model.score(make_attempts("PENDING")).first().decline_probability
        for model in models
    )
    assert old_score < 0.5 < new_score


def test_forecast_beats_mean_baseline(spark, data):
    forecast_pdf = pd.DataFrame(collect_rows(hourly_volume_forecast(spark, data)))
    payments_pdf = pd.DataFrame(sql_rows("SELECT * FROM accepted", data))
    last_day = payments_pdf.record_date.max()
    for method, method_pdf in payments_pdf.groupby("payment_method"):
        hourly_pdf = forecast_pdf[forecast_pdf.payment_method == method].sort_values(
            "hour_start"
        )
        train_pdf = method_pdf[method_pdf.record_date < last_day]
        holdout_pdf = method_pdf[method_pdf.record_date == last_day]
        assert list(hourly_pdf.hour_start) == list(
            pd.date_range(last_day, periods=24, freq="h")
        )
        assert (
            hourly_pdf.actual_count
            == np.bincount(holdout_pdf.record_ts.dt.hour, minlength=24)
        ).all()
        baseline = len(train_pdf) / train_pdf.record_date.nunique() / 24
        forecast_mae = (
            (hourly_pdf.actual_count - hourly_pdf.forecast_count).abs().mean()
        )
        assert forecast_mae <= 0.8 * (hourly_pdf.actual_count - baseline).abs().mean()


def test_forecast_ignores_past_outlier_and_holdout_day(spark):
    counts_by_day = {1: 2, 2: 2, 3: 90, 4: 2, 5: 2, 6: 40}
    rows = [
        {"record_ts": at("08:00", day)}
        for day, count in counts_by_day.items()
        for _ in range(count)
    ]
    nonzero_df = forecast_latest_day(make_dataframe(spark, rows)).where(
        "actual_count + forecast_count > 0"
    )
    assert collect_sorted_tuples(nonzero_df) == [("CARD", at("08:00", day=6), 40, 2.0)]


def test_segment_clusters_are_compact_and_converged(spark, data):
    users_pdf = (
        user_payment_segments(spark, data)
        .toPandas()
        .sort_values("user_id", ignore_index=True)
    )
    query = """
        SELECT user_id, count(*) AS payments, avg(abs(amount)) AS mean_amount,
               avg(CAST(payment_method = 'CARD' AS INT)) AS card_share,
               avg(CAST(is_declined AS INT)) AS decline_share
        FROM payments WHERE user_id IS NOT NULL GROUP BY ALL ORDER BY user_id
    """
    expected_pdf = pd.DataFrame(sql_rows(query, data))
    pd.testing.assert_frame_equal(users_pdf.drop(columns="segment"), expected_pdf)

    share_features = users_pdf[["card_share", "decline_share"]]
    features = np.log1p(users_pdf[["payments", "mean_amount"]]).join(share_features)
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(users_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.9
    assert (
        squared_distances[users_pdf.index, users_pdf.segment].sum()
        <= 0.55 * features.size
    )


@pytest.mark.parametrize(("payers", "expected"), [("ab", [0, 0]), ("abcc", [0, 0, 1])])
def test_identical_users_share_segment_and_model_round_trips(
    spark, tmp_path, payers, expected
):
    features_df = build_user_features(
        make_dataframe(spark, ({"user_id": user} for user in payers))
    )
    model = Segments.fit(features_df)
    Segments([0.0], [1.0], [[0.0]]).save(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    assert Segments.load(spark, str(tmp_path)) == model
    assert [
        row[-1] for row in collect_sorted_tuples(model.assign(features_df))
    ] == expected


def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path):
    rng = random.Random(5)

    def make_normal_payment(user: int) -> dict:
        event_time = at("00:30") + timedelta(
            hours=3 * (user % 8), days=rng.randrange(9)
        )
        amount = 10.0 * (1 + user % 4) * rng.uniform(0.9, 1.1)
        return {
            "user_id": f"u{user}",
            "record_ts": event_time,
            "amount": amount,
            "device_id": f"d{user}",
        }

    anomalies = {
        "amount": {**make_normal_payment(0), "amount": 5000.0},
        "hour": {**make_normal_payment(1), "record_ts": at("20:00")},
        "device": {**make_normal_payment(2), "device_id": "stranger"},
        "method": {**make_normal_payment(8), "device_id": None},
    }
    gpay_rows = [make_normal_payment(user) for user in range(8) for _ in range(60)]
    gpay_rows += [
        {**row, "transaction_id": reason} for reason, row in anomalies.items()
    ]
    card_rows = [make_normal_payment(user) for user in range(8, 16) for _ in range(60)]
    data_dir = write_tables(
        tmp_path, card_transactions=card_rows, gpay_transactions=gpay_rows
    )
    top_scores_df = (
        payment_anomaly_scores(spark, data_dir)
        .orderBy(F.desc("anomaly_score"))
        .limit(len(anomalies))
    )
    assert collect_sorted_tuples(top_scores_df, "transaction_id", "main_reason") == [
        (reason, reason) for reason in sorted(anomalies)
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_every_payment_has_finite_anomaly_score(
    spark, awkward_dir, settings, broadcast_limit
):
    settings.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    scores_df = payment_anomaly_scores(spark, awkward_dir)
    key_columns = ("payment_method", "seq")
    assert collect_sorted_tuples(scores_df, *key_columns) == collect_sorted_tuples(
        inputs.archive(spark, awkward_dir), *key_columns
    )
    assert all(
        0 <= score < np.inf
        for (score,) in collect_sorted_tuples(scores_df, "anomaly_score")
    )


def test_resumed_scoring_loads_saved_model(spark, awkward_dir, tmp_path):
    initial_df, resumed_df = (
        stream_decline_scoring(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert len(list(tmp_path.glob("model/regression-*"))) == 1
    assert resumed_df.count() == initial_df.count()
