"""Decline risk prediction from features available before a payment's status is known."""

import logging
import uuid
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.instruments import card_state, provider
from tillroll.functions.status import is_declined
from tillroll.functions.times import utc_date, utc_hour
from tillroll.operators.joins import Lookup
from tillroll.operators.unify import normalise_card, normalise_gpay
from tillroll.sources import inputs
from tillroll.sources.tables import Table, overwrite_table
from tillroll.workspace import materialise, run_folder

logger = logging.getLogger(__name__)

# Each user's decline rate is smoothed towards this prior rate, with this pseudo-count of payments.
_PRIOR_DECLINE_RATE = 0.2
_PRIOR_PAYMENTS = 10
_MAX_LOG_AMOUNT = 10.0
_NUM_HASHED_FEATURES = 1 << 10
_QUALITY_BINS = 10_000


def card_attempts(card_payments: DataFrame) -> DataFrame:
    """Convert card payments to the model's input schema: unified columns plus ``card_state``."""
    return normalise_card(card_payments.withColumn("card_state", card_state()))


def gpay_attempts(gpay_payments: DataFrame) -> DataFrame:
    """Convert GPay payments to the model's input schema."""
    return normalise_gpay(gpay_payments.withColumn("card_state", F.lit("no card")))


def train(attempts: DataFrame, path: str) -> None:
    """Train a `DeclineModel` on payments with a known status, and save it to ``path``.

    All features are discretised, so identical examples are aggregated into one weighted row. The
    training set size is then bounded by feature cardinality, regardless of the number of payments.

    A single commit stores the user statistics and references the matching regression, so any
    previous model at ``path`` stays intact and in use until the new one is complete.
    """
    spark = attempts.sparkSession
    user_stats = Lookup.of(
        attempts.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("seen"), F.count_if(is_declined()).alias("seen_declined")
        )
    )
    label = is_declined().cast("double").alias("label")
    # Exclude each payment from its own user's statistics to avoid target leakage.
    features = _build_features(F.col("seen") - 1, F.col("seen_declined") - label)
    examples = materialise(
        user_stats.join(attempts, ["user_id"])
        .groupBy(label, *(value.alias(name) for name, value in features.items()))
        .agg(F.count("*").alias("weight"))
    )
    hashed = _hash_features(examples, list(features)).select(
        "features", "label", "weight"
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.003, maxIter=50, tol=1e-4
    )
    model_name = f"regression-{uuid.uuid4().hex}"
    estimator.fit(hashed.union(_prior_examples(spark))).save(f"{path}/{model_name}")
    metadata = {"regression": model_name, "size": user_stats.size}
    Table(spark, f"{path}/users").replace(user_stats.rows, progress=metadata)


class DeclineModel:
    """A logistic regression on amount, provider, hour, card expiry and the user's past declines.

    Categorical features are hashed, so missing and unseen values need no special handling. User
    statistics stay in a table, so the model scales to any number of users.
    """

    def __init__(self, spark: SparkSession, path: str):
        users_table = Table.open(spark, f"{path}/users")
        commit = users_table.latest()
        self._users = Lookup(users_table.read(commit), commit.progress["size"])
        self._regression = LogisticRegressionModel.load(
            f"{path}/{commit.progress['regression']}"
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a complete model exists at ``path``."""
        return Table(spark, f"{path}/users").is_ready()

    def score(self, attempts: DataFrame) -> DataFrame:
        """Add ``decline_probability``, predicted without the status, and the ``declined`` label."""
        features = _build_features(F.col("seen"), F.col("seen_declined"))
        examples = self._users.join(attempts, ["user_id"]).withColumns(features)
        return self._regression.transform(
            _hash_features(examples, list(features))
        ).select(
            *attempts.columns,
            is_declined().alias("declined"),
            vector_to_array("probability")[1].alias("decline_probability"),
        )


def quality(scored: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics: calibration, Brier score and ROC AUC."""
    probability = F.col("decline_probability")
    declined = F.col("declined")
    bins = scored.groupBy(F.floor(probability * _QUALITY_BINS).alias("bin")).agg(
        F.count_if(declined).alias("bad"),
        F.count_if(~declined).alias("good"),
        F.sum(probability).alias("expected"),
        F.sum((probability - declined.cast("double")) ** 2).alias("squared_error"),
    )
    # A single-partition window is safe here: there is only one row per bin.
    neg_below = (
        F.sum("good").over(Window.partitionBy(F.lit(0)).orderBy("bin"))
        - F.col("good") / 2
    )
    payment_count = F.sum("bad") + F.sum("good")
    return bins.withColumn("pairs", neg_below * F.col("bad")).agg(
        payment_count.alias("payments"),
        (F.sum("bad") / payment_count).alias("decline_share"),
        (F.sum("expected") / payment_count).alias("mean_probability"),
        (F.sum("squared_error") / payment_count).alias("brier_score"),
        F.try_divide(F.try_divide(F.sum("pairs"), F.sum("bad")), F.sum("good")).alias(
            "roc_auc"
        ),
    )


def backtest(attempts: DataFrame, folder: str, holdout_days: int = 2) -> DataFrame:
    """Score the latest days with a model trained on the earlier ones.

    The model, scores and `quality` metrics are written to ``folder``.
    """
    day = utc_date("record_ts")
    latest = (
        attempts.select(day.alias("day"))
        .distinct()
        .orderBy(F.desc("day"))
        .take(holdout_days)
    )
    is_holdout = day >= F.lit(latest[-1].day if latest else date.max)

    train(attempts.filter(~is_holdout), f"{folder}/model")
    model = DeclineModel(attempts.sparkSession, f"{folder}/model")
    columns = ("payment_method", "seq", "declined", "decline_probability")
    scored = overwrite_table(
        model.score(attempts.filter(is_holdout)).select(*columns), f"{folder}/scores"
    )
    metrics = overwrite_table(quality(scored), f"{folder}/quality")
    logger.info("Decline model on the held-out days: %s", metrics.first().asDict())
    return scored


def decline_prediction(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a decline model on the archive, and backtest it on the last two days."""
    attempts = card_attempts(inputs.read_card_archive(spark, data_dir)).unionByName(
        gpay_attempts(inputs.read_gpay_archive(spark, data_dir))
    )
    return backtest(attempts, folder or run_folder(spark, "decline-model"))


def _build_features(payment_count: Column, decline_count: Column) -> dict[str, Column]:
    declines = F.nvl(decline_count, F.lit(0)) + _PRIOR_PAYMENTS * _PRIOR_DECLINE_RATE
    log_odds = F.log(
        declines / (F.nvl(payment_count, F.lit(0)) + _PRIOR_PAYMENTS - declines)
    )
    log_amount = F.least(F.log1p(F.abs("amount")), F.lit(_MAX_LOG_AMOUNT))
    return {
        "user_log_odds": F.rint(log_odds * 4) / 4,
        "log_amount": F.rint(log_amount * 4) / 4,
        "amount_band": F.floor(log_amount).cast("string"),
        "method_provider": F.concat_ws("/", "payment_method", provider()),
        "expiry": F.col("card_state"),
        "time_of_day": F.floor(utc_hour("record_ts") / 3).cast("string"),
    }


def _hash_features(examples: DataFrame, cols: list[str]) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=cols, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return hasher.transform(examples)


def _prior_examples(spark: SparkSession) -> DataFrame:
    """Build one prior-weighted, all-zero example per label, so both classes are always present."""
    label = F.col("id").cast("double")
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), _NUM_HASHED_FEATURES))
    weight = F.when(label == 1, _PRIOR_DECLINE_RATE).otherwise(1 - _PRIOR_DECLINE_RATE)
    return spark.range(0, 2, numPartitions=1).select(zero_vector, label, weight)
