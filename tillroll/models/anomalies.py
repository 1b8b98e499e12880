"""Per-user payment anomaly scores for fraud review.

Each payment is compared with its user's other payments (leave-one-out) on four features. Each
yields a surprisal: roughly a negative log-likelihood, 0 for a fully typical value. Users with
little or no history are scored mostly against the population prior.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import utc_hour
from tillroll.operators.joins import Lookup
from tillroll.operators.unify import unify_methods
from tillroll.schemas import CARD
from tillroll.sources import inputs

# Weight of the population prior, as a pseudo-count of the user's own payments.
_PRIOR_PAYMENTS = 5
_TIME_OF_DAY_BUCKETS = 8
_MIN_VARIANCE = 0.01


def score_payments(payments: DataFrame) -> DataFrame:
    """Score unified payments that also have a nullable ``device`` column.

    ``anomaly_score`` is the sum of the four surprisals, and ``main_reason`` names the largest.
    """
    features = payments.withColumns(
        {
            "size": F.log1p(F.abs("amount")),
            "day_part": F.floor(utc_hour("record_ts") * _TIME_OF_DAY_BUCKETS / 24).cast(
                "int"
            ),
            "by_card": F.col("payment_method") == CARD,
            "device": F.when(F.col("device") != "", F.xxhash64("device")),
        }
    )
    prior = features.agg(*_profile_aggregates()).first()
    with_user_id = features.filter(F.col("user_id").isNotNull())
    per_device = with_user_id.dropna(subset=["device"]).groupBy("user_id", "device")
    user_profiles = Lookup.of(
        with_user_id.groupBy("user_id").agg(*_profile_aggregates())
    )
    device_counts = Lookup.of(per_device.agg(F.count("*").alias("on_this_device")))
    enriched = user_profiles.join(features, ["user_id"])
    enriched = device_counts.join(enriched, ["user_id", "device"], like=features)

    total_count = max(prior["seen"], 1)
    is_card = F.col("by_card")
    card_share = prior["cards"] / total_count
    method_count = F.when(is_card, F.col("cards")).otherwise(
        F.col("seen") - F.col("cards")
    )
    surprisals = {
        "amount": _amount_surprisal(
            prior["mean_size"] or 0.0, prior["size_variance"] or 0.0
        ),
        "hour": _category_surprisal(
            F.get("day_parts", "day_part"),
            F.get(
                F.lit([count / total_count for count in prior["day_parts"]]), "day_part"
            ),
        ),
        "method": _category_surprisal(
            method_count, F.when(is_card, card_share).otherwise(1 - card_share)
        ),
        "device": F.nvl(
            F.log(F.col("on_devices") / F.col("on_this_device")), F.lit(0.0)
        ),
    }
    id_columns = (
        "payment_method",
        "seq",
        "transaction_id",
        "user_id",
        "amount",
        "record_ts",
    )
    scores = {reason: F.col(f"{reason}_surprise") for reason in surprisals}
    reasons = (
        F.struct(col.alias("by"), F.lit(name).alias("name"))
        for name, col in scores.items()
    )
    return enriched.select(
        *id_columns,
        *(value.alias(f"{reason}_surprise") for reason, value in surprisals.items()),
    ).withColumns(
        {
            "anomaly_score": sum(scores.values()),
            "main_reason": F.greatest(*reasons)["name"],
        }
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every archived payment against its user's usual amounts, hours, methods and devices."""
    card = inputs.read_card_archive(spark, data_dir).withColumn(
        "device", F.lit(None).cast("string")
    )
    gpay = inputs.read_gpay_archive(spark, data_dir).withColumn(
        "device", F.col("device_id")
    )
    return score_payments(unify_methods(card, gpay))


def _profile_aggregates() -> list[Column]:
    bucket_counts = (
        F.count_if(F.col("day_part") == i) for i in range(_TIME_OF_DAY_BUCKETS)
    )
    return [
        F.count("*").alias("seen"),
        F.avg("size").alias("mean_size"),
        F.var_pop("size").alias("size_variance"),
        F.count_if("by_card").alias("cards"),
        F.count("device").alias("on_devices"),
        F.array(*bucket_counts).alias("day_parts"),
    ]


def _other_payment_count() -> Column:
    return F.nvl(F.col("seen") - 1, F.lit(0))


def _category_surprisal(category_count: Column, prior_share: Column) -> Column:
    smoothed_count = F.nvl(category_count - 1, F.lit(0)) + _PRIOR_PAYMENTS * prior_share
    return F.log((_other_payment_count() + _PRIOR_PAYMENTS) / smoothed_count)


def _amount_surprisal(prior_mean: float, prior_variance: float) -> Column:
    """Return half the squared z-score of the log amount relative to the user's other payments."""
    log_amount = F.col("size")
    n = F.col("seen")
    weight = _other_payment_count() + _PRIOR_PAYMENTS
    others_sum = F.nvl(n * F.col("mean_size") - log_amount, F.lit(0.0))
    own_contribution = F.try_divide(
        (log_amount - F.col("mean_size")) ** 2, _other_payment_count()
    )
    others_sum_sq_dev = F.greatest(
        n * (F.col("size_variance") - own_contribution), F.lit(0.0)
    )
    mean = (others_sum + _PRIOR_PAYMENTS * prior_mean) / weight
    variance = (others_sum_sq_dev + _PRIOR_PAYMENTS * prior_variance) / weight
    return (log_amount - mean) ** 2 / (2 * F.greatest(variance, F.lit(_MIN_VARIANCE)))
