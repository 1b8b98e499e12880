"""Connected components and risk propagation for GPay users who share devices or wallets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.status import is_declined
from tillroll.operators.graphs import UserGraph
from tillroll.operators.joins import join_lookup
from tillroll.sources import inputs
from tillroll.workspace import materialise


def build_shared_use_graph(gpay_payments: DataFrame) -> UserGraph:
    """Build a graph linking users who share a device or wallet.

    Null and empty identifiers are ignored, and a device id never matches a wallet id.
    """
    identifiers = (
        F.when(F.col(id_column) != "", F.concat(F.lit(f"{id_column}:"), id_column))
        for id_column in ("device_id", "upi_id")
    )
    edges = gpay_payments.select(
        "user_id", F.explode(F.array(*identifiers)).alias("identifier")
    )
    return UserGraph(materialise(edges.dropna().distinct()))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's connected component, identified by its smallest user id, and its size."""
    payments = inputs.read_gpay_archive(spark, data_dir)
    members = build_shared_use_graph(payments).groups()
    groups = members.groupBy("group").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        _records_per_user(payments)
        .join(join_lookup(members, groups, ["group"]), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def decline_exposure_hops(
    spark: SparkSession, data_dir: str, min_payments: int = 5
) -> DataFrame:
    """Return each user's hop count to the nearest user with a decline rate above 50%."""
    payments = inputs.read_gpay_archive(spark, data_dir)
    flagged_users = _records_per_user(payments).filter(
        (F.col("payments") >= min_payments)
        & (2 * F.col("declined") > F.col("payments"))
    )
    distances = build_shared_use_graph(payments).nearest(flagged_users)
    return distances.withColumnRenamed("source", "nearest_flagged")


def decline_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user by blending their smoothed decline rate with the risk of linked users."""
    payments = inputs.read_gpay_archive(spark, data_dir)
    # Use the typical decline rate of one in five payments as the prior for every user.
    base_risk = ((F.col("declined") + 1) / (F.col("payments") + 5)).alias("own")
    scores = build_shared_use_graph(payments).blend(
        _records_per_user(payments).select("user_id", base_risk)
    )
    return scores.withColumnsRenamed({"own": "own_risk", "score": "risk_score"})


def _records_per_user(payments: DataFrame) -> DataFrame:
    return (
        payments.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("payments"), F.count_if(is_declined()).alias("declined")
        )
    )
