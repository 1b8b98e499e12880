"""User segmentation by payment behaviour."""

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.status import is_declined
from tillroll.schemas import CARD
from tillroll.sources import inputs
from tillroll.sources.tables import Table
from tillroll.workspace import materialise, run_folder


def build_user_features(payments: DataFrame) -> DataFrame:
    """Compute each user's payment count, mean absolute amount, card share and decline rate."""
    return (
        payments.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("payments"),
            F.avg(F.abs("amount")).alias("mean_amount"),
            F.avg((F.col("payment_method") == CARD).cast("int")).alias("card_share"),
            F.avg(is_declined().cast("int")).alias("decline_share"),
        )
    )


@dataclass(frozen=True)
class Segments:
    """Scaling parameters of the four features, and the cluster centres in standardised units."""

    means: list[float]
    spreads: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, user_features: DataFrame, num_segments: int = 5, seed: int = 0
    ) -> "Segments":
        """Standardise the features and fit k-means. Identical users form a single segment."""
        feature_cols = _clustering_features()
        means, stddevs = user_features.agg(
            F.array(*map(F.avg, feature_cols)),
            F.array(*map(F.stddev_pop, feature_cols)),
        ).first()
        base = cls(means, stddevs, [[0.0] * len(feature_cols)])
        if not any(stddevs):
            return base
        points = user_features.select(
            array_to_vector(F.array(*base._point())).alias("features")
        )
        # The default solver fails when there are fewer distinct points than segments.
        k_means = KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01, solver="row")
        centres = k_means.fit(points).clusterCenters()
        return replace(base, centres=sorted(centre.tolist() for centre in centres))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segments":
        """Load a model written by `save`."""
        return cls(**Table.open(spark, path).read().first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the table at ``path`` with a single row of centres and scaling parameters."""
        model_df = spark.range(0, 1, numPartitions=1).select(
            F.lit(self.means).cast("array<double>").alias("means"),
            F.lit(self.spreads).cast("array<double>").alias("spreads"),
            F.lit(self.centres).alias("centres"),
        )
        Table(spark, path).replace(model_df)

    def assign(self, user_features: DataFrame) -> DataFrame:
        """Add ``segment``: the index of the nearest centre, in ascending order of payment count."""
        point = F.array(*self._point())

        def squared_distance(centre: Column) -> Column:
            squared_diffs = F.zip_with(point, centre, lambda x, y: (x - y) ** 2)
            return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

        distances = F.transform(F.lit(self.centres), squared_distance)
        nearest = F.array_position(distances, F.array_min(distances)) - 1
        return user_features.withColumn("segment", nearest.cast("int"))

    def _point(self) -> list[Column]:
        return [
            (col - mean) / stddev if stddev else F.lit(0.0)
            for col, mean, stddev in zip(
                _clustering_features(), self.means, self.spreads, strict=True
            )
        ]


def user_payment_segments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster the archive's users into five segments, and save the fitted model."""
    user_features = materialise(build_user_features(inputs.archive(spark, data_dir)))
    segments = Segments.fit(user_features)
    segments.save(spark, folder or run_folder(spark, "segments"))
    return segments.assign(user_features)


def _clustering_features() -> list[Column]:
    shares = [F.col("card_share"), F.col("decline_share")]
    return [F.log1p("payments"), F.log1p("mean_amount"), *shares]
