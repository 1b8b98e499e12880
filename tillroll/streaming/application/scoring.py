"""Decline risk scoring for the live card feed."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.declines import DeclineModel, card_attempts, train
from tillroll.operators.codec import decode, readable, get_rejected_records
from tillroll.schemas import CARD, CARD_FIELDS
from tillroll.sources import inputs
from tillroll.sources.tables import MicroBatch, Table
from tillroll.streaming.job import StreamJob
from tillroll.streaming.replay import DEFAULT_DELIVERIES, replay
from tillroll.workspace import materialise, run_folder


class DeclineScoring(StreamJob):
    """Scores each valid record in the raw card feed with a saved `DeclineModel`."""

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self.model = DeclineModel(spark, model_path)
        self.scores = Table(spark, f"{folder}/scores")
        self.rejects = Table(spark, f"{folder}/rejects")

    def transform(self, card_feed: DataFrame) -> DataFrame:
        return card_attempts(decode(card_feed, CARD_FIELDS))

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        columns = ("seq", "transaction_id", "declined", "decline_probability")
        decoded_df = materialise(batch_df)
        self.rejects.append(get_rejected_records(decoded_df), batch)
        self.scores.append(
            self.model.score(readable(decoded_df)).select(*columns), batch
        )


def stream_decline_scoring(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Score the card feed as a stream, first training a model on the archive if none is saved."""
    folder = folder or run_folder(spark, "decline-scoring")
    if not DeclineModel.is_saved(spark, f"{folder}/model"):
        train(
            card_attempts(inputs.read_card_archive(spark, data_dir)), f"{folder}/model"
        )
    job = DeclineScoring(spark, folder, f"{folder}/model")
    replay(job, [inputs.read_raw_feed(spark, data_dir, CARD)], deliveries)
    return job.scores.read()
