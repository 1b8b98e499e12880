"""A recovery scenario that shows exactly-once output across restarts and crashes on real input."""

from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.routing import UNIFIED
from tillroll.sources import inputs
from tillroll.sources.outputs import Outputs
from tillroll.sources.tables import MicroBatch
from tillroll.streaming.application.payments import PaymentApplication
from tillroll.streaming.replay import Replay, assign_delivery_by_seq
from tillroll.workspace import run_folder


class _CrashingApplication(PaymentApplication):
    """Fails after writing its outputs but before Spark commits the batch to the checkpoint."""

    crashed = False

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        super().write(batch_df, batch)
        self.crashed = True
        raise RuntimeError("Deliberate crash of the recovery drill")

    def catch_up(self, *streams: DataFrame) -> None:
        try:
            super().catch_up(*streams)
        except StreamingQueryException:
            if not self.crashed:
                raise


def run_recovery_scenario(
    card_feed: DataFrame,
    gpay_feed: DataFrame,
    folder: str,
    deliveries_per_half: int = 1,
) -> DataFrame:
    """Run the application in three stages on one checkpoint, and report its outputs after each.

    ``stopped`` processes the first half of each feed's ``seq`` range. ``resumed`` processes the
    rest and crashes before checkpointing its last batch. ``replayed`` therefore reprocesses that
    batch, and must report the same results as ``resumed``.

    Args:
        deliveries_per_half: number of batches to split each half into.
    """
    spark = card_feed.sparkSession
    deliveries = 2 * deliveries_per_half
    tagged_feeds = [
        feed.withColumn("part", assign_delivery_by_seq([feed], deliveries))
        for feed in (card_feed, gpay_feed)
    ]
    replayer = Replay(tagged_feeds, F.col("part"), f"{folder}/replay")
    stages = {
        "stopped": range(deliveries_per_half),
        "resumed": range(deliveries_per_half, deliveries),
        "replayed": [deliveries],
    }
    reports = []
    for stage, delivery_numbers in stages.items():
        for delivery_number in delivery_numbers:
            replayer.release(delivery_number)
            job_class = (
                _CrashingApplication
                if delivery_number == deliveries - 1
                else PaymentApplication
            )
            job_class(spark, folder).catch_up(*replayer.streams)
        summary_df = _summarise_outputs(Outputs.under(spark, folder))
        reports.append(summary_df.select(F.lit(stage).alias("run_stage"), "*"))
    return reduce(DataFrame.unionByName, reports)


def stream_restart_recovery(
    spark: SparkSession, data_dir: str, deliveries_per_half: int = 1
) -> DataFrame:
    """Run the recovery scenario on the raw feeds and summarise the outputs after each stage."""
    folder = run_folder(spark, "recovery")
    return run_recovery_scenario(
        *inputs.read_raw_feeds(spark, data_dir), folder, deliveries_per_half
    )


def _summarise_outputs(outputs: Outputs) -> DataFrame:
    unified_by_method = outputs.sinks.read(UNIFIED, only=["payment_method"]).groupBy(
        "payment_method"
    )
    counts_by_method = outputs.counts.read().groupBy("payment_method")
    return (
        unified_by_method.agg(F.count("*").alias("unified_rows"))
        .join(outputs.totals.read(), "payment_method", "full")
        .join(
            counts_by_method.agg(F.sum("tx_count").alias("counted")),
            "payment_method",
            "full",
        )
    )
