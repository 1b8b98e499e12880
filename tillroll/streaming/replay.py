"""Replay stored tables through a streaming job in their original arrival order."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.unify import normalise_card, normalise_gpay, union_all
from tillroll.sources import inputs
from tillroll.sources.files import Folder
from tillroll.sources.marks import seq_range_bounds
from tillroll.streaming.job import StreamJob

# Default number of input batches (deliveries) per replay. Higher values give smaller batches.
DEFAULT_DELIVERIES = 2


class Replay:
    """Splits tables into numbered input batches (deliveries) and publishes them to file streams.

    Rows are staged once, without a shuffle. Releasing a delivery only renames its folders,
    and a replay restarted in the same folder resumes where it stopped.

    Args:
        delivery: expression that assigns each row its delivery number.
    """

    def __init__(self, tables: Sequence[DataFrame], delivery: Column, folder: str):
        spark = tables[0].sparkSession
        self._folder = Folder(spark, folder)
        if not self._folder.exists("staged"):
            tagged_tables = (
                table.withColumns({"delivery": delivery, "source": F.lit(source_index)})
                for source_index, table in enumerate(tables)
            )
            # Write to a temporary folder, then rename, so a partial write is never replayed.
            temp_dir = f"draft-{uuid.uuid4().hex}"
            union_all(*tagged_tables).write.partitionBy("delivery", "source").parquet(
                f"{folder}/{temp_dir}"
            )
            self._folder.rename(temp_dir, "staged")
        if not self._folder.glob("staged/delivery=*"):
            # An empty file still triggers a batch, which initialises the job's tables as empty.
            tables[0].limit(0).write.parquet(f"{folder}/staged/delivery=0/source=0")

        self.streams = []
        for source_index, table in enumerate(tables):
            inbox_dir = f"inbox/{source_index}"
            self._folder.make(inbox_dir)
            self.streams.append(
                inputs.read_parquet_stream(spark, f"{folder}/{inbox_dir}", table.schema)
            )

    def release(self, delivery_number: int) -> None:
        """Move a delivery into the streams' input folders. No-op if it has no rows."""
        for path in self._folder.glob(f"staged/delivery={delivery_number}/source=*"):
            self._folder.rename(
                path, f"inbox/{_parse_delivery_number(path)}/{delivery_number}"
            )

    def deliveries(self) -> list[int]:
        """Return the delivery numbers in ascending order."""
        return sorted(
            map(_parse_delivery_number, self._folder.glob("staged/delivery=*"))
        )


def range_index(value: Column, upper_bounds: Sequence[int]) -> Column:
    """Return the index of the range containing ``value``, given ascending inclusive upper bounds."""
    cases = (F.when(value <= bound, index) for index, bound in enumerate(upper_bounds))
    return F.coalesce(*cases, F.lit(len(upper_bounds)))


def assign_delivery_by_seq(tables: Sequence[DataFrame], deliveries: int) -> Column:
    """Assign delivery numbers by splitting the tables' overall ``seq`` range into equal parts."""
    return range_index(F.col("seq"), seq_range_bounds(tables, deliveries))


def replay(
    job: StreamJob, tables: Sequence[DataFrame], deliveries: int = DEFAULT_DELIVERIES
) -> None:
    """Stream tables to a job in ``seq`` order, restarting the query between deliveries."""
    replayer = Replay(
        tables, assign_delivery_by_seq(tables, deliveries), f"{job.folder}/replay"
    )
    for delivery_number in replayer.deliveries():
        replayer.release(delivery_number)
        job.catch_up(*replayer.streams)


def read_unified_archives(
    spark: SparkSession, data_dir: str, *columns: str
) -> list[DataFrame]:
    """Read and normalise both archives, selecting method, ``seq``, timestamp and ``columns``."""
    card_df = normalise_card(inputs.read_card_archive(spark, data_dir))
    gpay_df = normalise_gpay(inputs.read_gpay_archive(spark, data_dir))
    return [
        df.select("payment_method", "seq", "record_ts", *columns)
        for df in (card_df, gpay_df)
    ]


def replay_archive(
    job: StreamJob, data_dir: str, deliveries: int, *columns: str
) -> None:
    """Stream both archives to a job as unified payments, including the given extra columns."""
    replay(job, read_unified_archives(job.spark, data_dir, *columns), deliveries)


def _parse_delivery_number(partition_folder: str) -> int:
    return int(partition_folder.rpartition("=")[2])
