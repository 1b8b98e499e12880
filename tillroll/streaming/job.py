"""Base classes for checkpointed streaming jobs with exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.codec import readable
from tillroll.operators.unify import union_all
from tillroll.session import stream_defaults
from tillroll.sources.tables import MicroBatch, Table
from tillroll.workspace import force_evaluation, materialise, scratch_space

_REJECT = "_reject"


class StreamJob(ABC):
    """A streaming query checkpointed under ``folder``.

    Spark replays the last batch after a crash. Each `Table` tracks its committed batches, so
    writes are idempotent: a replay updates only the tables that have not yet committed the batch.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @property
    def checkpoint(self) -> str:
        """Checkpoint location for the query's progress and state."""
        return f"{self.folder}/checkpoint"

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan. Defaults to the union of the inputs."""
        return reduce(DataFrame.unionByName, streams)

    @abstractmethod
    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Write one micro-batch of query output to the job's tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or ``availableNow`` if unset."""
        return self._start(self.transform(*streams), self.write, every)

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all currently available input, then stop."""
        self.start(*streams).awaitTermination()

    @contextmanager
    def running(self, *streams: DataFrame) -> Iterator[StreamingQuery]:
        """Process input as it arrives, stopping the query when the ``with`` block exits."""
        query = self.start(*streams, every="100 milliseconds")
        try:
            yield query
        finally:
            query.stop()

    def _start(
        self,
        stream_df: DataFrame,
        write_fn: Callable[[DataFrame, MicroBatch], None],
        every: str | None,
    ) -> StreamingQuery:
        query_id: Future[str] = Future()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_space(self.spark):
                write_fn(batch_df, MicroBatch(query_id.result(), batch_id))

        writer = (
            stream_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(write_batch)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        with stream_defaults(self.spark):
            query = writer.start()
        query_id.set_result(query.id)
        return query


class UnifiedPaymentJob(StreamJob):
    """A job over unified payment streams that quarantines bad records instead of failing.

    Records that failed decoding (non-null ``reason``) and payments flagged by `unusable` are
    written to the ``rejects`` table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rejects = Table(spark, f"{folder}/rejects")

    def unusable(self) -> Column | None:
        """Return a rejection reason column (null if valid), or None if the job has no validation."""
        return None

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        decode_error = F.col("reason") if "reason" in streams[0].columns else None
        reasons = [
            reason for reason in (decode_error, self.unusable()) if reason is not None
        ]
        if not reasons:
            return super().start(*streams, every=every)

        tagged_streams = [
            stream.withColumn("reason", F.coalesce(*reasons)) for stream in streams
        ]
        rejected_df = union_all(*tagged_streams).filter("reason IS NOT NULL")
        stream_df = union_all(
            self.transform(*map(readable, tagged_streams)),
            rejected_df.select(F.struct("*").alias(_REJECT)),
        )

        def write_with_rejects(batch_df: DataFrame, batch: MicroBatch) -> None:
            batch_df = materialise(batch_df)
            is_reject = F.col(_REJECT).isNotNull()
            self.rejects.append(
                batch_df.filter(is_reject).select(f"{_REJECT}.*"), batch
            )
            self.write(batch_df.filter(~is_reject).drop(_REJECT), batch)

        return self._start(stream_df, write_with_rejects, every)


class AggregateJob(UnifiedPaymentJob):
    """A streaming aggregation backed by Spark's state store that writes updated rows to ``table``.

    Rows are upserted by ``key``, or appended if no key is set. Partial aggregation before the
    shuffle prevents a skewed key from overloading a single task.
    """

    output_mode = "update"
    key: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = Table(spark, f"{folder}/table", key=self.key)

    @abstractmethod
    def aggregate(self, payments_df: DataFrame) -> DataFrame:
        """Aggregate all input into one row per key."""

    def transform(self, *streams: DataFrame) -> DataFrame:
        return self.aggregate(super().transform(*streams))

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        if self.table.holds(batch):
            # A replayed batch must still be evaluated, or the state store is not updated.
            force_evaluation(batch_df)
        elif self.key:
            self.table.upsert(batch_df, batch)
        else:
            self.table.append(batch_df, batch)
