"""Shared working storage that is accessible to all executors and survives executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillroll.sources.files import Folder

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_TARGET_ROWS_PER_TASK = 100_000

_scratch_folder: ContextVar[str | None] = ContextVar("scratch", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path in the shared folder for one run of ``job_name``."""
    path = f"{_workspace_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    logger.info("Writing to %s", path)
    return path


class IntermediateTable:
    """A DataFrame materialised as Parquet in the shared folder to truncate its lineage.

    Unlike a checkpoint, the table is compressed, supports pruning, and gives the optimiser
    accurate size statistics instead of an estimate that compounds with each loop iteration.

    Args:
        path: optional new output folder, which `scratch_space` does not clean up.

    Attributes:
        rows: the DataFrame read back from the table.
        measures: the values of the aggregates passed as keyword arguments, observed during the write.
    """

    def __init__(self, df: DataFrame, path: str | None = None, /, **measures: Column):
        spark = df.sparkSession
        observation = Observation()
        path = (
            path
            or f"{_scratch_folder.get() or _workspace_folder(spark)}/intermediate/{uuid.uuid4().hex}"
        )
        if measures:
            df = df.observe(
                observation, *(expr.alias(name) for name, expr in measures.items())
            )
        df.write.parquet(path)
        self.rows = spark.read.schema(df.schema).parquet(path)
        self.measures = observation.get if measures else {}


def limit_partitions(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce ``df`` based on its approximate ``row_count``, for small steps in iterative jobs."""
    return df.coalesce(1 + row_count // _TARGET_ROWS_PER_TASK)


def materialise(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to an `IntermediateTable` and read it back, so it is computed only once."""
    return IntermediateTable(df, path).rows


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the ``with`` block on exit."""
    with Folder(spark, _workspace_folder(spark)).temporary_folder() as path:
        token = _scratch_folder.set(path)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def force_evaluation(df: DataFrame) -> None:
    """Fully evaluate ``df`` using the ``noop`` sink, discarding the output."""
    df.write.format("noop").mode("append").save()


def run_concurrently(spark: SparkSession, *actions: Callable[[], None]) -> None:
    """Run independent writes concurrently, so that small jobs do not leave the cluster idle.

    The writes inherit the caller's job group and are cancelled with it.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        for future in [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]:
            future.result()


def _workspace_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/tillroll"
