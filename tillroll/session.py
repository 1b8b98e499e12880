"""Default Spark configuration for these jobs. Deployment settings always take precedence."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    # Lets a task writing a few date partitions to four sinks keep files open instead of sorting.
    # A write fails if this is lowered between planning and execution, so it is set for the whole
    # session and never temporarily.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's legacy default, this type lets timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

STREAM_DEFAULTS = {
    # Micro-batches are cached for only seconds, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Use RocksDB because per-transaction and per-user state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = Lock()


def build_session() -> SparkSession:
    """Get or create a session and apply `SESSION_DEFAULTS`."""
    spark = SparkSession.builder.getOrCreate()
    _set_if_unset(spark, SESSION_DEFAULTS)
    return spark


@contextmanager
def stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `STREAM_DEFAULTS` while a query starts and copies the session config.

    Spark cannot change the number of state partitions later, so this also replaces the default
    of 200 shuffle partitions with one per core.
    """
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with _stream_start_lock:
        applied_keys = _set_if_unset(spark, STREAM_DEFAULTS | shuffle_conf)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def _set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
