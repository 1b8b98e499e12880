"""Readers for the input tables, each a ``<table>.parquet`` file or folder in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.operators.unify import unify_methods
from tillroll.sources.files import Folder

# Maps declared types to stored types that convert losslessly. timestamp_ntz is treated as UTC.
_COMPATIBLE_TYPES = {"bigint": "int", "timestamp": "timestamp_ntz"}

# Bounds on the on-disk size of the payloads that one task should parse.
_MIN_BYTES_PER_TASK = 384 << 10
_MAX_BYTES_PER_TASK = 128 << 20

_MAX_FILE_AGE = "10000000d"


class SchemaMismatchError(ValueError):
    """Raised when an input is missing a declared column or stores it with an incompatible type."""


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet with schema validation, rejecting files that would silently read as nulls."""
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    mismatches = []
    for field in schema:
        declared = field.dataType.simpleString()
        found = actual_types.get(field.name, "missing")
        if found not in (declared, _COMPATIBLE_TYPES.get(declared)):
            mismatches.append(f"{field.name} should be {declared} but is {found}")
    if mismatches:
        raise SchemaMismatchError(f"{path}: {'; '.join(mismatches)}")
    if all(
        actual_types[field.name] == field.dataType.simpleString() for field in schema
    ):
        # No type conversion is needed, so reuse the DataFrame to avoid a second file listing.
        return df.select(*schema.names)
    return spark.read.schema(schema).parquet(path)


def archive_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the card and GPay archives."""
    return (
        f"{data_dir}/card_transactions.parquet",
        f"{data_dir}/gpay_transactions.parquet",
    )


def read_card_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical card payments with typed columns."""
    return read_validated_parquet(
        spark, archive_paths(data_dir)[0], schemas.CARD_PAYMENTS_SCHEMA
    )


def read_gpay_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical GPay payments with typed columns."""
    return read_validated_parquet(
        spark, archive_paths(data_dir)[1], schemas.GPAY_PAYMENTS_SCHEMA
    )


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both methods' archived payments in the unified schema, including duplicates."""
    return unify_methods(
        read_card_archive(spark, data_dir), read_gpay_archive(spark, data_dir)
    )


def read_raw_feed(
    spark: SparkSession, data_dir: str, method: str, spread: bool = True
) -> DataFrame:
    """Read one method's captured input topic: transport metadata and a JSON payload.

    Args:
        spread: Repartition a small feed that has too few files to use all cores, since parsing
            payloads costs far more than shuffling them. Large feeds are never shuffled.
    """
    path = f"{data_dir}/{method.lower()}_feed.parquet"
    feed = read_validated_parquet(spark, path, schemas.RAW_FEED_SCHEMA)
    if spread:
        size_bytes = Folder(spark, path).size()
        num_cores = spark.sparkContext.defaultParallelism
        num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
        if (
            size_bytes < num_cores * _MAX_BYTES_PER_TASK
            and len(feed.inputFiles()) < num_partitions
        ):
            return feed.repartition(num_partitions, "seq")
    return feed


def read_raw_feeds(
    spark: SparkSession, data_dir: str, spread: bool = True
) -> list[DataFrame]:
    """Read the raw card and GPay feeds."""
    return [
        read_raw_feed(spark, data_dir, method, spread) for method in schemas.METHODS
    ]


def unified_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read payments imported from external systems, already unified and with no arrival order."""
    return read_validated_parquet(
        spark, f"{data_dir}/unified_imports.parquet", schemas.UNIFIED_IMPORTS_SCHEMA
    )


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request log for the two lookup endpoints. It may contain duplicates."""
    return read_validated_parquet(
        spark, f"{data_dir}/lookup_requests.parquet", schemas.LOOKUP_REQUESTS_SCHEMA
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, regardless of modification time.

    By default, Spark silently skips files modified more than a week before the latest one.
    """
    reader = spark.readStream.options(
        recursiveFileLookup="true", maxFileAge=_MAX_FILE_AGE
    )
    return reader.options(**options).schema(schema).parquet(path)
