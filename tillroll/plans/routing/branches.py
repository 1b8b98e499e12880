"""Each stage of the payment pipeline as a table: normalised, merged, split and routed."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.routing import accepted, declined
from tillroll.operators.unify import normalise_card, normalise_gpay
from tillroll.schemas import CARD, GPAY, UNIFIED_COLUMNS
from tillroll.sources import inputs
from tillroll.sources.outputs import FileSinks
from tillroll.workspace import run_folder


def normalised_card_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card archive normalised to the unified schema."""
    return normalise_card(inputs.read_card_archive(spark, data_dir))


def normalised_gpay_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GPay archive normalised to the unified schema."""
    return normalise_gpay(inputs.read_gpay_archive(spark, data_dir))


def unify_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both archives in the unified schema, without filtering or deduplication."""
    return inputs.archive(spark, data_dir)


def dead_letter_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived payments that route to the dead-letter sink."""
    return declined(inputs.archive(spark, data_dir))


def accepted_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived payments that route to the unified sink."""
    return accepted(inputs.archive(spark, data_dir))


def accepted_card_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived payments that route to the card sink."""
    return accepted(inputs.archive(spark, data_dir), CARD)


def accepted_gpay_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived payments that route to the GPay sink."""
    return accepted(inputs.archive(spark, data_dir), GPAY)


def route_unified_imports(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the imports to the four sinks and read them back.

    Accepted imports with a method other than CARD or GPAY are routed to the unified sink only.
    """
    sinks = FileSinks(spark, folder or run_folder(spark, "routed-imports"), "parquet")
    sinks.replace(inputs.unified_imports(spark, data_dir))
    return sinks.read().select("sink_name", "record_key", "record_ts", *UNIFIED_COLUMNS)
