"""Payment exports for external consumers, in the JSON wire format or with card numbers masked."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.instruments import mask_card_number
from tillroll.operators.codec import decode_unified, encode
from tillroll.operators.unify import normalise_card
from tillroll.schemas import UNIFIED_COLUMNS, UNIFIED_IMPORTS_SCHEMA
from tillroll.sources import inputs
from tillroll.sources.tables import Table, overwrite_table
from tillroll.workspace import run_folder


def export_feed(payments: DataFrame, path: str) -> DataFrame:
    """Write unified payments as JSON lines of key, record time and payload; return the records."""
    records = encode(payments.select("record_key", "record_ts", *UNIFIED_COLUMNS))
    return overwrite_table(records, path, file_format="json")


def reload_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read back the payments written by `export_feed` losslessly. Fails on undecodable records."""
    return decode_unified(Table.open(spark, path).read()).select(
        *UNIFIED_IMPORTS_SCHEMA.names
    )


def mask_cards(card_payments: DataFrame) -> DataFrame:
    """Normalise card payments and mask card numbers; ``was_exposed`` flags those that changed."""
    card_number = F.col("payment_reference")
    masked = mask_card_number(card_number)
    return (
        normalise_card(card_payments)
        .withColumns(
            {
                "payment_reference": masked,
                "was_exposed": ~masked.eqNullSafe(card_number),
            }
        )
        .select("seq", *UNIFIED_COLUMNS, "was_exposed")
    )


def unified_json_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the imports as keyed JSON records and return them with their serialised timestamps."""
    folder = folder or run_folder(spark, "export")
    records = export_feed(inputs.unified_imports(spark, data_dir), folder)
    return records.withColumn(
        "timestamp_text", F.get_json_object("payload", "$.timestamp")
    )


def masked_card_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the card archive without full card numbers, cardholder names or expiry dates."""
    masked = mask_cards(inputs.read_card_archive(spark, data_dir))
    return overwrite_table(masked, folder or run_folder(spark, "masked-cards"))
