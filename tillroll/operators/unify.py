"""Normalisation of card and GPay payments to one schema, preserving values and duplicates."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.codec import decode
from tillroll.schemas import CARD, FEED_FIELDS, GPAY, UNIFIED_COLUMNS, UNIFIED_FIELDS

# Source columns for payment_reference and payment_detail, by payment method.
_REFERENCE_AND_DETAIL = {
    CARD: ("card_number", "card_network"),
    GPAY: ("upi_id", "gpay_reference_id"),
}


def normalise_card(payments: DataFrame) -> DataFrame:
    """Map the card number and network to payment reference and detail; drop holder and expiry."""
    return _normalise(payments, CARD)


def normalise_gpay(payments: DataFrame) -> DataFrame:
    """Map the UPI id and GPay reference id to payment reference and detail; drop the device."""
    return _normalise(payments, GPAY)


def unify_methods(card: DataFrame, gpay: DataFrame) -> DataFrame:
    """Normalise typed card and GPay payments to the unified schema and union them."""
    return normalise_card(card).unionByName(normalise_gpay(gpay))


def decode_and_unify(card_feed: DataFrame, gpay_feed: DataFrame) -> DataFrame:
    """Decode and union both raw feeds in the unified schema; invalid records have a ``reason``."""
    return _decode_feed(card_feed, CARD).unionByName(_decode_feed(gpay_feed, GPAY))


def decode_outcomes(card_feed: DataFrame, gpay_feed: DataFrame) -> DataFrame:
    """Like `decode_and_unify`, but decode only each payload's amount, status and timestamp."""
    return decode(
        union_by_method(card_feed, gpay_feed), UNIFIED_FIELDS, only=["status"]
    )


def decode_feeds(card_feed: DataFrame, gpay_feed: DataFrame) -> list[DataFrame]:
    """Like `decode_and_unify`, but return a separate DataFrame per feed."""
    return [_decode_feed(card_feed, CARD), _decode_feed(gpay_feed, GPAY)]


def union_by_method(card: DataFrame, gpay: DataFrame) -> DataFrame:
    """Union two DataFrames with the same schema, tagging each row with its ``payment_method``."""
    return card.withColumn("payment_method", F.lit(CARD)).unionByName(
        gpay.withColumn("payment_method", F.lit(GPAY))
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _decode_feed(feed: DataFrame, method: str) -> DataFrame:
    selected_cols = (*UNIFIED_COLUMNS, *_REFERENCE_AND_DETAIL[method])
    return _normalise(decode(feed, FEED_FIELDS[method], only=selected_cols), method)


def _normalise(payments: DataFrame, method: str) -> DataFrame:
    reference_col, detail_col = _REFERENCE_AND_DETAIL[method]
    envelope_cols = [
        name for name in payments.columns if name not in FEED_FIELDS[method].values()
    ]
    return payments.withColumns(
        {
            "payment_method": F.lit(method),
            "payment_reference": F.col(reference_col),
            "payment_detail": F.col(detail_col),
        }
    ).select(*envelope_cols, *UNIFIED_COLUMNS)
