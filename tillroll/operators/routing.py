"""Routing of unified payments to the four sinks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.status import is_accepted, is_declined
from tillroll.operators.codec import encode
from tillroll.schemas import CARD, GPAY

DEAD_LETTER = "dead_letter"
UNIFIED = "unified"
METHOD_SINKS = {CARD: "card", GPAY: "gpay"}


def declined(payments: DataFrame) -> DataFrame:
    """Return the dead letters, which are declined payments rather than malformed records."""
    return payments.filter(is_declined())


def accepted(payments: DataFrame, method: str | None = None) -> DataFrame:
    """Return the payments that were not declined, optionally filtered to one method."""
    if method is not None:
        payments = payments.filter(F.col("payment_method") == method)
    return payments.filter(is_accepted())


def route(payments: DataFrame, as_json: bool = False) -> DataFrame:
    """Return one row per payment and destination ``sink_name``, in a single pass.

    Declined payments go only to the dead-letter sink. Accepted payments go to the unified sink and
    to their method's sink, if it has one. ``as_json`` encodes each payment once, before fan-out.
    """
    sinks = F.when(is_declined(), F.lit([DEAD_LETTER]))
    for method, sink in METHOD_SINKS.items():
        sinks = sinks.when(F.col("payment_method") == method, F.lit([UNIFIED, sink]))
    routed = payments.withColumn("sink_name", sinks.otherwise(F.lit([UNIFIED])))
    records = encode(routed) if as_json else routed
    return records.withColumn("sink_name", F.explode("sink_name"))
