"""Conversion between records with a JSON payload and typed payments."""

from collections.abc import Collection, Mapping
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import parse_finite_number
from tillroll.functions.payloads import (
    parse_json_fields_verbatim,
    has_field,
    parse_integer_field,
    is_blank,
    may_contain_reformatted_number,
    parse_json_fields,
)
from tillroll.functions.times import (
    SECOND,
    format_iso_timestamp,
    to_micros,
    parse_zoned_iso,
)
from tillroll.schemas import RAW_FEED_SCHEMA, UNIFIED_COLUMNS, UNIFIED_FIELDS

# Validation depends on these fields, so they are parsed even when not requested.
_VALIDATED_FIELDS = ("amount", "payment_ts")


def decode(
    records: DataFrame, fields: Mapping[str, str], only: Collection[str] | None = None
) -> DataFrame:
    """Add a typed column per JSON field, and a rejection ``reason`` that is null if valid.

    The reason is the first match among ``empty``, ``not_object``, ``bad_amount`` (present but not
    a finite number, quoted or unquoted) and ``bad_timestamp`` (not null, zoned ISO-8601 or integer
    epoch seconds). A missing amount defaults to 0. Only invalid records keep their ``payload``.
    Non-string values in text fields are returned as JSON text, with numbers preserved verbatim.

    Args:
        fields: mapping from JSON field name to output column name.
        only: the columns to decode, if not all; Spark cannot prune the others by itself.
    """
    if only is not None:
        fields = {
            field: name
            for field, name in fields.items()
            if name in (*only, *_VALIDATED_FIELDS)
        }
    document, typed_cols, output_cols = _build_decode_expressions(
        records.sparkSession.sparkContext, tuple(fields.items())
    )
    parsed = _evaluate_once(_evaluate_once(records, _document=document), **typed_cols)
    return parsed.select(
        *(name for name in records.columns if name != "payload"), *output_cols
    )


def readable(decoded: DataFrame) -> DataFrame:
    """Return the records that were decoded successfully."""
    return decoded.filter(F.col("reason").isNull()).drop("payload", "reason")


def get_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the invalid feed records in their raw form, with the rejection reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        "payment_method", *RAW_FEED_SCHEMA.names, "reason"
    )


def fail_on_bad_records(decoded: DataFrame, *id_columns: str) -> DataFrame:
    """Fail the job on an invalid record, reporting its ``id_columns`` in the error message."""
    message = F.concat(
        F.lit("Undecodable record: "), F.to_json(F.struct(*id_columns, "reason"))
    )
    # Assert in a filter so that downstream column pruning cannot remove the check.
    return decoded.filter(F.assert_true(F.col("reason").isNull(), message).isNull())


def decode_unified(
    records: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Decode the output of `encode`. The records are internal, so an invalid one fails the job."""
    validated = fail_on_bad_records(
        decode(records, UNIFIED_FIELDS, only), "record_key", "record_ts"
    )
    return validated.drop("payload", "reason")


def encode(payments: DataFrame) -> DataFrame:
    """Replace the unified columns with a single JSON ``payload`` that includes explicit nulls."""
    document = F.struct(
        *(
            (format_iso_timestamp(name) if name == "payment_ts" else F.col(name)).alias(
                field
            )
            for field, name in UNIFIED_FIELDS.items()
        )
    )
    payload = F.to_json(document, {"ignoreNullFields": "false"})
    return payments.withColumn("payload", payload).drop(*UNIFIED_COLUMNS)


@lru_cache(maxsize=32)
def _build_decode_expressions(
    context: SparkContext, fields: tuple[tuple[str, str], ...]
) -> tuple[Column, dict[str, Column], list[Column | str]]:
    """Build the three steps of `decode`. Cached per context because this takes many JVM calls."""
    payload = F.col("payload")
    document = F.col("_document")
    amount = document["amount"]
    raw_ts = document["timestamp"]

    # Helpers that re-parse the payload run only in branches that typical records never reach.
    default_amount = F.when(~has_field(payload, "amount"), 0.0)
    epoch_micros = F.try_multiply(
        parse_integer_field(payload, "timestamp"), F.lit(to_micros(SECOND))
    )
    typed_cols = {
        "amount": F.when(amount.isNotNull(), parse_finite_number(amount)).when(
            document.isNotNull(), default_amount
        ),
        "payment_ts": F.when(
            raw_ts.isNotNull(),
            F.coalesce(parse_zoned_iso(raw_ts), F.timestamp_micros(epoch_micros)),
        ),
    }
    reason = (
        F.when(
            document.isNull(),
            F.when(is_blank(payload), "empty").otherwise("not_object"),
        )
        .when(F.col("amount").isNull(), "bad_amount")
        .when(raw_ts.isNotNull() & F.col("payment_ts").isNull(), "bad_timestamp")
    )

    text_fields = [field for field, name in fields if name not in typed_cols]
    needs_reparse = may_contain_reformatted_number(
        document[field] for field in text_fields
    )
    verbatim = (
        F.when(needs_reparse, parse_json_fields_verbatim(payload, text_fields))
        if text_fields
        else F.lit(None)
    )

    def get_text(field: str) -> Column:
        return F.coalesce(F.col("_as_sent")[text_fields.index(field)], document[field])

    output_cols = [
        *(
            name if name in typed_cols else get_text(field).alias(name)
            for field, name in fields
        ),
        F.when(reason.isNotNull(), payload).alias("payload"),
        reason.alias("reason"),
    ]
    return (
        parse_json_fields(payload, dict(fields)),
        typed_cols | {"_as_sent": verbatim},
        output_cols,
    )


def _evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a single-row generator that acts as an optimisation barrier.

    Without it, the optimiser would inline them into every downstream filter that uses them.
    """
    return df.withColumns(columns).select(
        *df.columns, F.inline(F.array(F.struct(*columns)))
    )
