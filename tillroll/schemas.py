"""Payment methods, statuses, table schemas and JSON field mappings."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CARD = "CARD"
GPAY = "GPAY"
METHODS = (CARD, GPAY)

SUCCESS = "SUCCESS"
FAILED = "FAILED"
PENDING = "PENDING"
REVERSED = "REVERSED"

# Wire format: maps each JSON payload field to its column name.
_SHARED_FIELDS = {
    "transactionId": "transaction_id",
    "userId": "user_id",
    "amount": "amount",
    "status": "status",
}
CARD_FIELDS = {
    **_SHARED_FIELDS,
    "cardNumber": "card_number",
    "cardHolderName": "card_holder_name",
    "cardNetwork": "card_network",
    "expiryDate": "expiry_date",
    "timestamp": "payment_ts",
}
GPAY_FIELDS = {
    **_SHARED_FIELDS,
    "upiId": "upi_id",
    "deviceId": "device_id",
    "gpayReferenceId": "gpay_reference_id",
    "timestamp": "payment_ts",
}
UNIFIED_FIELDS = {
    **_SHARED_FIELDS,
    "paymentMethod": "payment_method",
    "paymentReference": "payment_reference",
    "paymentDetail": "payment_detail",
    "timestamp": "payment_ts",
}
FEED_FIELDS = {CARD: CARD_FIELDS, GPAY: GPAY_FIELDS}

# Transport metadata: arrival order, record key, and the timestamp used for all windowing.
ENVELOPE_COLUMNS = ("seq", "record_key", "record_ts")
UNIFIED_COLUMNS = tuple(UNIFIED_FIELDS.values())

_NON_STRING_TYPES: dict[str, DataType] = {
    "seq": LongType(),
    "topic_partition": IntegerType(),
    "topic_offset": LongType(),
    "record_ts": TimestampType(),
    "amount": DoubleType(),
    "payment_ts": TimestampType(),
    "request_id": LongType(),
    "requested_at": TimestampType(),
}


def _schema(*columns: str) -> StructType:
    return StructType(
        [
            StructField(name, _NON_STRING_TYPES.get(name, StringType()))
            for name in columns
        ]
    )


RAW_FEED_SCHEMA = _schema(
    "seq", "topic_partition", "topic_offset", "record_key", "record_ts", "payload"
)
CARD_PAYMENTS_SCHEMA = _schema(*ENVELOPE_COLUMNS, *CARD_FIELDS.values())
GPAY_PAYMENTS_SCHEMA = _schema(*ENVELOPE_COLUMNS, *GPAY_FIELDS.values())
UNIFIED_PAYMENTS_SCHEMA = _schema(*ENVELOPE_COLUMNS, *UNIFIED_COLUMNS)
UNIFIED_IMPORTS_SCHEMA = _schema(*UNIFIED_COLUMNS, "record_key", "record_ts")
LOOKUP_REQUESTS_SCHEMA = _schema(
    "request_id", "endpoint", "requested_method", "requested_at"
)
