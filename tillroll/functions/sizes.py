"""Estimates of in-memory row size, which can be a thousand times the compressed size on disk."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_WORD_BYTES = 8


def estimate_memory_size(schema: StructType) -> Column:
    """Estimate the total uncompressed bytes of rows with this schema, or 0 if there are no rows."""
    return F.coalesce(
        F.sum(_estimate_value_bytes(F.struct(*schema.names), schema)), F.lit(0)
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size as one machine word plus any variable-length content."""
    match data_type:
        case StringType() | BinaryType():
            content_bytes = F.octet_length(value)
        case StructType():
            content_bytes = sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case ArrayType(elementType=element_type):
            content_bytes = F.aggregate(
                value,
                F.lit(0),
                lambda acc, x: acc + _estimate_value_bytes(x, element_type),
            )
        case MapType(keyType=key_type, valueType=element_type):
            key_bytes = _estimate_value_bytes(F.map_keys(value), ArrayType(key_type))
            content_bytes = key_bytes + _estimate_value_bytes(
                F.map_values(value), ArrayType(element_type)
            )
        case _:
            return F.lit(_WORD_BYTES)
    return F.coalesce(content_bytes, F.lit(0)) + _WORD_BYTES
