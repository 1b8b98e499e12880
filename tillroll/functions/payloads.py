"""Strict parsing of JSON payloads, on top of Spark's lenient ``from_json``."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_CORRUPT_RECORD_COLUMN = "corrupt"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# from_json ignores trailing content after the first value. To detect it, the payload is parsed as
# the first of two array elements: the second, a sentinel, is reached only if the payload was
# exactly one value. The sentinel has a random name so that no payload can spoof it.
_SENTINEL = f"fence_{uuid.uuid4().hex[:16]}"

_STRING_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
# Matches Spark's output for a fraction, exponent or negative zero, or the start of a nested value.
_REFORMATTED_NUMBER_PATTERN = r'(?m)^(?:-?\d++\.\d|0$|"-?Infinity|[\[{])'


def is_blank(payload: Column) -> Column:
    """Check whether the payload is null or contains only spaces, tabs and line breaks."""
    return payload.isNull() | ~payload.rlike(r"[^ \t\r\n]")


def parse_json_fields(payload: Column, names: Iterable[str]) -> Column:
    """Parse the named top-level fields into a struct of strings.

    Returns null unless the payload is exactly one JSON object. Strings are unescaped, other values
    are returned as JSON text, and duplicate keys resolve to the last value.
    """
    fields_ddl = ",".join(f"`{name}`:string" for name in (*names, _SENTINEL))
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), payload, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    parsed = F.from_json(
        wrapped,
        f"{_SENTINEL} array<struct<{fields_ddl}>>, {_CORRUPT_RECORD_COLUMN} string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(result: Column) -> Column:
        values = result[_SENTINEL]
        is_valid = (
            result[_CORRUPT_RECORD_COLUMN].isNull()
            & F.get(values, 1)[_SENTINEL].isNotNull()
        )
        return F.when(is_valid, F.get(values, 0))

    # Bind the result to a lambda variable so it is parsed once, however often it is referenced.
    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def may_contain_reformatted_number(values: Iterable[Column]) -> Column:
    """Check whether any `parse_json_fields` value may have been round-tripped through a double."""
    return F.concat_ws("\n", *values).rlike(_REFORMATTED_NUMBER_PATTERN)


def parse_json_fields_verbatim(payload: Column, names: Sequence[str]) -> Column:
    """Parse the named JSON fields into an array of strings, preserving number formatting.

    Numbers are quoted and prefixed with a sentinel for a second parse, then restored afterwards.
    """
    quoted = F.regexp_replace(payload, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"')
    parsed = F.from_json(
        quoted, ",".join(f"`{name}` string" for name in names), _STRICT_JSON_OPTIONS
    )

    def strip_sentinels(fields: Column) -> Column:
        return F.array(
            *(
                F.regexp_replace(fields[n], f'"?{_SENTINEL}([^"]*)"?', "$1")
                for n in names
            )
        )

    return F.transform(F.array(parsed), strip_sentinels)[0]


def has_field(payload: Column, name: str) -> Column:
    """Check whether a top-level JSON field exists, even if it is null. Reparses the payload."""
    return F.array_contains(F.json_object_keys(payload), name)


def parse_integer_field(payload: Column, name: str) -> Column:
    """Return a top-level field if it is an unquoted integer, else null. Reparses the payload."""
    value = F.from_json(_with_tagged_strings(payload), f"`s{name}` string")[f"s{name}"]
    return F.regexp_extract(value, r"^-?\d+\z", 0).try_cast("long")


def infer_field_types(payload: Column) -> Column:
    """Return an array of (field_name, json_type) for a well-formed JSON object's top-level fields.

    Duplicate keys resolve to the last value.
    """
    fields = F.from_json(_with_tagged_strings(payload), "map<string,string>")

    def deduplicate_keys(parsed: Column) -> Column:
        keys = F.map_keys(parsed)
        entries = F.map_entries(parsed)
        deduplicated = F.filter(
            entries,
            lambda entry, i: ~F.array_contains(
                F.slice(keys, i + 2, F.size(keys)), entry.key
            ),
        )
        return F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), entries
        ).otherwise(deduplicated)

    return F.transform(
        F.transform(F.array(fields), deduplicate_keys)[0],
        lambda entry: F.struct(
            F.substr(entry.key, F.lit(2)).alias("field_name"),
            _json_type(entry.value).alias("json_type"),
        ),
    )


def _with_tagged_strings(payload: Column) -> Column:
    """Prefix every key and string with ``s``, so "12" and 12 stay distinct when parsed as text."""
    return F.regexp_replace(payload, _STRING_TOKEN_PATTERN, '"s$1"')


def _json_type(tagged_value: Column) -> Column:
    first_char = F.substring(tagged_value, 1, 1)
    return (
        F.when(tagged_value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
