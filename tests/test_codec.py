"""Test payload decoding and encoding. The malformed payloads are synthetic."""

import json
import math
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.builders import at, make_dataframe, write_tables
from tests.compare import collect_rows, collect_sorted_tuples
from tillroll.operators.codec import (
    decode,
    decode_unified,
    encode,
    fail_on_bad_records,
    readable,
)
from tillroll.plans.feeds.audit import feed_schema_drift
from tillroll.plans.routing.exports import export_feed, reload_feed, unified_json_export
from tillroll.schemas import (
    CARD_FIELDS,
    RAW_FEED_SCHEMA,
    UNIFIED_FIELDS,
    UNIFIED_IMPORTS_SCHEMA,
)
from tillroll.sources import inputs
from tillroll.sources.tables import overwrite_table

INVALID_PAYLOADS = {
    "empty": [None, "", " ", "\t \r\n"],
    "not_object": [
        "null",
        "17",
        '"ping"',
        "[]",
        "[{}]",
        "\f",
        "{",
        '{"amount":1',
        '{"amount":1,}',
        "{'amount':1}",
        '{"amount":NaN}',
        '{"amount":01}',
        '{"userId":"a\tb"}',
        '{"userId":"\\q,"amount":1}',
        '{"other":[1,},"amount":1}',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}]}",
        '{}],"other":[{}',
        "{} // note",
    ],
    "bad_amount": [
        *(
            f'{{"amount":{value}}}'
            for value in (
                "null",
                "true",
                "[1]",
                "{}",
                "1e999",
                '""',
                '"1,250.00"',
                '"1d"',
                '"NaN"',
            )
        ),
        '{"amount":"Infinity"}',
        '{"amount":"0x1p3"}',
        '{"amount":1,"amount":null}',
        '{"amount":null,"timestamp":"soon"}',
    ],
    "bad_timestamp": [
        f'{{"timestamp":{value}}}'
        for value in (
            '""',
            '"soon"',
            '"2024-01-01"',
            '"2024-01-01T00:00:00"',
            '"2024-01-01 00:00:00Z"',
            '"2024-02-30T00:00:00Z"',
            '"2024-01-01T25:00:00Z"',
            '"2024-01-01T00:00:00Z\\n"',
            '"1704067200"',
            "1704067200.5",
            "99999999999999999",
            "true",
            "[]",
        )
    ],
}

VALID_PAYLOADS = {
    "{}": {"amount": 0.0, "status": None, "payment_ts": None},
    ' \n{ "amount" :\n1 }\r\n': {"amount": 1.0},
    '{"amount":"12.5"}': {"amount": 12.5},
    '{"amount":-4.243000E+01}': {"amount": -42.43},
    '{"amount":null,"amount":2}': {"amount": 2.0},
    '{"\\u0061mount":3}': {"amount": 3.0},
    '{"old":{"amount":null,"status":"FAILED"}}': {"amount": 0.0, "status": None},
    '{"Status":"FAILED","corrupt":"x"}': {"status": None},
    '{"status":"FAILED","status":"SUCCESS"}': {"status": "SUCCESS"},
    '{"status":" F\\u00c4\\n\\"","userId":""}': {"status": ' FÄ\n"', "user_id": ""},
    '{"userId":7,"status":true}': {"user_id": "7", "status": "true"},
    '{"userId":{"b":[1,null],"a":"x"}}': {"user_id": '{"b":[1,null],"a":"x"}'},
    '{"userId":1.50,"status":"1.50 \\"2e1"}': {
        "user_id": "1.50",
        "status": '1.50 "2e1',
    },
    '{"cardNumber":4000000000000000.0}': {"card_number": "4000000000000000.0"},
    '{"transactionId":12345678901234567890.5}': {
        "transaction_id": "12345678901234567890.5"
    },
    '{"userId":1e999,"amount":2.50}': {
        "user_id": "1e999",
        "amount": 2.5,
        "status": None,
    },
    '{"userId":-0}': {"user_id": "-0"},
    '{"userId":[1.10,{"2":"3.0"}]}': {"user_id": '[1.10,{"2":"3.0"}]'},
    '{"timestamp":"2024-01-01T00:00:10,5Z"}': {"payment_ts": at("00:00:10.5")},
    '{"timestamp":"20240101T010010+0100"}': {"payment_ts": at("00:00:10")},
    '{"timestamp":"20240101T0001Z"}': {"payment_ts": at("00:01")},
    '{"timestamp":null}': {"payment_ts": None},
    '{"timestamp":1704067210}': {"payment_ts": at("00:00:10")},
    '{"timestamp":-1}': {"payment_ts": datetime(1969, 12, 31, 23, 59, 59)},
    '{"timestamp":"2024-01-01T05:30:10+05:30"}': {"payment_ts": at("00:00:10")},
    '{"timestamp":"2024-01-01T00:01Z"}': {"payment_ts": at("00:01")},
    '{"timestamp":"2024-01-01T00:00:10.123456999Z"}': {
        "payment_ts": at("00:00:10.123456")
    },
    json.dumps({"memo": '"\\' * 30_000, "timestamp": 0}): {
        "payment_ts": datetime(1970, 1, 1)
    },
}


@pytest.fixture(scope="module")
def decoded(spark) -> dict:
    payloads = [
        *(payload for group in INVALID_PAYLOADS.values() for payload in group),
        *VALID_PAYLOADS,
    ]
    feed = make_dataframe(
        spark, ({"payload": payload} for payload in payloads), RAW_FEED_SCHEMA
    ).repartition(2)
    return {
        payloads[row["seq"]]: row for row in collect_rows(decode(feed, CARD_FIELDS))
    }


@pytest.mark.parametrize(
    ("reason", "payload"),
    [(r, p) for r, group in INVALID_PAYLOADS.items() for p in group],
)
def test_invalid_payload_is_preserved_with_reject_reason(decoded, reason, payload):
    assert (decoded[payload]["reason"], decoded[payload]["payload"]) == (
        reason,
        payload,
    )


@pytest.mark.parametrize("payload", VALID_PAYLOADS, ids=lambda payload: payload[:50])
def test_decodes_valid_edge_case_payload(decoded, payload):
    expected = {"reason": None, **VALID_PAYLOADS[payload]}
    assert {name: decoded[payload][name] for name in expected} == expected


def test_decoding_field_subset_detects_same_bad_records(spark, decoded):
    feed = make_dataframe(
        spark, ({"payload": payload} for payload in decoded), RAW_FEED_SCHEMA
    ).repartition(2)
    projected_df = decode(feed, CARD_FIELDS, only=["status"])
    assert "user_id" not in projected_df.columns
    assert [
        row[1:]
        for row in collect_sorted_tuples(projected_df, "seq", "reason", "status")
    ] == [(row["reason"], row["status"]) for row in decoded.values()]


def test_strict_decoding_fails_even_if_no_field_is_used(spark):
    feed = make_dataframe(spark, [{"payload": "{}"}, {"payload": "{"}], RAW_FEED_SCHEMA)
    validated_df = fail_on_bad_records(decode(feed, CARD_FIELDS), "topic_offset")
    with pytest.raises(
        SparkRuntimeException, match='"topic_offset":1,"reason":"not_object"'
    ):
        readable(validated_df).count()


def test_encodes_timestamps_with_zero_three_or_six_fractional_digits(spark):
    times = ["00:00:05", "00:00:05.120", "00:00:05.000001", "00:00:05.123450"]
    rows = [*({"payment_ts": at(time)} for time in times), {"payment_ts": None}]
    records = collect_sorted_tuples(
        encode(make_dataframe(spark, rows)), "seq", "payload"
    )
    encoded_timestamps = [json.loads(payload)["timestamp"] for _, payload in records]
    assert encoded_timestamps == [*(f"2024-01-01T{time}Z" for time in times), None]


TEXT_STRATEGY = st.none() | st.text()
IMPORTS_STRATEGY = st.fixed_dictionaries(
    {
        **dict.fromkeys(UNIFIED_IMPORTS_SCHEMA.names, TEXT_STRATEGY),
        "amount": st.floats(allow_nan=False, allow_infinity=False),
        "payment_ts": st.none() | st.datetimes(),
        "record_ts": st.datetimes(),
    }
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(IMPORTS_STRATEGY, min_size=25, max_size=25))
def test_export_and_reload_round_trip_is_lossless(spark, tmp_path_factory, rows):
    def to_comparison_key(row: dict) -> tuple:
        return (
            *(row[name] for name in UNIFIED_IMPORTS_SCHEMA.names),
            math.copysign(1, row["amount"]),
        )

    path = str(tmp_path_factory.mktemp("feed"))
    export_feed(make_dataframe(spark, rows, UNIFIED_IMPORTS_SCHEMA), path)
    assert Counter(
        map(to_comparison_key, collect_rows(reload_feed(spark, path)))
    ) == Counter(map(to_comparison_key, rows))


def test_reload_fails_on_an_undecodable_record(spark, tmp_path):
    overwrite_table(
        make_dataframe(spark, [{"payload": "{"}], RAW_FEED_SCHEMA),
        str(tmp_path),
        file_format="json",
    )
    with pytest.raises(SparkRuntimeException, match="not_object"):
        reload_feed(spark, str(tmp_path)).collect()


def test_export_produces_standard_json(spark, awkward_dir):
    def parse_record(record: dict) -> tuple:
        document = json.loads(record["payload"])
        assert list(document) == list(UNIFIED_FIELDS) and "\n" not in record["payload"]
        *values, timestamp_text = document.values()
        assert timestamp_text == record["timestamp_text"]
        payment_ts = timestamp_text and datetime.fromisoformat(
            timestamp_text.removesuffix("Z")
        )
        return (*values, payment_ts, record["record_key"], record["record_ts"])

    exported_df = unified_json_export(spark, awkward_dir)
    expected = collect_sorted_tuples(inputs.unified_imports(spark, awkward_dir))
    assert Counter(map(parse_record, collect_rows(exported_df))) == Counter(expected)
    assert (
        collect_sorted_tuples(
            decode_unified(exported_df), *UNIFIED_IMPORTS_SCHEMA.names
        )
        == expected
    )


def test_schema_drift_distinguishes_types_and_uses_last_duplicate_key(spark, tmp_path):
    payloads = [
        '{"amount":"1","a":1,"a":"{}","":true,"q\\"":{"x":1,"x":2},"upiId":[],"n":null,"e":1e999}',
        '{"ignored":1} x',
    ]
    data_dir = write_tables(
        tmp_path, card_feed=[{"payload": payload} for payload in payloads]
    )
    assert collect_sorted_tuples(
        feed_schema_drift(spark, data_dir), "field_name", "json_type", "in_schema"
    ) == [
        ("", "boolean", False),
        ("a", "string", False),
        ("amount", "string", True),
        ("e", "number", False),
        ("n", "null", False),
        ('q"', "object", False),
        ("upiId", "array", False),
    ]
