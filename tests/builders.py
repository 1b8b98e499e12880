"""Builders for small test input tables. All ids, names and card numbers are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll import schemas

TABLE_SCHEMAS = {
    "card_feed": schemas.RAW_FEED_SCHEMA,
    "gpay_feed": schemas.RAW_FEED_SCHEMA,
    "card_transactions": schemas.CARD_PAYMENTS_SCHEMA,
    "gpay_transactions": schemas.GPAY_PAYMENTS_SCHEMA,
    "unified_imports": schemas.UNIFIED_IMPORTS_SCHEMA,
    "lookup_requests": schemas.LOOKUP_REQUESTS_SCHEMA,
}


def at(clock: str, day: int = 1) -> datetime:
    """Return a timezone-naive UTC datetime in January 2024."""
    return datetime.fromisoformat(f"2024-01-{day:02}T{clock}")


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table with rows numbered in arrival order and defaults for missing columns."""
    defaults = {
        "record_ts": at("00:00"),
        "amount": 1.0,
        "status": "SUCCESS",
        "topic_partition": 0,
    }
    rows_with_defaults = [
        {
            "seq": index,
            "topic_offset": index,
            "payment_method": "CARD",
            **defaults,
            **row,
        }
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(rows_with_defaults, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[Mapping],
    schema: StructType = schemas.UNIFIED_PAYMENTS_SCHEMA,
) -> DataFrame:
    """Build a DataFrame from the rows, using the unified payments schema by default."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def record(clock: str = "00:00", **fields) -> dict:
    """Build a raw feed record with the given fields as its JSON payload."""
    payload = json.dumps(fields)
    return {
        "record_key": fields.get("transactionId"),
        "record_ts": at(clock),
        "payload": payload,
    }


class StreamInputDir:
    """A file stream source directory that tests write to one micro-batch at a time."""

    def __init__(self, spark: SparkSession, folder: Path, schema: StructType):
        folder.mkdir(parents=True)
        self.folder = folder
        self._schema = schema
        self._rows = []
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def drop(self, *rows: Mapping) -> DataFrame:
        """Write the rows as a new file, ordered after all earlier rows, and return the stream."""
        start_offset = len(self._rows)
        self._rows += rows
        table = make_arrow_table(self._rows, self._schema).slice(start_offset)
        temp_path = self.folder / ".unfinished"
        pq.write_table(table, temp_path)
        temp_path.rename(self.folder / f"{start_offset}-{len(self._rows)}.parquet")
        return self.stream


def make_edge_case_tables(seed: int, size: int = 1200) -> dict[str, list[dict]]:
    """Generate edge-case tables with hot keys, ties, boundary values, nulls and very late rows.

    A third of the rows share one user, id, amount or timestamp. Timestamps fall on a coarse grid
    around a month end, with microsecond jitter, and both payment methods use the same ``seq``.
    """
    rng = random.Random(seed)
    start_ts = datetime(2024, 3, 31, 20)
    pre_epoch_ts = datetime(1969, 5, 1)
    statuses = (
        ["SUCCESS"] * 4
        + ["FAILED"] * 5
        + ["PENDING"] * 2
        + ["failed", " FAILED", "", None]
    )
    amounts = [0.0, -0.0, 1.005, -1.005, 2.675, 0.004, 0.005, 20.0, 1234567.891, -7.5]
    users = [
        None,
        "",
        " u1",
        "U1",
        "é",
        "～",
        "\U0001f600",
        *(f"u{n}" for n in range(40)),
    ]

    def sample_skewed(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    def make_timestamp(progress: float) -> datetime:
        idle_time = timedelta(minutes=45 * int(progress * 8), days=2 * (progress > 0.9))
        lag = rng.choice(
            [0] * 12 + [5, 30, 60, 65, 300, 600, 900, 1800, 3600, 86400, -120]
        )
        offset = timedelta(seconds=30 * int(progress * 200) - lag)
        ts = (
            start_ts
            + idle_time
            + offset
            + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 250000]))
        )
        return start_ts + timedelta(hours=4) if 0.3 < progress < 0.63 else ts

    def make_payment(index: int) -> dict:
        ts = make_timestamp(index / size)
        user_id = sample_skewed("hot", users)
        transaction_id = sample_skewed(
            "hot", [None, "", *(f"t{index // 3 - n}" for n in range(20))]
        )
        user_idx = users.index(user_id) if user_id in users else 0
        return {
            "seq": 7 * index - 1000,
            "record_key": rng.choice([transaction_id, transaction_id, None, "other"]),
            "record_ts": ts,
            "transaction_id": transaction_id,
            "user_id": user_id,
            "amount": sample_skewed(9.99, amounts),
            "status": rng.choice(statuses),
            "payment_ts": rng.choice([ts, ts + timedelta(hours=1), None, pre_epoch_ts]),
            "card_number": rng.choice(
                [None, "", "XXXX-1234", "0000 1111 2222 3333", "1\n23-45é"]
            ),
            "card_holder_name": rng.choice([None, 'A "B"\nC', "\\"]),
            "card_network": rng.choice(
                [None, "", " ", "visa", " VISA ", "\tVISA", "amex"]
            ),
            "expiry_date": rng.choice(
                [None, "", "03/24", "04/24", "13/24", "3/24", "03/24\n"]
            ),
            "upi_id": rng.choice(
                [None, "", f"d{user_idx}", f"w{user_idx}@", f"w{user_idx}@x@ Bank "]
            ),
            "device_id": rng.choice(
                [None, "", f"d{user_idx}", f"d{user_idx + bool(user_idx % 9)}"]
            ),
            "gpay_reference_id": rng.choice([None, "GPAY-1"]),
        }

    def make_raw_record(index: int, fields: Mapping[str, str]) -> dict:
        row = make_payment(index)
        payload = {
            field: row[name] for field, name in fields.items() if rng.random() < 0.95
        }
        if payload.get("timestamp"):
            utc_ts = row["payment_ts"].replace(tzinfo=UTC)
            payload["timestamp"] = rng.choice(
                [utc_ts.isoformat(), int(utc_ts.timestamp())]
            )
        type_mismatches = [
            {"amount": "12.50"},
            {"amount": None},
            {"timestamp": "soon"},
            {"userId": 7},
        ]
        extra_fields = [
            {"Status": "FAILED"},
            {"old": {"amount": None}},
            {"tags": [1]},
            {"new": True},
        ]
        text = json.dumps(
            {**payload, **rng.choice([{}] * 60 + type_mismatches + extra_fields)}
        )
        # These payloads are intentionally malformed.
        malformed_payloads = [None, " \n", text[:-3], f"[{text}]", f"{text} x", "null"]
        return {
            **row,
            "record_ts": row["record_ts"] + timedelta(days=2),
            "topic_partition": sample_skewed(0, [0, 1, 2]),
            "payload": rng.choice([text] * 200 + malformed_payloads),
        }

    def make_import_row() -> dict:
        row = make_payment(rng.randrange(size))
        method = rng.choice(["CARD", "CARD", "GPAY", "card", "GPAY ", "VOUCHER", None])
        details = {
            "payment_reference": row["upi_id"],
            "payment_detail": row["card_holder_name"],
        }
        return {**row, **details, "payment_method": method}

    def make_request(request_id: int) -> dict:
        return {
            "request_id": request_id,
            "endpoint": rng.choice(
                ["total-amount", "tx-count", "tx-count", "TX-COUNT"]
            ),
            "requested_method": rng.choice(
                ["CARD", "card", "GPay", "GPAY", "card ", "cárd"]
            ),
            "requested_at": make_timestamp(rng.random())
            + timedelta(minutes=rng.choice([0, 0, 10])),
        }

    imports = [make_import_row() for _ in range(size)]
    requests = [make_request(n) for n in range(size // 3)]
    tables = {
        "card_transactions": [make_payment(i) for i in range(size)],
        "gpay_transactions": [make_payment(i) for i in range(size)],
        "card_feed": [make_raw_record(i, schemas.CARD_FIELDS) for i in range(size)],
        "gpay_feed": [
            make_raw_record(i, schemas.GPAY_FIELDS) for i in range(size // 4, size)
        ],
        "unified_imports": imports + imports[::5],
        "lookup_requests": requests + requests[::5],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
