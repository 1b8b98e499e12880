"""Edge-case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Column

from tests.builders import make_dataframe
from tests.compare import collect_sorted_tuples
from tillroll.functions import times
from tillroll.functions.instruments import card_state, mask_card_number, provider
from tillroll.functions.money import round_to_cents
from tillroll.functions.status import is_accepted
from tillroll.schemas import CARD_PAYMENTS_SCHEMA, UNIFIED_PAYMENTS_SCHEMA


@pytest.fixture
def check(spark):
    """Assert that an expression maps each value of one column to the expected result."""

    def assert_cases(
        expression: Column,
        column: str,
        cases: dict,
        schema=CARD_PAYMENTS_SCHEMA,
        **fixed_values
    ) -> None:
        df = make_dataframe(
            spark, ({column: value, **fixed_values} for value in cases), schema
        )
        results = [
            result for _, result in collect_sorted_tuples(df.select("seq", expression))
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_only_exact_failed_status_is_declined(check):
    accepted_statuses = [
        "SUCCESS",
        "PENDING",
        "failed",
        "FAILED ",
        "ＦＡＩＬＥＤ",
        "",
        None,
    ]
    check(
        is_accepted(),
        "status",
        {"FAILED": False, **dict.fromkeys(accepted_statuses, True)},
    )


def test_round_to_cents_rounds_decimal_value_half_away_from_zero(check):
    cases = {1.005: "1.01", -1.005: "-1.01", 2.675: "2.68", 0.0049: "0", 1e20: "1e20"}
    check(
        round_to_cents(),
        "amount",
        {amount: Decimal(expected) for amount, expected in cases.items()},
    )


def test_mask_card_number_preserves_last_four_digits_and_non_digits(check):
    # Synthetic card numbers.
    cases = {
        "0000111122223333": "XXXXXXXXXXXX3333",
        "00-11 2\n2é33x": "XX-XX 2\n2é33x",
        "XXXX-XXXX-XXXX-1234": "XXXX-XXXX-XXXX-1234",
        "١٢٣٤٥1": "١٢٣٤٥1",
        "": "",
        None: None,
    }
    check(mask_card_number("card_number"), "card_number", cases)


def test_card_is_valid_through_expiry_month(check):
    unparseable_cases = dict.fromkeys(
        ["1/24", "00/24", "13/24", "01/24\n", "ab/cd", None], "unreadable"
    )
    check(
        card_state(),
        "expiry_date",
        {"12/23": "expired", "01/24": "valid", **unparseable_cases},
    )


def test_wallet_provider_is_parsed_after_last_at_sign(check):
    unknown_cases = dict.fromkeys(["plain", "a@", "a@  ", "", None], "UNKNOWN")
    cases = {"a@b@ bänk ": "BÄNK", "a@\tb": "\tB", **unknown_cases}
    check(
        provider(),
        "payment_reference",
        cases,
        UNIFIED_PAYMENTS_SCHEMA,
        payment_method="GPAY",
    )


def test_time_functions_use_utc_and_support_pre_epoch_timestamps(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999)
    # In the test session's time zone, this wall-clock time falls in the spring DST gap.
    in_dst_gap = datetime(2024, 9, 29, 3, 0, 5)
    hour_cases = {
        before_epoch: datetime(1969, 12, 31, 23),
        in_dst_gap: datetime(2024, 9, 29, 3),
    }
    date_cases = {before_epoch: date(1969, 12, 31), in_dst_gap: date(2024, 9, 29)}
    iso_cases = {
        before_epoch: "1969-12-31T23:59:59.999999Z",
        in_dst_gap: "2024-09-29T03:00:05Z",
    }
    check(times.period_start("record_ts", times.HOUR), "record_ts", hour_cases)
    check(times.utc_date("record_ts"), "record_ts", date_cases)
    check(times.format_iso_timestamp("record_ts"), "record_ts", iso_cases)
    check(
        times.shift_timestamp("record_ts", -times.DAY),
        "record_ts",
        {in_dst_gap: in_dst_gap - times.DAY},
    )
