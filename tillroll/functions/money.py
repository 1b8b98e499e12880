"""Monetary expressions. Amounts are doubles; ledgers and statements use exact decimal cents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.status import is_accepted

MONEY = "decimal(38,2)"

# A million amounts below this limit can be summed without overflowing MONEY.
_MAX_SUMMABLE_AMOUNT = 1e30

_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def round_to_cents(amount_col: str = "amount") -> Column:
    """Round the amount's shortest decimal representation to cents, with ties away from zero."""
    return F.col(amount_col).cast(MONEY)


def amount_overflow_reason() -> Column:
    """Return ``amount_too_large`` if an accepted amount could overflow a decimal sum, else null."""
    return F.when(
        is_accepted() & (F.abs("amount") >= _MAX_SUMMABLE_AMOUNT), "amount_too_large"
    )


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, counting other rows as 0."""
    return F.sum(F.when(condition, amount).otherwise(0))


def parse_finite_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; return null if invalid or on overflow."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
