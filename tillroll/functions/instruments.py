"""Column expressions for payment instruments (cards and wallets)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.times import utc_month
from tillroll.schemas import CARD

UNKNOWN_PROVIDER = "UNKNOWN"


def mask_card_number(card_number: Column | str) -> Column:
    """Mask all but the last four digits with ``X``, leaving other characters unchanged."""
    return F.regexp_replace(card_number, r"[0-9](?=(?:[^0-9]*+[0-9]){4})", "X")


def card_state(
    expiry_col: str = "expiry_date", timestamp_col: str = "record_ts"
) -> Column:
    """Return ``valid`` or ``expired`` at time of use, or ``unreadable`` if expiry is not MM/YY."""
    is_parseable = F.coalesce(
        F.col(expiry_col).rlike(r"^(?:0[1-9]|1[0-2])/[0-9]{2}\z"), F.lit(False)
    )
    month, year = (
        F.substring(expiry_col, start, 2).try_cast("int") for start in (1, 4)
    )
    payment_month = utc_month(timestamp_col)
    is_expired = (2000 + year) * 12 + month < F.year(payment_month) * 12 + F.month(
        payment_month
    )
    return (
        F.when(~is_parseable, "unreadable")
        .when(is_expired, "expired")
        .otherwise("valid")
    )


def provider() -> Column:
    """Return a unified payment's card network or wallet bank, trimmed and upper-cased."""
    wallet = F.col("payment_reference")
    name = F.when(F.col("payment_method") == CARD, F.col("payment_detail")).when(
        wallet.contains("@"), F.substring_index(wallet, "@", -1)
    )
    return F.coalesce(
        F.nullif(F.upper(F.trim(name)), F.lit("")), F.lit(UNKNOWN_PROVIDER)
    )
