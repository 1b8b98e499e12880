"""Payment status classification: exactly ``FAILED`` is declined, everything else is accepted."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import FAILED


def is_declined() -> Column:
    """Check whether the status is exactly ``FAILED`` (case-sensitive, untrimmed and null-safe)."""
    return F.col("status").eqNullSafe(FAILED)


def is_accepted() -> Column:
    """Negate `is_declined`, so null, ``PENDING`` and ``failed`` also count as accepted."""
    return ~is_declined()


def outcome() -> Column:
    """Label each payment as ``declined`` or ``accepted``."""
    return F.when(is_declined(), "declined").otherwise("accepted")
