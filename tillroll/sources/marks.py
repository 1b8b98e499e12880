"""Per-payment-method high-water marks, committed atomically with a table's data."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import METHODS


def high_water_mark_for_method(marks: Mapping[str, Any]) -> Column:
    """Return the high-water mark for each row's payment method, or null if there is none."""
    method = F.col("payment_method")
    return F.coalesce(
        *(
            F.when(method == name, F.lit(marks.get(name)).cast("long"))
            for name in METHODS
        )
    )


def max_per_method(value: Column) -> dict[str, Column]:
    """Map each payment method to an aggregate expression for the max ``value`` in its rows."""
    return {
        name: F.max(F.when(F.col("payment_method") == name, value)) for name in METHODS
    }


def advance_high_water_marks(
    marks: Mapping[str, Any], observed: Mapping[str, Any]
) -> dict[str, int]:
    """Advance each method's high-water mark to the value observed by `max_per_method`, if higher."""
    candidates = {
        name: {marks.get(name), observed.get(name)} - {None} for name in METHODS
    }
    return {name: max(values) for name, values in candidates.items() if values}


def seq_range_bounds(dfs: Sequence[DataFrame], num_ranges: int) -> list[int]:
    """Split the overall ``seq`` span into equal-width ranges and return inclusive upper bounds."""
    seq_df = reduce(DataFrame.union, (df.select("seq") for df in dfs))
    min_seq, max_seq = seq_df.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is None:
        return []
    return [
        min_seq + (max_seq - min_seq) * i // num_ranges
        for i in range(1, num_ranges + 1)
    ]
