"""An incrementally loaded daily ledger, accurate to the cent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import round_to_cents, sum_where
from tillroll.functions.status import is_accepted, is_declined
from tillroll.functions.times import utc_date
from tillroll.operators.aggregates import add_stored_totals
from tillroll.sources import inputs
from tillroll.sources.marks import (
    advance_high_water_marks,
    max_per_method,
    high_water_mark_for_method,
    seq_range_bounds,
)
from tillroll.sources.tables import Table
from tillroll.workspace import IntermediateTable, run_folder

_DAY_KEY = ("payment_method", "record_date")
_METRIC_COLUMNS = ("accepted", "declined", "accepted_amount", "declined_amount")


class Ledger:
    """Counts and sums per method and day. Late payments update the row for their record date."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, key=_DAY_KEY)

    def load(self, payments: DataFrame) -> None:
        """Load the payments with a ``seq`` above their method's high-water mark.

        The new marks are committed atomically with the updated days, so a repeated or interrupted
        load never double-counts. Both come from a single scan, filtered by the previous marks.
        """
        prior_marks = self.table.latest().progress
        last_loaded = high_water_mark_for_method(prior_marks)
        new_payments = payments.filter(
            last_loaded.isNull() | (F.col("seq") > last_loaded)
        )
        daily_metrics = IntermediateTable(
            _aggregate_daily_metrics(new_payments), **max_per_method(F.col("last_seq"))
        )
        new_marks = advance_high_water_marks(prior_marks, daily_metrics.measures)
        if new_marks == prior_marks and self.table.is_ready():
            return

        deltas = daily_metrics.rows.drop("last_seq")
        updated = add_stored_totals(
            deltas, self.table.read_if_ready(), _DAY_KEY, _METRIC_COLUMNS
        )
        self.table.upsert(updated, progress=new_marks)


def daily_ledger_incremental(
    spark: SparkSession, data_dir: str, folder: str | None = None, num_loads: int = 3
) -> DataFrame:
    """Load new archive payments into the ledger, in batches of ascending ``seq``."""
    payments = inputs.archive(spark, data_dir)
    ledger = Ledger(spark, folder or run_folder(spark, "ledger"))
    for last_seq in seq_range_bounds([payments], num_loads)[:-1]:
        ledger.load(payments.filter(F.col("seq") <= last_seq))
    ledger.load(payments)
    return ledger.table.read()


def _aggregate_daily_metrics(payments: DataFrame) -> DataFrame:
    return payments.groupBy(
        "payment_method", utc_date("record_ts").alias("record_date")
    ).agg(
        F.count_if(is_accepted()).alias("accepted"),
        F.count_if(is_declined()).alias("declined"),
        sum_where(is_accepted(), round_to_cents()).alias("accepted_amount"),
        sum_where(is_declined(), round_to_cents()).alias("declined_amount"),
        F.max("seq").alias("last_seq"),
    )
