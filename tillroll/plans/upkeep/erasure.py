"""Erase inactive users' personal data (PII) from the sinks while preserving payment amounts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import DAY, to_micros, shift_timestamp, time_literal
from tillroll.operators.joins import Lookup
from tillroll.operators.routing import DEAD_LETTER, UNIFIED
from tillroll.sources import inputs
from tillroll.sources.outputs import FileSinks
from tillroll.workspace import IntermediateTable, run_folder, scratch_space

PERSONAL_COLUMNS = ("user_id", "payment_reference", "payment_detail")


def erase_inactive_users(
    sinks: FileSinks, inactive_for: timedelta = 7 * DAY
) -> list[str]:
    """Null the `PERSONAL_COLUMNS` of users with no payment within ``inactive_for`` of the latest.

    All four sinks are replaced in one commit. Erased rows have no user id, so this is idempotent.
    Date partitions within the last ``inactive_for`` contain no inactive users and need no rewrite.

    Superseded files are deleted if this ``sinks`` instance wrote them. The folders of any others
    are returned, and the erasure is not complete until those have been deleted.
    """
    table = sinks.table
    with scratch_space(table.spark):
        # Every payment is routed to one of these two sinks; the per-method sinks hold only copies.
        payments = sinks.read(
            only=["user_id"], folders=sinks.folders_of(UNIFIED, DEAD_LETTER)
        )
        last_seen = payments.groupBy("user_id").agg(F.max("record_ts").alias("at"))
        users = IntermediateTable(last_seen, newest=F.unix_micros(F.max("at")))
        cutoff = shift_timestamp(time_literal(users.measures["newest"]), -inactive_for)
        inactive_users = Lookup.of(users.rows.dropna().filter(F.col("at") < cutoff))
        if inactive_users.size:
            old_partitions = sinks.folders_before(
                users.measures["newest"] - to_micros(inactive_for)
            )
            to_rewrite, to_keep = table.split_for_rewrite(old_partitions)
            redactions = {
                name: F.when(F.col("at").isNull(), F.col(name))
                for name in PERSONAL_COLUMNS
            }
            redacted = inactive_users.join(
                sinks.read(folders=to_rewrite), ["user_id"]
            ).withColumns(redactions)
            table.replace(
                sinks.stored_form(redacted),
                progress=table.latest().progress,
                keep=to_keep,
            )
    table.remove_own_unused_writes()
    return table.unused_folders()


def inactive_user_erasure(
    spark: SparkSession, data_dir: str, inactive_for: timedelta = 7 * DAY
) -> DataFrame:
    """Load the archive into the four sinks, erase inactive users' PII, and return the rows."""
    sinks = FileSinks(spark, run_folder(spark, "erasure"), "parquet")
    sinks.replace(inputs.archive(spark, data_dir))
    erase_inactive_users(sinks, inactive_for)
    return sinks.read().select(
        *(
            "sink_name",
            "payment_method",
            "seq",
            "record_ts",
            "transaction_id",
            "user_id",
        ),
        *("amount", "status", "payment_reference", "payment_detail"),
    )
