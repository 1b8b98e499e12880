"""Compaction of the small files that each streaming micro-batch writes to the sinks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.outputs import FileSinks


def compact_sinks(sinks: FileSinks) -> DataFrame:
    """Compact each sink's changed date partitions and return control totals of the result.

    Only committed batches are read, so files orphaned by a crash are ignored. The files are
    swapped in one atomic commit, so readers never see payments lost or duplicated by compaction.
    """
    sinks.table.compact()
    return (
        sinks.read()
        .groupBy("sink_name", "payment_method", "record_date")
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct("transaction_id").alias("transaction_ids"),
            F.sum("amount").alias("total_amount"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
