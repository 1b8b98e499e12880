"""Merge and reconcile payments imported from external systems with our transaction states."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import join_skewed
from tillroll.operators.states import TRANSACTION_KEY, get_latest_records
from tillroll.schemas import UNIFIED_IMPORTS_SCHEMA
from tillroll.sources import inputs
from tillroll.sources.tables import Table
from tillroll.workspace import run_folder

_STATE_COLUMNS = ("amount", "status", "record_ts")


class TransactionStates:
    """A persisted table of each transaction's latest state, plus a side table of null-key rows.

    ``merge_action`` records where a state came from: ``kept`` from our own records, or
    ``inserted`` or ``updated`` by an import.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, f"{folder}/table", key=TRANSACTION_KEY)
        self.without_key = Table(
            spark, f"{folder}/without_key", partition_by=["origin"]
        )

    def load(self, payments: DataFrame) -> None:
        """Overwrite the table with the latest states from our own records."""
        self._set_aside(payments, "archive")
        states = get_latest_records(payments.filter(_has_key()), _STATE_COLUMNS)
        self.table.replace(_with_merge_action(states, F.lit("kept")))

    def merge(self, imports: DataFrame, origin: str = "imports") -> None:
        """Idempotently upsert imported transactions that are new or strictly newer.

        Imports have no arrival order, so timestamp ties are broken by amount and status.
        ``origin`` identifies this import's partition in the side table.
        """
        self._set_aside(imports, origin)
        order_by = ("record_ts", "amount", "status")
        incoming = get_latest_records(
            imports.filter(_has_key()), _STATE_COLUMNS, order_by
        )
        existing = self.table.read().select(
            *TRANSACTION_KEY, F.col("record_ts").alias("own_ts")
        )
        action = F.when(F.col("own_ts").isNull(), "inserted").when(
            F.col("record_ts") > F.col("own_ts"), "updated"
        )
        changes = incoming.join(existing, list(TRANSACTION_KEY), "left").filter(
            action.isNotNull()
        )
        self.table.upsert(_with_merge_action(changes, action))

    def _set_aside(self, df: DataFrame, origin: str) -> None:
        null_key_rows = df.filter(~_has_key()).select(*UNIFIED_IMPORTS_SCHEMA.names)
        self.without_key.replace_partitions(
            null_key_rows.withColumn("origin", F.lit(origin))
        )


def merge_unified_imports(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the archive's latest states, merge the imports into them, and return the table."""
    states = TransactionStates(spark, folder or run_folder(spark, "transaction-states"))
    states.load(inputs.archive(spark, data_dir))
    states.merge(inputs.unified_imports(spark, data_dir))
    return states.table.read()


def reconcile_unified_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each import's amount and status with the archive's latest record of the same id."""
    archived = get_latest_records(
        inputs.archive(spark, data_dir).filter(_has_key()), ["amount", "status"]
    )
    archived = archived.withColumnsRenamed(
        {"amount": "own_amount", "status": "own_status"}
    )
    imported = inputs.unified_imports(spark, data_dir).select(
        *TRANSACTION_KEY, "amount", "status"
    )

    same_amount = F.col("amount") == F.col("own_amount")
    same_status = F.col("status").eqNullSafe(F.col("own_status"))
    match_result = (
        F.when(F.col("records_seen").isNull(), "unknown")
        .when(same_amount & same_status, "matched")
        .when(same_status, "amount_differs")
        .when(same_amount, "status_differs")
        .otherwise("both_differ")
    )
    return join_skewed(imported, archived, TRANSACTION_KEY).select(
        *imported.columns, "own_amount", "own_status", match_result.alias("finding")
    )


def _has_key() -> Column:
    return F.col("payment_method").isNotNull() & F.col("transaction_id").isNotNull()


def _with_merge_action(states: DataFrame, action: Column) -> DataFrame:
    return states.select(
        *TRANSACTION_KEY, *_STATE_COLUMNS, action.alias("merge_action")
    )
