"""Data quality checks for archived payments, and the financial impact of the status rule."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.status import is_declined
from tillroll.operators.unify import union_all
from tillroll.schemas import FAILED, SUCCESS
from tillroll.sources import inputs
from tillroll.sources.tables import overwrite_table
from tillroll.workspace import run_folder


def violations() -> dict[str, Column]:
    """Map each check name to the condition under which a unified payment violates it."""

    def is_missing(name: str) -> Column:
        return F.col(name).isNull() | (F.col(name) == "")

    return {
        "missing_id": is_missing("transaction_id"),
        "missing_user": is_missing("user_id"),
        "missing_reference": is_missing("payment_reference"),
        "key_mismatch": ~F.col("record_key").eqNullSafe(F.col("transaction_id")),
        "unknown_status": F.col("status").isNull()
        | ~F.col("status").isin(SUCCESS, FAILED),
        "non_positive_amount": F.col("amount") <= 0,
        "missing_time": F.col("payment_ts").isNull(),
        "future_time": F.col("payment_ts") > F.col("record_ts"),
    }


def validate(payments: DataFrame, violations_path: str) -> DataFrame:
    """Write invalid payments with their ``failed_checks``; count violations per method and check.

    Violations are counted from the written table, so the source columns are only scanned once.
    """
    checks = violations()
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    invalid = payments.filter(reduce(or_, checks.values())).withColumn(
        "failed_checks", failed_checks
    )
    stored = overwrite_table(invalid, violations_path).select(
        "payment_method", "failed_checks"
    )
    return (
        union_all(payments.select("payment_method"), stored)
        .groupBy("payment_method")
        .agg(
            F.count_if(F.col("failed_checks").isNull()).alias("payments"),
            *(
                F.count_if(F.array_contains("failed_checks", name)).alias(name)
                for name in checks
            ),
        )
        .unpivot(
            ["payment_method", "payments"], list(checks), "check_name", "violations"
        )
        .select("payment_method", "check_name", "payments", "violations")
    )


def payment_quality_checks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count the archive's violations of each quality check, and store the invalid rows."""
    return validate(
        inputs.archive(spark, data_dir), folder or run_folder(spark, "violations")
    )


def status_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and amounts per raw status, flagging non-``SUCCESS`` accepted payments."""
    payments = inputs.archive(spark, data_dir)
    method_counts = payments.groupBy("payment_method").agg(
        F.count("*").alias("all_payments")
    )
    treatment = (
        F.when(is_declined(), "dead_letter")
        .when(F.col("status") == SUCCESS, "confirmed")
        .otherwise("accepted_by_default")
    )
    # Status is free text (unbounded cardinality), so use a broadcast join for shares, not a window.
    return (
        payments.groupBy("payment_method", "status")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("total_amount"))
        .join(F.broadcast(method_counts), "payment_method")
        .select(
            "payment_method",
            "status",
            treatment.alias("treatment"),
            "payments",
            "total_amount",
            (F.col("payments") / F.col("all_payments")).alias("payment_share"),
        )
    )
