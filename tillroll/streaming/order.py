"""Ordering validation for jobs that require each feed's batches to arrive in ``seq`` order."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import METHODS
from tillroll.sources.files import Folder
from tillroll.sources.marks import advance_high_water_marks, max_per_method
from tillroll.sources.tables import MicroBatch


class OutOfOrder(RuntimeError):
    """Raised when a batch contains a record that should have arrived in an earlier batch."""


class ArrivalOrderTracker:
    """Tracks each feed's ``seq`` high-water mark after every batch.

    The marks are stored in the stream's checkpoint, so they do not cover archive data used to
    seed the tables, and they reset with a new checkpoint.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._folder = Folder(spark, f"{checkpoint}/arrivals")

    @staticmethod
    def measures() -> dict[str, Column]:
        """Return the per-method min and max ``seq`` aggregates required by `admit`."""
        method = F.col("payment_method")
        seq = F.col("seq")
        min_seq_exprs = {
            f"first_{name}": F.min(F.when(method == name, seq)) for name in METHODS
        }
        return min_seq_exprs | max_per_method(seq)

    def admit(self, batch: MicroBatch, metrics: Mapping[str, Any]) -> dict[str, int]:
        """Validate batch order, save the new high-water marks, and return the previous ones.

        Raises:
            OutOfOrder: if a feed's minimum ``seq`` is at or below its previous high-water mark.
        """
        previous_marks = (
            json.loads(self._folder.read_text(str(batch.number - 1)))
            if batch.number
            else {}
        )
        for method, high_water_mark in previous_marks.items():
            min_seq = metrics[f"first_{method}"]
            if min_seq is not None and min_seq <= high_water_mark:
                raise OutOfOrder(
                    f"Batch {batch.number} has seq {min_seq} of the {method} feed, which had already "
                    f"reached {high_water_mark}. Files whose seq ranges overlap must be read in one batch."
                )
        if not self._folder.has_text(str(batch.number)):
            current_marks = advance_high_water_marks(previous_marks, metrics)
            self._folder.publish_text(str(batch.number), json.dumps(current_marks))
        return previous_marks
