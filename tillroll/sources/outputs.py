"""Payment application outputs: four sinks, a rejects table, totals and per-minute counts."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.times import to_micros, utc_date
from tillroll.operators.aggregates import WINDOW_KEY
from tillroll.operators.codec import decode_unified, encode
from tillroll.operators.routing import route
from tillroll.sources.tables import MicroBatch, Table

# Commit metadata key set when the outputs are reset. Each generation has its own checkpoint.
GENERATION = "generation"


class Sinks(Protocol):
    """Storage-agnostic interface to the four sinks."""

    def append(self, payments: DataFrame, batch: MicroBatch | None = None) -> None:
        """Route a batch of unified payments and write it to the sinks."""


class FileSinks:
    """File-based sinks, partitioned by sink name and UTC record date.

    All four sinks are partitions of one table, so a single write and commit updates them
    atomically. The writing job also compacts each day's small files.

    Args:
        file_format: ``json`` for gzipped lines of key, record time and wire payload, or
            ``parquet`` for typed columns, which is many times cheaper to write and to query.
        options: additional keyword arguments passed to `Table`.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "json", **options
    ):
        self._as_json = file_format == "json"
        self.table = Table(
            spark,
            path,
            partition_by=["sink_name", "record_date"],
            file_format=file_format,
            compression="gzip" if self._as_json else None,
            **options,
        )

    def records(self, payments: DataFrame) -> DataFrame:
        """Route unified payments and convert them to the table's storage schema."""
        return route(payments, self._as_json).withColumn(
            "record_date", utc_date("record_ts")
        )

    def stored_form(self, df: DataFrame) -> DataFrame:
        """Convert rows in the format returned by `read` back to the table's storage schema."""
        columns = StructType.fromJson(self.table.latest().schema).names
        return (encode(df) if self._as_json else df).select(*columns)

    def append(self, payments: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append payments to their sinks, unless the batch is already committed."""
        self.table.append(self.records(payments), batch)

    def replace(self, payments: DataFrame) -> None:
        """Overwrite all sinks with the given payments."""
        self.table.replace(self.records(payments))

    def read(
        self,
        sink_name: str | None = None,
        only: Collection[str] | None = None,
        folders: list[str] | None = None,
    ) -> DataFrame:
        """Read typed payments from one or all sinks. An undecodable record fails the job.

        Args:
            only: payload columns to decode. Defaults to all.
            folders: table folders to read. Defaults to all. Other folders are not listed.
        """
        commit = (
            None if folders is None else replace(self.table.latest(), folders=folders)
        )
        df = self.table.read(commit)
        if sink_name is not None:
            df = df.filter(F.col("sink_name") == sink_name)
        return decode_unified(df, only) if self._as_json else df

    def folders_of(self, *sink_names: str) -> list[str]:
        """Return the table folders that belong to the given sinks."""
        partitions = {f"sink_name={name}" for name in sink_names}
        return [
            folder
            for folder in self.table.latest().folders
            if folder.split("/")[1] in partitions
        ]

    def folders_before(self, epoch_micros: int) -> list[str]:
        """Return the folders that may contain a record time that is null or before the cutoff."""

        def starts_before_cutoff(folder: str) -> bool:
            try:
                record_date = date.fromisoformat(folder.rpartition("=")[2])
            except ValueError:
                # The null-date partition, or a year outside Python's supported range.
                return True
            return to_micros(record_date - date(1970, 1, 1)) < epoch_micros

        return list(filter(starts_before_cutoff, self.table.latest().folders))


def counts_table(spark: SparkSession, path: str, **options) -> Table:
    """Return the table of accepted payment counts, keyed by payment method and window."""
    return Table(spark, path, key=WINDOW_KEY, **options)


@dataclass(frozen=True)
class Outputs:
    """The outputs of one deployment. Omitted outputs are neither computed nor written.

    ``rejects`` stores undecodable records in full, separately from the dead-letter sink.
    """

    sinks: Sinks | None = None
    rejects: Table | None = None
    totals: Table | None = None
    counts: Table | None = None

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        folder: str,
        *only: str,
        sink_format: str = "json",
        **options,
    ) -> "Outputs":
        """Build all or ``only`` the named outputs in sub-folders, passing ``options`` to `Table`."""
        factories = {
            "sinks": partial(FileSinks, file_format=sink_format),
            "rejects": Table,
            "totals": Table,
            "counts": counts_table,
        }
        paths = {name: f"{folder}/{name}" for name in only or factories}
        return cls(
            **{
                name: factories[name](spark, path, **options)
                for name, path in paths.items()
            }
        )

    def tables(self) -> list[Table]:
        """Return the outputs that are stored as tables."""
        outputs = (
            getattr(self.sinks, "table", None),
            self.rejects,
            self.totals,
            self.counts,
        )
        return [output for output in outputs if isinstance(output, Table)]

    def generation(self) -> str:
        """Return the ID of the backfill that last reset the outputs, or an empty string if none."""
        commits = (table.latest() for table in self.tables())
        generations = {
            commit.progress.get(GENERATION, "") for commit in commits if commit.version
        }
        if len(generations) > 1:
            raise RuntimeError("A reset of the outputs was cut short; run it again")
        return max(generations, default="")
