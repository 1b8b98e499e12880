"""Output tables with atomic commits.

Spark writes each change to a new folder, and a small versioned commit file then lists the folders
that make up the table. Readers use the latest commit, so they never see partial writes or files
orphaned by a crash. All files are immutable.

Each table has a single writer, which also compacts it. Once a stream has written to a table, only
that stream's micro-batches are accepted. A write that conflicts with a newer commit is rejected.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import KW_ONLY, asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.files import Folder

# Boolean tombstone column for upserts. If true, the row's key is deleted from the table.
DELETED = "_deleted"

_WRITE_ID = "write_id"
_COMPACTED_SUFFIX = "-compacted"
_LAYOUT_FIELDS = ("key", "partition_by", "sort_by", "file_format", "compression")
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    # Limit file size, since a compressed text file is read by a single task.
    "maxRecordsPerFile": "1000000",
    "zlib.compress.level": "BEST_SPEED",
}

# Once later writes reach this fraction of the oldest write's size, scanning them twice (for the
# anti join and for deduplication) costs more than deduplicating the whole table.
_LARGE_CHANGE_RATIO = 0.5

# Writer progress metadata, or a callable that returns it after the rows are written.
CommitMetadata = Mapping[str, Any] | Callable[[], Mapping[str, Any]] | None


class TableNotReady(RuntimeError):
    """Raised when a table has no commits yet, as opposed to being empty."""


class SecondWriter(RuntimeError):
    """Raised when a write is rejected because another job writes to the table."""


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch of a streaming query so that table writes are idempotent."""

    stream_id: str
    number: int


@dataclass(frozen=True)
class Commit:
    """One version of a table. ``progress`` holds the writer's progress metadata."""

    version: int = 0
    layout: dict[str, Any] = field(default_factory=dict)
    schema: dict[str, Any] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)


@dataclass
class Table:
    """A folder of Parquet or JSON files with atomic appends, upserts and overwrites.

    Attributes:
        key: the non-null columns by which `upsert` matches rows.
        unique_keys: the writer guarantees, for any input, that no write contains duplicate keys
            and only tombstones have null keys. Large deltas are then read in a single pass with
            the rest of the table.
        partition_by: partition columns. Only supported for tables without a key.
        sort_by: columns by which files are sorted, so that filters on them skip row groups.
        max_writes: number of writes to a partition that triggers `compact` automatically.
        sole_writer: the caller is the stream that owns the table, or guarantees it is stopped.
    """

    spark: SparkSession
    path: str
    _: KW_ONLY
    key: Sequence[str] = ()
    unique_keys: bool = False
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    compression: str | None = None
    max_writes: int = 24
    sole_writer: bool = False

    def __post_init__(self):
        if self.key and self.partition_by:
            raise ValueError("A table has either a key or partitions")
        self._folder, self._known = Folder(self.spark, self.path), Commit()
        self._layout = json.loads(
            json.dumps({name: getattr(self, name) for name in _LAYOUT_FIELDS})
        )
        self._options = _JSON_OPTIONS if self.file_format == "json" else {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open the table at ``path`` with the key, partitioning and format it was written with."""
        commit = _find_latest_commit(Folder(spark, path), Commit())
        if not commit.version:
            raise TableNotReady(f"{path} has not been written yet")
        return cls(spark, path, **commit.layout)

    def as_sole_writer(self) -> "Table":
        """Return a handle to this table that allows writes outside its stream's micro-batches."""
        return replace(self, sole_writer=True)

    def latest(self) -> Commit:
        """Return the latest commit, or an empty commit with version 0 if there is none."""
        self._known = commit = _find_latest_commit(self._folder, self._known)
        if commit.version and commit.layout != self._layout:
            raise ValueError(
                f"{self.path} was written as {commit.layout}, not as {self._layout}"
            )
        return commit

    def is_ready(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self.latest().version > 0

    def check_writer(self, batch: MicroBatch | None = None) -> None:
        """Raise `SecondWriter` if a stream other than this writer owns the table."""
        owner = self.latest().progress.get("stream_id")
        if owner and batch and owner != batch.stream_id:
            raise SecondWriter(
                f"{self.path} was filled by a stream with another checkpoint"
            )
        if owner and not batch and not self.sole_writer:
            raise SecondWriter(
                f"{self.path} is filled by a stream, which must be stopped first"
            )

    def holds(self, batch: MicroBatch | None) -> bool:
        """Run `check_writer`, then return whether the batch is already committed."""
        self.check_writer(batch)
        return batch is not None and batch.number <= self._known.progress.get(
            "number", -1
        )

    def read(
        self, commit: Commit | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Read a snapshot at the given or latest commit. Later commits do not affect the result.

        Args:
            where: a predicate applied to all files before deduplication. If it matches a row, it
                must also match every later version of that row.
        """
        commit = commit or self.latest()
        if not commit.version:
            raise TableNotReady(f"{self.path} has not been written yet")
        schema = StructType.fromJson(commit.schema)
        if not self.key:
            return (
                self._load(commit.folders, schema).filter(where).select(*schema.names)
            )

        base = commit.folders[:1]
        deltas = commit.folders[1:]
        if not deltas:
            df = self._load(base, schema).filter(where)
        elif self.unique_keys and self._size(
            deltas
        ) >= _LARGE_CHANGE_RATIO * self._size(base):
            df = self._newest(self._load(commit.folders, schema).filter(where))
        else:
            # The base write contains most of the data, so only deduplicate the deltas.
            base_df, delta_df = (
                self._load(folders, schema).filter(where) for folders in (base, deltas)
            )
            df = base_df.join(delta_df, [*self.key], "left_anti").unionByName(
                self._newest(delta_df)
            )
        return df.filter(~F.col(DELETED).eqNullSafe(True)).select(*schema.names)

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions (e.g. ``hour=5``) without listing any other folders."""
        commit = self.latest()
        selected = [
            folder
            for folder in commit.folders
            if _parse_partition_path(folder) in partitions
        ]
        return self.read(replace(commit, folders=selected))

    def read_if_ready(self) -> DataFrame | None:
        """Read the table, or return None if it has no commits."""
        return self.read() if self.is_ready() else None

    def append(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        progress: CommitMetadata = None,
        stored_in: str | None = None,
    ):
        """Append rows along with ``progress`` metadata, unless the batch is already committed.

        Args:
            stored_in: a path from `reserve` that already contains the rows, which avoids a copy.
        """
        base = self.latest()
        if not self.holds(batch):
            staged = self._reserved(stored_in, base) if stored_in else self.stage(df)
            self._commit(
                base,
                df,
                base.folders + staged,
                base.progress | _build_commit_metadata(batch, progress),
            )
            self.compact(self.max_writes, batch)

    def upsert(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        progress: CommitMetadata = None,
        stored_in: str | None = None,
    ):
        """Insert or update rows by key. ``df`` must have one row per key. See `append`."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        self.append(df, batch, progress, stored_in)

    def replace(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        progress: CommitMetadata = None,
        keep: Sequence[str] = (),
    ):
        """Overwrite all rows and progress metadata, unless the batch is already committed.

        Args:
            keep: folders from the latest commit to retain unchanged.
        """
        base = self.latest()
        if not self.holds(batch):
            self._commit(
                base,
                df,
                [*keep, *self.stage(df)],
                _build_commit_metadata(batch, progress),
            )

    def split_for_rewrite(
        self, affected: Collection[str]
    ) -> tuple[list[str], list[str]]:
        """Return the folders to rewrite and to retain when rows in ``affected`` folders change.

        Writes not made by this instance are superseded in full and left for housekeeping to remove.
        """
        folders = self.latest().folders
        unowned_writes = {
            _parse_write_dir(folder)
            for folder in affected
            if not self._folder.owns(folder)
        }
        to_rewrite = {
            *affected,
            *(
                folder
                for folder in folders
                if _parse_write_dir(folder) in unowned_writes
            ),
        }
        return sorted(to_rewrite), [
            folder for folder in folders if folder not in to_rewrite
        ]

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        base = self.latest()
        self.check_writer()
        staged = self.stage(df.hint("rebalance", *self.partition_by))
        replaced = set(map(_parse_partition_path, staged))
        retained = [
            folder
            for folder in base.folders
            if _parse_partition_path(folder) not in replaced
        ]
        self._commit(base, df, retained + staged, base.progress)

    def compact(self, min_writes: int = 1, batch: MicroBatch | None = None) -> None:
        """Compact partitions with at least ``min_writes`` new writes, optionally within a ``batch``.

        Previously compacted folders are included once there are ``max_writes`` of them, so no
        partition has more than twice that many folders.
        """
        base = self.latest()
        self.check_writer(batch)
        if not (to_compact := self._due_for_compaction(base.folders, min_writes)):
            return
        retained = sorted(set(base.folders) - set(to_compact))
        if self.key and retained:
            # Keep tombstones, since they must still mask rows in the retained folders.
            df = self._newest(
                self._load(to_compact, StructType.fromJson(base.schema))
            ).drop(_WRITE_ID)
        else:
            df = self.read(replace(base, folders=to_compact))
        staged = self.stage(df.hint("rebalance", *self.partition_by), _COMPACTED_SUFFIX)
        self._commit(base, df, retained + staged, base.progress)

    def stage(self, df: DataFrame, suffix: str = "") -> list[str]:
        """Write rows without committing them, and return their folders."""
        write_dir = self._next_write() + suffix
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.format(self.file_format).options(**self._options)
        if self.compression:
            writer = writer.option("compression", self.compression)
        writer.save(
            self._folder.claim(write_dir), partitionBy=self.partition_by or None
        )
        return self._folders_of(write_dir)

    def reserve(self) -> str:
        """Reserve the next write path for a caller that writes the Parquet files itself."""
        if (
            self.file_format != "parquet"
            or self.partition_by
            or self.sort_by
            or self.compression
        ):
            raise ValueError(f"{self.path} does not consist of plain Parquet files")
        return self._folder.claim(self._next_write())

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders, for housekeeping to remove when idle."""
        unused = set(self._folders_of(f"{_WRITE_ID}=*")) - set(self.latest().folders)
        return [f"{self._folder.path}/{name}" for name in sorted(unused)]

    def remove_own_unused_writes(self) -> None:
        """Delete data written by this instance that the latest commit does not reference."""
        referenced = self.latest().folders
        self._folder.release(keep=set(map(_parse_write_dir, referenced)))
        self._folder.release_parts(self._pattern_of(f"{_WRITE_ID}=*"), keep=referenced)

    def _next_write(self) -> str:
        return f"{_next_write_dir(self.latest())}-{uuid.uuid4().hex[:8]}"

    def _reserved(self, path: str, base: Commit) -> list[str]:
        if not path.startswith(f"{self._folder.path}/{_next_write_dir(base)}"):
            raise SecondWriter(
                f"Another job changed {self.path} since {path} was reserved"
            )
        return [path.rpartition("/")[2]]

    def _folders_of(self, write_dir: str) -> list[str]:
        return self._folder.glob(self._pattern_of(write_dir))

    def _pattern_of(self, write_dir: str) -> str:
        return "/".join([write_dir, *(f"{name}=*" for name in self.partition_by)])

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        read_schema = (
            StructType(list(schema)).add(DELETED, "boolean").add(_WRITE_ID, "string")
        )
        if not folders:
            null_cols = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in read_schema
            )
            return self.spark.range(0).select(*null_cols)
        reader = self.spark.read.format(self.file_format).schema(read_schema)
        reader = reader.options(basePath=self.path, **self._options)
        return reader.load([f"{self._folder.path}/{name}" for name in folders])

    def _size(self, folders: list[str]) -> int:
        return sum(map(self._folder.size, folders))

    def _newest(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.key).orderBy(F.desc(_WRITE_ID))
        if not self.unique_keys:
            rank = F.row_number().over(window)
            return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")

        # Use lag: ranking adds a pre-shuffle sort to drop duplicates, but keys are unique per file.
        for key_col in self.key:
            df = df.filter(F.col(key_col).isNotNull())
        newer_write_id = F.lag(_WRITE_ID).over(window)
        return (
            df.withColumn("_newer", newer_write_id)
            .filter("_newer IS NULL")
            .drop("_newer")
        )

    def _due_for_compaction(self, folders: list[str], min_writes: int) -> list[str]:
        by_partition, to_compact = defaultdict(list), []
        for folder in folders:
            by_partition[_parse_partition_path(folder)].append(folder)
        for writes in by_partition.values():
            uncompacted = [
                folder
                for folder in writes
                if not folder.partition("/")[0].endswith(_COMPACTED_SUFFIX)
            ]
            if len(uncompacted) >= min_writes:
                to_compact += (
                    writes
                    if len(writes) - len(uncompacted) >= self.max_writes
                    else uncompacted
                )
        return to_compact

    def _commit(
        self, base: Commit, df: DataFrame, folders: list[str], progress: dict
    ) -> None:
        schema = df.drop(DELETED).schema.toNullable().jsonValue()
        commit = Commit(base.version + 1, self._layout, schema, folders, progress)
        try:
            self._folder.publish_text(
                _commit_name(commit.version), json.dumps(asdict(commit))
            )
        except FileExistsError:
            raise SecondWriter(
                f"Another job changed {self.path} in the meantime"
            ) from None
        self._known = commit


def overwrite_table(df: DataFrame, path: str, **layout: Any) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. ``layout`` is passed to `Table`."""
    table = Table(df.sparkSession, path, **layout)
    table.replace(df)
    return table.read()


def _find_latest_commit(folder: Folder, last_known: Commit) -> Commit:
    """Find the latest commit by galloping search. Versions are contiguous, so no listing is needed."""
    version, stride = last_known.version, 1
    while stride:
        if folder.has_text(_commit_name(version + stride)):
            version, stride = version + stride, stride * 2
        else:
            stride //= 2
    if version == last_known.version:
        return last_known
    return Commit(**json.loads(folder.read_text(_commit_name(version))))


def _build_commit_metadata(
    batch: MicroBatch | None, progress: CommitMetadata
) -> dict[str, Any]:
    metadata = progress() if callable(progress) else progress
    return {**(metadata or {}), **(asdict(batch) if batch else {})}


def _commit_name(version: int) -> str:
    return f"commits/{version:012d}"


def _next_write_dir(commit: Commit) -> str:
    return f"{_WRITE_ID}={commit.version + 1:012d}"


def _parse_write_dir(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_path(folder: str) -> str:
    return folder.partition("/")[2]
