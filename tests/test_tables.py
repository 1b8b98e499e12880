"""Table commits are atomic, idempotent and crash-safe."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import collect_sorted_tuples
from tillroll.sources.files import Folder
from tillroll.sources.tables import (
    DELETED,
    MicroBatch,
    SecondWriter,
    Table,
    TableNotReady,
)


@pytest.fixture
def rows(spark):
    """Return a factory that builds ``key``/``value`` rows from kwargs; None marks a delete."""

    def make_df(**values: int | None):
        pairs = F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))
        df = spark.range(1).select(F.explode(pairs.cast("map<string,int>")))
        return df.withColumn(DELETED, F.col("value").isNull())

    return make_df


def test_uninitialised_table_differs_from_empty_table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), partition_by=["key"])
    with pytest.raises(TableNotReady):
        table.read()
    table.append(rows())
    assert table.read().columns == ["key", "value"]
    assert table.read().isEmpty()


def test_upsert_updates_deletes_and_reinserts_keys(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), key=["key"])
    table.upsert(rows(a=1, b=1, c=1, never=None))
    snapshot_df = table.read()
    table.upsert(rows(a=2, b=None, c=None))
    table.upsert(rows(a=3, c=3, d=3))
    assert collect_sorted_tuples(Table.open(spark, str(tmp_path)).read()) == [
        ("a", 3),
        ("c", 3),
        ("d", 3),
    ]
    assert collect_sorted_tuples(snapshot_df) == [("a", 1), ("b", 1), ("c", 1)]


def test_upsert_with_unique_keys_updates_deletes_and_reinserts(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), key=["key"], unique_keys=True, max_writes=2)
    null_key_df = rows(x=None, y=None).withColumn("key", F.lit(None).cast("string"))
    for changes_df in (
        rows(a=1, b=1, c=1),
        rows(a=2),
        rows(b=None, c=None),
        rows(),
        rows(a=3, c=3),
    ):
        table.upsert(changes_df.union(null_key_df))
        assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
            Table.open(spark, str(tmp_path)).read()
        )
    assert collect_sorted_tuples(table.read()) == [("a", 3), ("c", 3)]


def test_batch_append_is_idempotent_and_rejects_other_streams(spark, tmp_path, rows):
    Table(spark, str(tmp_path)).append(rows(a=1), MicroBatch("one", 0))
    table = Table(spark, str(tmp_path))
    table.as_sole_writer().compact()
    table.append(rows(a=1), MicroBatch("one", 0))
    assert table.read().count() == 1
    with pytest.raises(RuntimeError, match="another checkpoint"):
        table.append(rows(a=1), MicroBatch("two", 0))


def test_failed_and_uncommitted_writes_are_not_visible(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    table.append(rows(a=1))
    (orphan_folder,) = table.stage(rows(b=2))
    with pytest.raises(PySparkException):
        table.append(
            rows(c=3).withColumn("value", F.raise_error("disk full").cast("int"))
        )
    table.compact()
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    assert f"{tmp_path}/{orphan_folder}" in table.unused_folders()


def test_compaction_merges_only_new_files(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), partition_by=["key"])
    for value in (1, 1, 2):
        table.append(rows(a=value, b=value))
    uncompacted_df = table.read()
    table.compact()
    compaction_commit = table.latest()
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(uncompacted_df)
    assert (len(uncompacted_df.inputFiles()), len(table.read().inputFiles())) == (6, 2)

    table.compact()
    assert table.latest() == compaction_commit
    table.append(rows(a=3))
    table.compact()
    assert set(compaction_commit.folders) < set(table.latest().folders)


def test_keyed_table_auto_compacts(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), key=["key"], max_writes=3)
    for value in range(13):
        table.upsert(rows(a=value, gone=None if value > 3 else 0))
        assert len(table.latest().folders) < 6
    assert len(table.latest().folders) == 2
    assert collect_sorted_tuples(Table.open(spark, str(tmp_path)).read()) == [("a", 12)]


def test_compaction_merges_small_deltas_without_rewriting_base_files(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), key=["key"])
    table.replace(
        spark.range(50_000).selectExpr("'k' || id AS key", "hash(id) AS value")
    )
    table.compact()
    (base_folder,) = table.latest().folders
    for value in (1, 2):
        table.upsert(rows(k1=None, k2=value))
        table.upsert(rows(k2=10 * value))
        table.compact()
        assert (
            base_folder in table.latest().folders
            and len(table.latest().folders) == 1 + value
        )
        assert collect_sorted_tuples(table.read().filter("key IN ('k1', 'k2')")) == [
            ("k2", 10 * value)
        ]
    assert table.read().count() == 49_999


def test_compaction_fails_on_concurrent_write_without_data_loss(spark, tmp_path, rows):
    writer = Table(spark, str(tmp_path), key=["key"])
    writer.upsert(rows(a=1, b=1))

    class ConcurrentlyModifiedTable(Table):
        def read(self, commit=None):
            writer.upsert(rows(a=2))
            return super().read(commit)

    with pytest.raises(SecondWriter):
        ConcurrentlyModifiedTable.open(spark, str(tmp_path)).compact()
    assert collect_sorted_tuples(writer.read()) == [("a", 2), ("b", 1)]


def test_stream_owned_table_rejects_other_writers(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    table.append(rows(a=1), MicroBatch("stream", 0))
    operations = (
        table.append,
        table.replace,
        table.replace_partitions,
        lambda _: table.compact(),
    )
    for operation in operations:
        with pytest.raises(SecondWriter, match="must be stopped"):
            operation(rows(b=2))
    assert table.latest().version == 1 and not table.unused_folders()


def test_exactly_one_concurrent_commit_succeeds_and_is_persisted(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    barrier = Barrier(2)

    def try_publish(name: str, text: str) -> str | None:
        barrier.wait()
        try:
            folder.publish_text(name, text)
        except FileExistsError:
            return None
        return text

    with ThreadPoolExecutor(2) as executor:
        for name in map(str, range(200)):
            assert set(executor.map(try_publish, [name, name], "ab")) == {
                folder.read_text(name),
                None,
            }


def test_overwrite_preserves_other_partitions_and_deletes_no_files(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), partition_by=["key"])
    table.replace_partitions(rows(a=1, b=1))
    original_files = set(Path(tmp_path).rglob("*.parquet"))
    table.replace_partitions(rows(a=2))
    assert collect_sorted_tuples(table.read()) == [("a", 2), ("b", 1)]
    table.replace(rows(c=3))
    assert collect_sorted_tuples(table.read()) == [("c", 3)]
    assert all(path.exists() for path in original_files)


def test_read_partitions_scans_only_requested_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), partition_by=["key"])
    table.append(rows(a=1, b=2, c=3, d=4))
    pruned_df = table.read_partitions({"key=b", "key=d", "key=z"})
    assert collect_sorted_tuples(pruned_df) == [("b", 2), ("d", 4)]
    assert len(pruned_df.inputFiles()) == 2


def test_table_rejects_mismatched_layout(spark, tmp_path, rows):
    Table(spark, str(tmp_path), file_format="json").append(rows(a=1))
    with pytest.raises(ValueError, match="was written as"):
        Table(spark, str(tmp_path)).append(rows(a=2))


@pytest.mark.parametrize("layout", [{"file_format": "json"}, {"partition_by": ["key"]}])
def test_reserve_requires_unpartitioned_parquet_table(spark, tmp_path, layout):
    with pytest.raises(ValueError, match="plain Parquet"):
        Table(spark, str(tmp_path), **layout).reserve()


def test_reserved_write_fails_after_concurrent_commit(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), key=["key"])
    path = table.reserve()
    rows(a=1).write.parquet(path)
    Table(spark, str(tmp_path), key=["key"]).upsert(rows(a=2))
    with pytest.raises(SecondWriter):
        table.upsert(rows(a=1), stored_in=path)
    assert collect_sorted_tuples(table.read()) == [("a", 2)]
