"""Helpers for running NumPy and Arrow code in Spark tasks, a few megabytes of text at a time."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.sources.files import Folder
from tillroll.workspace import run_folder

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 2 << 20

_ship_lock = Lock()
_shipped_to: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        folder = Folder(spark, run_folder(spark, "library"))
        folder.write("tillroll-library.zip", buffer.getvalue())
        sc.addPyFile(f"{folder.path}/tillroll-library.zip")
        _shipped_to.add(sc.applicationId)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Mapping[str, object]],
    schema: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute`` returns by name for each Arrow batch.

    Args:
        drop: input columns to omit, which avoids serialising them back from the Python worker.
    """
    ship_library(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    excluded = {name.lower() for name in (*drop, *added_schema.names)}
    names = df.columns
    added_arrow_schema = arrow_schema(schema)
    keep_indices = [i for i, name in enumerate(names) if name.lower() not in excluded]
    # Use positional column names, since mapInArrow fails on names containing a dot or a backtick.
    renamed_df = df.toDF(*(f"_{i}" for i in range(len(names))))
    output_schema = StructType(
        [*(renamed_df.schema[i] for i in keep_indices), *added_schema]
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_text_batches(
            batch.rename_columns(names) for batch in batches
        ):
            computed = pa.record_batch(dict(compute(chunk)), schema=added_arrow_schema)
            yield pa.record_batch(
                chunk.select(keep_indices).columns + computed.columns,
                output_schema.names,
            )

    return renamed_df.mapInArrow(append_columns, output_schema).toDF(
        *(names[i] for i in keep_indices), *added_schema.names
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of ``text``. An oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls become empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given row offsets."""
    data = np.ascontiguousarray(data)
    row_bytes = data.itemsize * int(np.prod(data.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * row_bytes),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_numpy_mask(values: pa.Array) -> np.ndarray:
    """Convert an Arrow boolean array to a NumPy mask."""
    return values.to_numpy(zero_copy_only=False)
