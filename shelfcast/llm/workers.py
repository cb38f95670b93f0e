"""Utilities for running Python on executors over size-bounded Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import shelfcast
from shelfcast.sinks.scratch import new_scratch_folder

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Target bytes of text per batch. A worker's intermediate arrays use roughly 30x this much memory.
BATCH_BYTES = 2 * 1024 * 1024

_ship_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size if not configured."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    with _ship_lock:
        _ship_library(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields dicts of named NumPy or Arrow columns."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Split the DataFrame's batches with ``text_batches`` and apply ``func`` to each one."""
    return map_batches(df, lambda batches: map(func, text_batches(batches)), schema)


def text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches split by ``text`` byte size, regardless of the session config."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for row_slice in slice_by_size(sizes, 2 * BATCH_BYTES):
            yield batch[row_slice]
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``limit``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment ID and within-segment index of each element in a ragged array."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and row offsets of a text column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(
        column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset
    )
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one entry per segment of ``values``, without copying the data."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array with one entry per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_utf8_list(column: pa.Array) -> list[bytes]:
    """Return a text column as UTF-8 bytes values, whose ``split`` and ``lower`` are ASCII-only."""
    return column.cast(pa.large_binary()).to_pylist()


@cache
def _ship_library(context: SparkContext) -> None:
    package_dir = Path(shelfcast.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                str(path.relative_to(package_dir.parent)), path.read_bytes()
            )
    zip_path = (
        new_scratch_folder(SparkSession(context), "library") / "shelfcast-modules.zip"
    )
    zip_path.write_bytes(zip_buffer.getvalue())
    context.addPyFile(zip_path.path)
