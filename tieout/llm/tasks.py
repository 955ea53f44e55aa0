"""Shared helpers for Python tasks: distributing the package to executors and limiting worker memory usage."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from tieout.storage import files
from tieout.storage.scratch import create_temp_folder

# Maximum bytes of text that a task processes at once, unless a single text is larger.
SLICE_BYTES = 4 << 20

# Spark ends a batch only after the row that exceeds this size. The headroom lets nearly every batch fit in one slice.
BATCH_BYTES = SLICE_BYTES * 7 // 8
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers() -> None:
    """Make this package importable on executors, even if it is not installed there, and limit the Arrow batch size.

    Spark's default-sized batches are copied several times off-heap. A size already set on the session is preserved.
    """
    spark = SparkSession.active()
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _distribute_package_once(spark.sparkContext)


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, *text_cols: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of ``text_cols``, replacing nulls with empty strings."""
    prepare_workers()

    def apply_to_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = [
                _fill_nulls(column)
                for column in (batch if isinstance(batch, tuple) else [batch])
            ]
            yield pa.concat_arrays(
                [
                    func(*(column[row_slice] for column in columns))
                    for row_slice in slices(*columns)
                ]
            )
        _release_memory()

    return arrow_udf(apply_to_slices, return_type)(*text_cols)


def map_arrow_batches(
    df: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a function from this package, preparing workers first and releasing memory afterwards."""
    prepare_workers()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def slices(*columns: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices containing at most ``SLICE_BYTES`` of text, or a single oversized row."""
    ends = np.cumsum(
        sum(pc.binary_length(column).fill_null(0).to_numpy() for column in columns),
        dtype=np.int64,
    )
    start = 0
    while start < len(ends):
        consumed_bytes = ends[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(ends, consumed_bytes + SLICE_BYTES, "right"))
        )
        yield slice(start, stop)
        start = stop


def to_flat_buffer(
    values: pa.Array, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return string or binary values as one flat array of ``dtype``, with the offsets that delimit each value."""
    values = _fill_nulls(values).cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    elements = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return elements, (offsets - offsets[0]) // elements.itemsize


def from_flat_buffer(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat array and its offsets. Inverse of ``to_flat_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * elements.itemsize),
        pa.py_buffer(elements),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _release_memory() -> None:
    """Release unused pool memory. Workers are reused and would otherwise hold their peak allocation in later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _fill_nulls(values: pa.Array) -> pa.Array:
    return values.fill_null("") if values.null_count else values


@lru_cache(maxsize=1)
def _distribute_package_once(context: SparkContext) -> None:
    spark = SparkSession.active()
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        # The package was imported from an archive (e.g. via --py-files), which the executors already have.
        return
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{create_temp_folder(spark, 'library')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    context.addPyFile(file_system.makeQualified(hadoop_path).toUri().toString())
