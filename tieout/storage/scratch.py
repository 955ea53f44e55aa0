"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tieout.errors import AuditError
from tieout.storage import files

Key = TypeVar("Key")
Value = TypeVar("Value")
Store = Callable[[DataFrame], DataFrame]

# Intermediate tables contain many GUIDs and names, which compress poorly with Spark's default codec.
COMPRESSION = "zstd"


def get_shared_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise AuditError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tieout-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared root."""
    return f"{get_shared_root(spark)}/tieout/{purpose}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder under the shared root. It is deleted when the application exits."""
    folder = new_scratch_path(spark, purpose)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes large intermediate tables, which are deleted when the context exits."""
    folder = new_scratch_path(spark, purpose)
    counter = itertools.count()
    try:
        yield lambda df: store(df, f"{folder}/{next(counter)}")
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet, so reads survive executor loss and get column pruning and accurate size statistics.

    The table is written to its own scratch folder, which is deleted when the application exits.
    """
    folder = new_scratch_path(df.sparkSession, purpose)
    materialized_df = store(df, folder)
    file_system, hadoop_path = files.resolve_hadoop_path(df.sparkSession, folder)
    file_system.deleteOnExit(hadoop_path)
    return materialized_df


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Use instead of ``materialise`` when partitioning and row order must be preserved."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def memoize_per_key(compute: Callable[[Key], Value]) -> Callable[[Key], Value]:
    """Memoize ``compute`` with a lock per key, so concurrent calls for the same key share a single computation."""
    locks: dict[Key, Lock] = {}
    cached_compute = cache(compute)

    def get_or_compute(key: Key) -> Value:
        with locks.setdefault(key, Lock()):
            return cached_compute(key)

    return get_or_compute
