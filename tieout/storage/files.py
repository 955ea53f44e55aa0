"""Small-file utilities built on the Hadoop FileSystem API, so they support any path that Spark can read."""

from __future__ import annotations

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

MAX_NAME_LENGTH = 100
RENAMING_THREADS = 16


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, stripping any byte order mark."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, *, replace: bool = False
) -> None:
    """Write a small UTF-8 file, creating parent folders. Fails if the file exists, unless ``replace`` is set."""
    write_bytes(spark, path, text.encode(), replace=replace)


def write_bytes(
    spark: SparkSession, path: str, content: bytes, *, replace: bool = False
) -> None:
    """Write a small binary file, with the same semantics as ``write_text``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, replace)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder within the same file system. ``new_path`` must not already exist."""
    (file_system, source), (_, target) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, new_path)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Cannot move {path} to {new_path}")


def move_all(spark: SparkSession, new_paths: Mapping[str, str]) -> None:
    """Move files concurrently, given a mapping from source path to target path."""
    with ThreadPoolExecutor(RENAMING_THREADS) as pool:
        list(pool.map(partial(move, spark), new_paths, new_paths.values()))


def list_text_part_files(
    spark: SparkSession, folder: str
) -> dict[tuple[int, int], str]:
    """Return Spark's ``.txt`` part files in ``folder``, keyed and sorted by (partition ID, file number)."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    paths = (
        status.getPath().toString() for status in file_system.listStatus(hadoop_path)
    )
    matches = filter(
        None,
        (
            re.fullmatch(r".*/part-(\d+)-[^/]+-c(\d+)\.txt", path, re.DOTALL)
            for path in paths
        ),
    )
    return dict(sorted(((int(match[1]), int(match[2])), match[0]) for match in matches))


def sanitize_name(text: str | None) -> str:
    """Convert ``text`` to a safe path segment, preventing hidden names, glob patterns and path traversal."""
    return (
        re.sub(r"[^A-Za-z0-9_.-]+", "_", text or "").strip("._")[:MAX_NAME_LENGTH]
        or "unnamed"
    )
