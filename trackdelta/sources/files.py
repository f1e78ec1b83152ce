"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import SparkSession

# Subdirectory of an output directory that holds replaced data. Readers skip names that begin with an underscore.
REPLACED_DIR = "_replaced"

# Compression codec for Parquet tables that consist mostly of names and IDs.
COMPRESSION = "zstd"


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified, including its scheme, so that it resolves to the same location everywhere."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def latest_file_number(spark: SparkSession, folder: str) -> int:
    """Return the highest number among the ``<number>.json`` files in ``folder``, or 0 if there are none."""
    names = list_names(spark, folder)
    return max(
        (int(name.removesuffix(".json")) for name in names if name.endswith(".json")),
        default=0,
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Create a small text file atomically by renaming a temporary file. Fails if the target already exists.

    Where a rename overwrites or is not atomic, as on local disks and object stores, two concurrent callers can both
    pass the existence check and succeed. The check guards against mistakes but is not a lock.
    """
    fs, temp_path = get_fs_and_path(spark, f"{folder}/_draft-{uuid4().hex}")
    _, target_path = get_fs_and_path(spark, f"{folder}/{name}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{folder}/{name} exists already")


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, folder: str, new_path: str) -> None:
    """Move ``folder`` to ``new_path``, which must not exist yet."""
    (fs, source_path), (_, target_path) = get_fs_and_path(
        spark, folder
    ), get_fs_and_path(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {folder} to {new_path}")


def swap_subfolders(
    spark: SparkSession,
    folder: str,
    work: str,
    leaving: Collection[str],
    entering: Collection[str],
) -> None:
    """Move the ``leaving`` subdirectories from ``folder`` to ``work/old``, and ``entering`` from ``work/new`` to ``folder``.

    Each is given as a path suffix with a leading slash. An empty string refers to ``folder`` itself.
    """
    for subdir in sorted({*leaving, *entering}):
        if subdir in leaving:
            move(spark, folder + subdir, f"{work}/old{subdir}")
        if subdir in entering:
            move(spark, f"{work}/new{subdir}", folder + subdir)
