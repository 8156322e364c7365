"""Hadoop FileSystem helpers for small files and directories. Existing paths are never overwritten."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


class ScratchFolder:
    """A temporary directory whose unique name makes it safe to delete."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self._spark = spark
        self._path = f"{parent_dir}/scratch_{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path exists, so the job fails before doing any work."""
    if exists(spark, path):
        raise FileExistsError(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entries of ``directory`` visible to Spark readers. Return an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Fails if the file exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_atomically(
    spark: SparkSession, directory: str, name: str, write_fn: Callable[[str], None]
) -> None:
    """Atomically create ``name`` in ``directory`` so that readers never see partial output.

    ``write_fn`` writes to a hidden staging path, which is then renamed. An interrupted run leaves only that path.
    """
    require_absent(spark, f"{directory}/{name}")
    fs, target_path = _get_filesystem_and_path(spark, f"{directory}/{name}")
    staging_path = f"{directory}/_pending_{uuid.uuid4().hex}"
    write_fn(staging_path)
    if not fs.rename(_get_filesystem_and_path(spark, staging_path)[1], target_path):
        raise OSError(f"could not publish {directory}/{name}")
