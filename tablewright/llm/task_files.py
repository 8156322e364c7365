"""Folders of binary files that Spark tasks read and write directly, on any file system that Arrow supports.

Each task attempt writes uniquely named files and reports them as rows. Spark commits the rows of one attempt per task
to the folder's manifest, and readers only open files listed there. Orphaned files from failed or speculative attempts
are therefore never read, and nothing has to be renamed or deleted.
"""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, lit

from tablewright.sources import files

MANIFEST = "manifest"


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def resolve_new_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI that tasks use for ``folder``, which must not exist yet."""
    files.require_absent(spark, folder)
    return files.qualify_path(spark, folder)


def file_uri(spark: SparkSession, folder: str) -> Column:
    """Return the file ``uri`` for each manifest row. Manifests store relative names, so folders can be moved."""
    return concat(lit(f"{files.qualify_path(spark, folder)}/"), "name").alias("uri")


def create_file(
    folder_uri: str, shard_index: int, suffix: str
) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named shard file for the current task, and return its name and output stream."""
    name = f"shard-{TaskContext.get().partitionId():06d}-{shard_index:04d}-{uuid.uuid4().hex[:12]}{suffix}"
    fs, path = _resolve_uri(f"{folder_uri}/{name}")
    fs.create_dir(posixpath.dirname(path))
    return name, fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)
