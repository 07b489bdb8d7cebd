"""Binary file I/O for tasks sharing a directory on any filesystem that PyArrow supports."""

import os
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing, raising ``FileExistsError`` if it already exists."""
    filesystem, resolved_path = _resolve_filesystem(path)
    if filesystem.get_file_info(resolved_path).type != fs.FileType.NotFound:
        raise FileExistsError(path)
    filesystem.create_dir(resolved_path.rpartition("/")[0])
    return filesystem.open_output_stream(resolved_path, compression=None)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


def task_attempt_file_name(prefix: str, extension: str) -> str:
    """Return a file name that sorts by partition id and is unique to this task attempt.

    Tasks report the name in their output rows. Spark keeps the output of only one attempt, so a
    partial file left by a lost executor is never listed or read.
    """
    return (
        f"{prefix}-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}.{extension}"
    )
