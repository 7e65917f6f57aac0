"""Streaming I/O for tasks that read and write custom file formats on any PyArrow-supported filesystem."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from statloom.sources.filesystem import locate

BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, location: str) -> str:
    """Create a folder for task output and return its URI. Raise ``FileExistsError`` if it is not empty."""
    filesystem, path = locate(spark, location)
    if filesystem.exists(path) and len(filesystem.listStatus(path)):
        raise FileExistsError(f"{location} is not empty")
    filesystem.mkdirs(path)
    return resolve_folder_uri(spark, location)


def resolve_folder_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, so that tasks resolve it to the same location as Spark does."""
    filesystem, path = locate(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


@contextmanager
def written(uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so failed or retried tasks leave no partial output."""
    filesystem, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def open_input_file(uri: str) -> io.BufferedReader:
    """Open a file as a buffered, seekable reader."""
    filesystem, path = _resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), BUFFER_BYTES)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path for a URI, mapping Hadoop's ``s3a`` scheme to PyArrow's ``s3``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
