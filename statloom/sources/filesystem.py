"""Directory writes with completion markers, on any Hadoop-compatible file system."""

import re
from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"

_created_folders: set[str] = set()


def locate(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def write_folder(
    spark: SparkSession, parent_dir: str, name: str, write_fn: Callable[[str], None]
) -> str:
    """Call ``write_fn`` on a new directory under ``parent_dir``, add a completion marker and return the path.

    Each attempt uses a unique suffix to avoid collisions with partial output from interrupted attempts.
    If ``write_fn`` raises, the directory is deleted.
    """
    output_dir = f"{parent_dir}/{name}.{uuid4().hex[:8]}"
    _created_folders.add(output_dir)
    try:
        write_fn(output_dir)
    except BaseException:
        remove_created_folders(spark, [output_dir])
        raise
    filesystem, marker = locate(spark, f"{output_dir}/{COMPLETE_MARKER}")
    filesystem.create(marker).close()
    return output_dir


def remove_created_folders(spark: SparkSession, directories: Iterable[str]) -> None:
    """Delete the given directories, skipping any not created by :func:`write_folder` in this process."""
    for directory in _created_folders.intersection(directories):
        filesystem, path = locate(spark, directory)
        filesystem.delete(path, True)
        _created_folders.discard(directory)


def list_complete_folders(spark: SparkSession, parent_dir: str) -> dict[str, str]:
    """Return the directories completed by :func:`write_folder` under ``parent_dir``, keyed by name."""
    filesystem, pattern = locate(spark, f"{parent_dir}/*/{COMPLETE_MARKER}")
    markers = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.globStatus(pattern)
    )
    # Fetch the listing as a single string to avoid a Py4J round trip per path.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(markers)
    matches = re.findall(rf"/(([\w-]+)\.\w+)/{COMPLETE_MARKER}", listing)
    return {name: f"{parent_dir}/{dir_name}" for dir_name, name in sorted(matches)}
