"""Versioned job outputs that are replaced atomically on rerun.

An output location holds numbered versions and resolves to the latest complete one. Readers see the
previous result until the new one is committed, an interrupted run exposes no partial or duplicate
data, and a mistyped location never overwrites existing data. A process deletes only the superseded
versions it wrote itself; versions from earlier processes are left to the storage retention policy.
"""

import re
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from statloom.scratch import materialize, scratch_path
from statloom.sources.delimited import delimited_writer, read_delimited
from statloom.sources.filesystem import (
    list_complete_folders,
    remove_created_folders,
    write_folder,
)


def publish(spark: SparkSession, location: str, write_fn: Callable[[str], None]) -> str:
    """Publish a new version at ``location`` by calling ``write_fn`` on a new directory, and return its path."""
    previous_versions = _list_versions(spark, location)
    version_dir = write_folder(
        spark, location, f"v{max(previous_versions, default=0) + 1:06d}", write_fn
    )
    remove_created_folders(spark, previous_versions.values())
    return version_dir


def current(spark: SparkSession, location: str) -> str:
    """Return the directory of the latest complete version at ``location``."""
    versions = _list_versions(spark, location)
    if not versions:
        raise FileNotFoundError(f"nothing has been published at {location}")
    return versions[max(versions)]


def publish_table(df: DataFrame, location: str) -> DataFrame:
    """Publish ``df`` as Parquet and return a scan of the written files."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        publish(spark, location, df.write.parquet)
    )


def publish_csv(df: DataFrame, location: str) -> DataFrame:
    """Publish ``df`` as CSV with a header and return a scan of the written files. Empty strings become null."""
    spark = df.sparkSession
    version_dir = publish(spark, location, delimited_writer(df).save)
    return read_delimited(
        spark, version_dir, df.schema, line_breaks=True, by_name=False
    )


def materialize_and_export(df: DataFrame, location: str | None) -> DataFrame:
    """Materialize ``df``, publish it as CSV (to the run's scratch directory by default) and return it."""
    df = materialize(df)
    publish_csv(df, location or scratch_path(df.sparkSession, "export"))
    return df


def publish_by_status(
    df: DataFrame, location: str, status_column: str = "status"
) -> DataFrame:
    """Publish ``df`` as Parquet partitioned by status, and return a scan of all partitions.

    The ``status=ok`` partition holds valid records; the others hold quarantined records by rejection
    reason. The input is parsed once, and a rerun replaces all partitions atomically.
    """
    spark = df.sparkSession
    version_dir = publish(spark, location, df.write.partitionBy(status_column).parquet)
    return spark.read.schema(df.schema).parquet(version_dir).select(*df.columns)


def publish_pipeline(spark: SparkSession, model: PipelineModel, location: str) -> None:
    """Save a fitted pipeline as the latest version at ``location``."""
    publish(spark, location, model.save)


def load_pipeline(spark: SparkSession, location: str) -> PipelineModel:
    """Load the latest pipeline version from ``location``."""
    return PipelineModel.load(current(spark, location))


def _list_versions(spark: SparkSession, location: str) -> dict[int, str]:
    complete_dirs = list_complete_folders(spark, location)
    return {
        int(name[1:]): path
        for name, path in complete_dirs.items()
        if re.fullmatch(r"v[0-9]+", name)
    }
