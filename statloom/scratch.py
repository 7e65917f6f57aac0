"""Intermediate tables materialized in the cluster's shared scratch directory.

Materializing a result truncates its lineage, protects it from executor loss, and gives the planner
accurate size statistics. Small tables are then broadcast, and large ones are joined through a new
shuffle whose skewed partitions adaptive query execution can split.
"""

import tempfile
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from statloom.session import bind_to_session, clone_session
from statloom.sources.filesystem import locate

OBSERVATION_SECONDS = 1.0
# Upstream shuffle files are no longer needed once a result is materialized.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_run_folders: WeakKeyDictionary = WeakKeyDictionary()
_table_folders: WeakKeyDictionary = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame]] = ContextVar("scoped_tables")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="statloom-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted when the application exits."""
    sc = spark.sparkContext
    if sc not in _run_folders:
        run_dir = f"{get_scratch_root(spark).rstrip('/')}/statloom-{uuid4().hex}"
        filesystem, path = locate(spark, run_dir)
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)
        _run_folders[sc] = run_dir
    return f"{_run_folders[sc]}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, conf: dict[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to the scratch directory with optional ``conf`` overrides, and return a scan of the files."""
    spark = rows.sparkSession
    return _store(
        bind_to_session(rows, clone_session(spark, conf)) if conf else rows, spark
    )


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute global aggregates in the same pass."""
    # In Spark 4.1, observe() makes a session unserializable, which breaks ML classifiers, so use a clone.
    spark = rows.sparkSession
    return observe_metrics(
        bind_to_session(rows, clone_session(spark)),
        metric_exprs,
        lambda df: _store(df, spark),
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(rows, n=count("*"))
    return materialized_df, metrics["n"]


def observe_metrics(
    rows: DataFrame,
    metric_exprs: dict[str, Column],
    write_fn: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, dict]:
    """Call ``write_fn`` on ``rows`` and return its result with the metrics observed during the write."""
    observation = Observation()
    agg_exprs = [expr.alias(name) for name, expr in metric_exprs.items()]
    materialized_df = write_fn(rows.observe(observation, *agg_exprs))
    # Wait with a timeout: metrics arrive on Spark's listener bus, which drops events under load.
    future = observation._jo.future()
    deadline = time.monotonic() + OBSERVATION_SECONDS
    while not future.isCompleted() and time.monotonic() < deadline:
        time.sleep(0.005)
    metrics = observation.get if future.isCompleted() else {}
    return materialized_df, metrics or materialized_df.agg(*agg_exprs).first().asDict()


def checkpoint(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Checkpoint iterative state to truncate its lineage. Unlike :func:`materialize`, this preserves partitioning."""
    sc = rows.sparkSession.sparkContext
    root = get_scratch_root(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    checkpointed_df = rows.checkpoint()
    bound_df = bind_to_session(checkpointed_df, reader or rows.sparkSession)
    _table_folders[bound_df] = (
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return bound_df


def discard(*tables: DataFrame) -> None:
    """Delete the files backing :func:`materialize` or :func:`checkpoint` results. Other DataFrames are ignored."""
    for table in tables:
        if table_dir := _table_folders.pop(table, None):
            filesystem, path = locate(table.sparkSession, table_dir)
            filesystem.delete(path, True)


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Track tables this thread materializes in the block, and delete those still in the yielded list on exit."""
    tables: list[DataFrame] = []
    token = _scoped_tables.set(tables)
    try:
        yield tables
    finally:
        _scoped_tables.reset(token)
        discard(*tables)


def _store(rows: DataFrame, reader: SparkSession) -> DataFrame:
    table_dir = scratch_path(reader, "table")
    rows.write.parquet(table_dir)
    materialized_df = reader.read.schema(rows.schema).parquet(table_dir)
    _table_folders[materialized_df] = table_dir
    _scoped_tables.get([]).append(materialized_df)
    return materialized_df
