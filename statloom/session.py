"""Spark session setup and parallelism helpers."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let stages with identical generated code reuse one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Query results do not depend on these settings."""
    builder = SparkSession.builder.appName("statloom").config(
        map={**SETTINGS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, conf: dict[str, str] | None = None
) -> SparkSession:
    """Clone the session and apply ``conf`` overrides without affecting the caller or concurrent jobs."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in (conf or {}).items():
        cloned_session.conf.set(key, value)
    return cloned_session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind ``df`` to another session in the same application, so it runs with that session's configuration."""
    if df.sparkSession is spark:
        return df
    view_name = f"statloom_{uuid4().hex}"
    # Add a no-op filter: dropping a view with an identical plan would also uncache the caller's DataFrame.
    df.filter("true").createGlobalTempView(view_name)
    bound_df = spark.table(
        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
    )
    spark.catalog.dropGlobalTempView(view_name)
    return bound_df


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a CPU-bound stage."""
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return max(sc.defaultParallelism, 2)
    # With dynamic allocation, the current core count may understate the cluster's capacity.
    return max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    A scan that already has enough input splits, such as any large table, is returned without a shuffle.
    """
    num_partitions = task_count(df.sparkSession)
    if (
        df.isStreaming
        or df.rdd.getNumPartitions() > num_partitions
        or len(df.inputFiles()) >= num_partitions
    ):
        return df
    return df.repartition(num_partitions)


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
