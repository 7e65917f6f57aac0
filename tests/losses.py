"""Helpers for simulating executor loss in a local Spark session."""

from unittest.mock import patch

from pyspark.sql import DataFrame

from statloom import scratch


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs, as if every executor had been replaced."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def losses_in_every_step():
    """Return a context manager that injects executor loss between shuffle write and read for each scratch table."""
    original_store = scratch._store

    def store_after_executor_loss(df, reader):
        spark = df.sparkSession
        # Adaptive query execution runs all upstream stages in order to plan the final stage.
        final_stage_rdd = df._jdf.queryExecution().toRdd()
        simulate_executor_loss(spark)
        final_stage_jdf = spark._jsparkSession.internalCreateDataFrame(
            final_stage_rdd, df._jdf.schema(), False
        )
        return original_store(DataFrame(final_stage_jdf, spark), reader)

    return patch.object(scratch, "_store", store_after_executor_loss)
