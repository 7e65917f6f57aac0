"""Running aggregates: Spark's state store holds the totals, and each micro-batch upserts those that changed.

No watermarks are set, so late data is never dropped. The state store holds one entry per result row.
"""

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from statloom.plans.experiment import parse_search_records, search_count_for_interface
from statloom.plans.weather import READING_SCHEMA, SITE, period_means
from statloom.streaming.job import StreamJob
from statloom.streaming.upsert import UpsertTable, keep_max_by


class RunningAggregate(StreamJob):
    """Maintain a table with the result of :meth:`aggregate` over all rows processed so far."""

    keys: list[str]
    result_schema: str

    @abstractmethod
    def aggregate(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` to one row per combination of ``keys``."""

    @cached_property
    def table(self) -> UpsertTable:
        schema = f"{self.result_schema}, batch_id bigint"
        return UpsertTable(
            self.spark,
            f"{self.location}/table",
            schema,
            keep_max_by(self.keys, "batch_id"),
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.upsert(
                batch_df.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
            )

        return (
            self.aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")


class DailySearchMeans(RunningAggregate):
    """Track the daily mean searches per user for both interfaces in an A/B test."""

    input_schema = "line_id bigint, logged_at timestamp_ntz, json_line string"
    result_schema = "log_date date, n_a bigint, n_b bigint, mean_a double, mean_b double, difference double"
    keys = ["log_date"]

    def aggregate(self, df: DataFrame) -> DataFrame:
        searches_a = search_count_for_interface("A")
        searches_b = search_count_for_interface("B")
        return (
            parse_search_records(df)
            .groupBy(col("logged_at").cast("date").alias("log_date"))
            .agg(
                count(searches_a).alias("n_a"),
                count(searches_b).alias("n_b"),
                avg(searches_a).alias("mean_a"),
                avg(searches_b).alias("mean_b"),
                F.abs(avg(searches_a) - avg(searches_b)).alias("difference"),
            )
        )


class PeriodChanges(RunningAggregate):
    """Track each weather site's mean daily maximum in both periods, and the difference between them."""

    input_schema = READING_SCHEMA
    result_schema = """
        station string, latitude double, longitude double,
        n_early bigint, mean_early double, n_late bigint, mean_late double, tdiff double
    """
    keys = SITE

    def aggregate(self, df: DataFrame) -> DataFrame:
        return period_means(df)
