"""Upsert the latest record per key. Recency is determined by column values, so no streaming state is needed."""

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from statloom.functions.numeric import is_finite
from statloom.plans.faculty import profiles
from statloom.plans.weather import READING_SCHEMA
from statloom.streaming.job import StreamJob
from statloom.streaming.upsert import UpsertTable, keep_max_by


class LatestRows(StreamJob):
    """Deduplicate the output of :meth:`usable` by ``keys``, keeping the row with the highest ``order`` values."""

    keys: list[str]
    order: list[str]
    result_schema: str

    @abstractmethod
    def usable(self, df: DataFrame) -> DataFrame:
        """Return the rows eligible for upsert, projected to the result schema."""

    @cached_property
    def table(self) -> UpsertTable:
        merge_fn = keep_max_by(self.keys, *self.order)
        return UpsertTable(
            self.spark, f"{self.location}/table", self.result_schema, merge_fn
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.upsert(self.table.merge(batch_df), batch_id)

        return self.usable(stream_df).writeStream.foreachBatch(upsert_batch)

    def result(self) -> DataFrame:
        return self.table.read()


class DailyMaxima(LatestRows):
    """Maintain one maximum temperature per station and day, removing duplicates and applying late corrections."""

    input_schema = f"{READING_SCHEMA}, received_at timestamp_ntz"
    result_schema = (
        "station string, obs_date date, tmax double, received_at timestamp_ntz"
    )
    keys = ["station", "obs_date"]
    order = ["received_at", "tmax"]

    def usable(self, df: DataFrame) -> DataFrame:
        return (
            df.dropna(subset=self.keys)
            .filter(is_finite("tmax"))
            .select(*self.keys, "tmax", "received_at")
        )


class CurrentProfiles(LatestRows):
    """Maintain the name and graduation year from the latest fetch of each profile page."""

    input_schema = "page_id bigint, url string, fetched_at timestamp_ntz, html string"
    result_schema = "url string, page_id bigint, fetched_at timestamp_ntz, full_name string, grad_year int"
    keys = ["url"]
    order = ["fetched_at", "page_id"]

    def usable(self, df: DataFrame) -> DataFrame:
        return profiles(df).select(
            "url", "page_id", "fetched_at", "full_name", "grad_year"
        )
