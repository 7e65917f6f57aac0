"""Base class for streaming jobs that read Parquet files from a directory and write to a table."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``location`` and resumes from them on restart."""

    input_schema: str

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark, self.location = spark, location

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the input stream and return a writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output table as of the last committed micro-batch."""

    def start(
        self,
        input_path: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '1 minute'. If unset, process available files and stop."""
        reader = self.spark.readStream.schema(self.input_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = self.writer(reader.parquet(input_path)).option(
            "checkpointLocation", f"{self.location}/checkpoint"
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(
        self, input_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process the files that have arrived since the last run, and return the result."""
        self.start(input_path, files_per_batch).awaitTermination()
        return self.result()
