"""Score streaming connection logs with a saved clustering model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from statloom.models.anomaly import get_numeric_columns
from statloom.plans.connections import (
    LOG_SCHEMA,
    SCORE_COLUMNS,
    SCORE_SCHEMA,
    THRESHOLD,
    score_logs,
    get_valid_logs,
)
from statloom.sources.outputs import load_pipeline
from statloom.streaming.job import StreamJob


class AnomalyScores(StreamJob):
    """Append each valid log's cluster and score to a table. Spark's file sink guarantees exactly-once writes.

    The number of numeric features required for a valid log is derived from the model.
    """

    input_schema = LOG_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        model_path: str,
        threshold: float = THRESHOLD,
    ) -> None:
        super().__init__(spark, location)
        self.model = load_pipeline(spark, model_path)
        self.threshold = threshold

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        logs = get_valid_logs(stream_df, get_numeric_columns(self.model))
        scores = score_logs(self.model, logs, self.threshold).select(SCORE_COLUMNS)
        return scores.writeStream.format("parquet").option(
            "path", f"{self.location}/table"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(SCORE_SCHEMA).parquet(f"{self.location}/table")
