"""Parsing, feature encoding and anomaly detection for network connection logs."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, get, lit, size, when

from statloom.functions.columns import evaluate_once
from statloom.functions.numeric import parse_decimals
from statloom.functions.text import parse_list_literal
from statloom.models.anomaly import fit_anomaly_model
from statloom.models.examples import Examples
from statloom.operators.encoding import one_hot_first_seen
from statloom.operators.rarity import filter_rare_rows
from statloom.operators.scaling import to_double_array, fit_z_score
from statloom.reporting import log_metrics
from statloom.scratch import materialize, scratch_path
from statloom.session import ensure_parallelism
from statloom.sources.delimited import read_delimited
from statloom.sources.outputs import publish_pipeline, publish_by_status, publish_table
from statloom.sources.tables import read_table, small_table

LOG_SCHEMA = "log_id bigint, features string"
CATEGORIES = ["service", "protocol"]
NUMBERS = (
    "seconds",
    "bytes_out",
    "bytes_in",
    "connections",
    "hosts",
    "failed_logins",
    "error_rate",
    "repeat_rate",
)
SCORE_COLUMNS = ["log_id", "cluster_no", "cluster_size", "score", "is_anomaly"]
SCORE_SCHEMA = "log_id bigint, cluster_no int, cluster_size bigint, score double, is_anomaly boolean"
ANOMALY_SCHEMA = (
    "log_id bigint, service string, protocol string, vector array<double>, score double"
)
CLUSTERS = 8
THRESHOLD = 0.97
SEED = 0


def parse_logs(logs: DataFrame, n_numbers: int = len(NUMBERS)) -> DataFrame:
    """Parse the list literal in ``features`` into ``log_id, is_valid, service, protocol, numbers, raw_features``.

    A valid log has two categorical and ``n_numbers`` finite numeric features. Invalid logs keep only the raw text.
    """
    fields = col("pieces")
    is_valid = col("is_valid")
    has_expected_size = size(fields) == len(CATEGORIES) + n_numbers
    numeric_values = when(
        has_expected_size,
        parse_decimals(F.slice(fields, len(CATEGORIES) + 1, n_numbers)),
    )
    return (
        logs.withColumn("pieces", evaluate_once(parse_list_literal("features")))
        .withColumn("numbers", evaluate_once(numeric_values))
        .withColumn("is_valid", col("numbers").isNotNull())
        .select(
            "log_id",
            "is_valid",
            *[
                when(is_valid, get(fields, i)).alias(name)
                for i, name in enumerate(CATEGORIES)
            ],
            "numbers",
            when(~is_valid, col("features")).alias("raw_features"),
        )
    )


def get_valid_logs(logs: DataFrame, numbers: Sequence[str] = NUMBERS) -> DataFrame:
    """Return the valid logs from a batch or streaming DataFrame, with one column per feature."""
    return _with_named_numbers(parse_logs(logs, len(numbers)), numbers)


def fit_model(
    logs: DataFrame, scaled_positions: Sequence[int] | None = None, k: int = CLUSTERS
) -> PipelineModel:
    """Fit the encoding, scaling and ``k`` clusters on valid logs. All numeric features are scaled by default."""
    numeric_cols = logs.drop("log_id", *CATEGORIES).columns
    scaled_cols = (
        numeric_cols
        if scaled_positions is None
        else [numeric_cols[i] for i in scaled_positions]
    )
    with Examples(logs, "log_id") as examples:
        if not examples.n:
            raise ValueError("there are no valid logs to cluster")
        return fit_anomaly_model(
            examples, CATEGORIES, numeric_cols, scaled_cols, k, SEED
        )


def score_logs(
    model: PipelineModel, logs: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the feature vector, cluster, score and anomaly flag to each valid log."""
    return model.transform(logs).withColumn(
        "is_anomaly", coalesce(col("score") >= threshold, lit(False))
    )


def load_logs(
    spark: SparkSession,
    logs_path: str,
    output: str,
    n_numbers: int = len(NUMBERS),
    line_breaks: bool = False,
) -> DataFrame:
    """Load CSV files of list literals into a typed table, quarantining invalid logs with their raw text."""
    parsed_df = parse_logs(
        read_delimited(spark, logs_path, LOG_SCHEMA, line_breaks=line_breaks), n_numbers
    )
    status = when(col("is_valid"), "ok").otherwise("invalid")
    return publish_by_status(parsed_df.withColumn("status", status), output).drop(
        "status"
    )


def detect_anomalies(
    spark: SparkSession,
    logs_path: str,
    output: str,
    scaled_positions: Sequence[int] | None = None,
    k: int = CLUSTERS,
    threshold: float = THRESHOLD,
    numbers: Sequence[str] = NUMBERS,
    model_path: str | None = None,
    table_path: str | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Cluster logs from CSV files, assigning higher anomaly scores to logs in smaller clusters.

    ``numbers`` names the numeric features that follow the two categorical ones, and may be any length.
    Anomalies are written to ``output`` with their vectors and scores, and the parsed and quarantined logs
    to ``table_path``. A model saved to ``model_path`` can be reused to score a stream.
    """
    parsed_df = load_logs(
        spark,
        logs_path,
        table_path or scratch_path(spark, "logs"),
        len(numbers),
        line_breaks,
    )
    logs = _with_named_numbers(parsed_df, numbers)
    if logs.isEmpty():
        publish_table(small_table(spark, [], ANOMALY_SCHEMA), output)
        return small_table(spark, [], SCORE_SCHEMA)
    model = fit_model(logs, scaled_positions, k)
    if model_path:
        publish_pipeline(spark, model, model_path)
    scored_df = score_logs(model, logs, threshold)
    vector = vector_to_array(col("features")).alias("vector")
    anomalies = publish_table(
        scored_df.filter("is_anomaly").select("log_id", *CATEGORIES, vector, "score"),
        output,
    )
    log_metrics("anomalies", found=anomalies.count(), written_to=output)
    return scored_df.select(SCORE_COLUMNS)


def log_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each valid log's service and protocol in first-seen order, then append its numeric features."""
    encoded = one_hot_first_seen(
        _materialize_valid_logs(spark, data_dir), CATEGORIES, "log_id", "flags"
    )
    return encoded.select(
        "log_id",
        concat(col("flags").cast("array<double>"), to_double_array(NUMBERS)).alias(
            "encoded"
        ),
    )


def log_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the numeric features of valid logs to mean 0 and sample standard deviation 1."""
    logs = _materialize_valid_logs(spark, data_dir)
    return logs.select("log_id", fit_z_score(logs, NUMBERS).array().alias("scaled"))


def log_rarity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid logs with a rare combination of service and protocol."""
    rare_logs = filter_rare_rows(
        _materialize_valid_logs(spark, data_dir), CATEGORIES, THRESHOLD
    )
    return rare_logs.select("log_id", *CATEGORIES, "group_size", "score")


def _with_named_numbers(parsed_df: DataFrame, numbers: Sequence[str]) -> DataFrame:
    numeric_cols = [col("numbers")[i].alias(name) for i, name in enumerate(numbers)]
    return parsed_df.filter("is_valid").select("log_id", *CATEGORIES, *numeric_cols)


def _materialize_valid_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the valid logs so that jobs that fit and then transform parse them only once."""
    return materialize(
        get_valid_logs(
            ensure_parallelism(read_table(spark, data_dir, "connection_logs"))
        )
    )
