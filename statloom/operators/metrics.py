"""Evaluation metrics for predictions and matches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    log,
    try_divide,
    var_pop,
    when,
)

from statloom.functions.columns import as_column
from statloom.functions.vectors import box_iou
from statloom.operators.ranking import running_totals

MIN_PROBABILITY = 1e-15


def mean_squared_error(actual: Column | str, predicted: Column | str) -> Column:
    """Return an aggregate expression for the mean squared error over rows where both values are non-null."""
    return avg(F.pow(as_column(actual) - as_column(predicted), 2))


def r_squared(actual: Column | str, predicted: Column | str) -> Column:
    """Return an aggregate expression for R-squared (1 - MSE / variance) over rows with a non-null prediction."""
    scored_actual = when(as_column(predicted).isNotNull(), as_column(actual))
    return 1 - try_divide(mean_squared_error(actual, predicted), var_pop(scored_actual))


def log_loss(label: Column | str, probability: Column | str) -> Column:
    """Return an aggregate expression for the log loss (binary cross-entropy) against 0/1 labels."""
    probability = as_column(probability)
    true_class_prob = when(as_column(label) == 1, probability).otherwise(
        1 - probability
    )
    return avg(
        -log(
            when(true_class_prob < MIN_PROBABILITY, MIN_PROBABILITY).otherwise(
                true_class_prob
            )
        )
    )


def precision_recall(
    n_predicted: Column | str, n_actual: Column | str, n_correct: Column | str
) -> list[Column]:
    """Compute ``match_precision``, ``match_recall`` and ``f_measure`` from counts; division by zero gives null."""
    precision = try_divide(n_correct, n_predicted)
    recall = try_divide(n_correct, n_actual)
    f_measure = try_divide(2 * precision * recall, precision + recall)
    return [
        precision.alias("match_precision"),
        recall.alias("match_recall"),
        f_measure.alias("f_measure"),
    ]


def class_counts(df: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    """Count the ``positives`` (label 1) and ``negatives`` (label 0) in each group."""
    return df.groupBy(*by).agg(
        count_if(col(label) == 1).alias("positives"),
        count_if(col(label) == 0).alias("negatives"),
    )


def roc_auc(df: DataFrame, by: Sequence[str], score: str, label: str) -> DataFrame:
    """Compute the exact ROC AUC per group, returning ``n_positive, n_negative, auc``. Ties count as half.

    To avoid a pairwise join, the positives at each score are multiplied by the running total of
    lower-scored negatives.
    """
    counts = class_counts(df.filter(col(score).isNotNull()), [*by, score], label)
    u_statistic = F.sum(col("positives") * (col("before") + col("negatives") / 2))
    return (
        running_totals(counts, by, score, "negatives")
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            try_divide(
                u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
            ).alias("auc"),
        )
    )


def detection_metrics(boxes: DataFrame, true_box: str, predicted_box: str) -> DataFrame:
    """Summarise bounding box predictions in one row: ``n_pairs``, ``n_disjoint`` and ``mean_iou``."""
    return boxes.select(box_iou(true_box, predicted_box).alias("iou")).agg(
        count("iou").alias("n_pairs"),
        count_if(col("iou") == 0).alias("n_disjoint"),
        avg("iou").alias("mean_iou"),
    )
