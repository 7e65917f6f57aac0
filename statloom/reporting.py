"""Job metrics reporting through the ``statloom`` logger."""

import logging

from pyspark.sql import Column, DataFrame

from statloom.scratch import materialize_with_metrics

logger = logging.getLogger("statloom")


def log_metrics(title: str, **metrics: object) -> None:
    """Log metrics as ``name=value`` pairs on a single line."""
    logger.info(
        "%s: %s", title, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )


def materialize_and_log_metrics(
    input_df: DataFrame, title: str, **metric_exprs: Column
) -> DataFrame:
    """Materialize ``input_df`` and log global aggregates computed in the same pass."""
    materialized_df, metrics = materialize_with_metrics(input_df, **metric_exprs)
    log_metrics(title, **metrics)
    return materialized_df
