"""K-means anomaly detection: rows in smaller clusters are scored as more anomalous."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from statloom.functions.columns import quoted
from statloom.models.examples import Examples
from statloom.operators.rarity import rarity_score_sql
from statloom.operators.scaling import fit_z_score

# Cap the cardinality: each category adds a dimension to every centroid, and the model is sent to every task.
MAX_CATEGORIES = 100_000


def fit_anomaly_model(
    examples: Examples,
    categorical_cols: Sequence[str],
    numbers: Sequence[str],
    scaled_cols: Sequence[str],
    k: int,
    seed: int,
) -> PipelineModel:
    """Fit a pipeline that adds ``features``, ``cluster_no``, ``cluster_size`` and ``score`` to batch or streaming rows.

    The feature vector is the one-hot encoded ``categorical_cols`` followed by the numeric columns ``numbers``,
    with those in ``scaled_cols`` converted to z-scores. Categories are indexed in order of their minimum key,
    and categories not seen in training encode as all zeros.
    """
    train_df = examples.rows
    index_cols, one_hot_cols = (
        [f"_{name}_{suffix}" for name in categorical_cols]
        for suffix in ("index", "flags")
    )
    z_scores = (
        dict(zip(scaled_cols, fit_z_score(train_df, scaled_cols).expressions()))
        if scaled_cols
        else {}
    )
    numeric_exprs = {
        f"_{name}_value": z_scores.get(name, quoted(name)) for name in numbers
    }
    # Prefix each category: OneHotEncoder uses categories as attribute names and rejects empty names.
    label_exprs = {
        f"_{name}_label": f"concat('=', {quoted(name)})" for name in categorical_cols
    }
    indexers = [
        StringIndexerModel.from_labels(
            _distinct_in_first_seen_order(examples, sql),
            label_col,
            index_col,
            handleInvalid="keep",
        )
        for (label_col, sql), index_col in zip(label_exprs.items(), index_cols)
    ]
    preprocessor = Pipeline(
        stages=[
            _add_columns_transformer(label_exprs | numeric_exprs),
            # Unseen categories get the last index, which the encoder drops.
            *indexers,
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=True),
            VectorAssembler(
                inputCols=[*one_hot_cols, *numeric_exprs], outputCol="features"
            ),
        ]
    ).fit(train_df)
    kmeans_model = KMeans(k=k, seed=seed, predictionCol="cluster_no").fit(
        preprocessor.transform(train_df)
    )
    sizes = kmeans_model.summary.clusterSizes
    size_expr = f"array({', '.join(f'{size}L' for size in sizes)})[cluster_no]"
    scorer = _add_columns_transformer(
        {
            "cluster_size": size_expr,
            "score": rarity_score_sql(size_expr, min(filter(None, sizes)), max(sizes)),
        }
    )
    return PipelineModel([*preprocessor.stages, kmeans_model, scorer])


def get_numeric_columns(model: PipelineModel) -> list[str]:
    """Return the numeric columns (``numbers``) that the model was fitted on, in their original order."""
    (assembler,) = (
        stage for stage in model.stages if isinstance(stage, VectorAssembler)
    )
    return [
        name[1:].removesuffix("_value")
        for name in assembler.getInputCols()
        if name.endswith("_value")
    ]


def _distinct_in_first_seen_order(examples: Examples, label_expr: str) -> list[str]:
    first_seen_df = examples.rows.groupBy(expr(label_expr)).agg(
        F.min(examples.key).alias("first")
    )
    category_rows = first_seen_df.orderBy("first").take(MAX_CATEGORIES + 1)
    if len(category_rows) > MAX_CATEGORIES:
        raise ValueError(
            f"a column with more than {MAX_CATEGORIES} values cannot be one-hot encoded"
        )
    return [value for value, _ in category_rows]


def _add_columns_transformer(columns: dict[str, str]) -> SQLTransformer:
    select_list = ", ".join(f"{sql} AS {quoted(name)}" for name, sql in columns.items())
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
