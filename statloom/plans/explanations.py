"""Global and local explanations for the forest cover models.

Each explanation method takes a fitted :class:`CoverModels` and a DataFrame of cells.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, element_at, lit

from statloom.models import explain
from statloom.models.examples import Predictor, predicted
from statloom.models.linear import fit_logistic
from statloom.models.shapley import fit_explainer
from statloom.models.store import load_model
from statloom.operators.quantiles import (
    QUARTILES,
    evenly_spaced_values,
    quantile,
    quantiles,
)
from statloom.operators.ranking import value_positions
from statloom.operators.scaling import to_double_array
from statloom.plans.cover import (
    FEATURES,
    NUMERIC_FEATURES,
    SEED,
    CoverModels,
    ModelSizes,
    fit_models,
    get_holdout_cells,
    read_cells,
    get_training_cells,
)
from statloom.reporting import log_metrics
from statloom.scratch import materialize
from statloom.session import run_concurrently, ensure_parallelism
from statloom.sources.outputs import publish_table
from statloom.sources.tables import read_table, small_table

TERMS = ["intercept", *FEATURES]
GRID_POINTS = 20
GRID_RANGE = {"p05": 0.05, "p95": 0.95}
REPORTED_FEATURES = 5
SURROGATE_SAMPLES = 4999


def coefficients(models: CoverModels, cells: DataFrame) -> DataFrame:
    """Return the logistic model's coefficient for each scaled feature. Positive values favour class 1."""
    terms = (
        models.logistic.terms(FEATURES)
        if models.logistic
        else dict.fromkeys(TERMS).items()
    )
    return small_table(cells.sparkSession, terms, "term string, coefficient double")


def linear_effects(models: CoverModels, cells: DataFrame) -> DataFrame:
    """Decompose the logistic model's test predictions into feature effects (coefficient times feature value)."""
    if not (model := models.logistic):
        return small_table(
            cells.sparkSession,
            [],
            "cell_id long, effects array<double>, intercept double, probability double",
        )
    return models.scaled(get_holdout_cells(cells)).select(
        "cell_id",
        model.effects().alias("effects"),
        lit(model.intercept).alias("intercept"),
        model.probability().alias("probability"),
    )


def permutation_importance(models: CoverModels, cells: DataFrame) -> DataFrame:
    """Compute the increase in test log loss from permuting each feature, for each black-box model."""
    rows = []
    with models.examples(get_holdout_cells(cells)) as test_set:
        for name, predict in models.black_boxes().items() if test_set.n else ():
            base_loss, permuted_losses = explain.permutation_losses(
                test_set, predict, explain.log_losses, SEED
            )
            ranks = explain.places(FEATURES, permuted_losses - base_loss)
            rows += [
                (name, *row)
                for row in zip(
                    FEATURES,
                    [base_loss] * len(FEATURES),
                    permuted_losses,
                    permuted_losses - base_loss,
                    ranks,
                )
            ]
            top_features = [
                feature
                for _, feature in sorted(zip(ranks, FEATURES))[:REPORTED_FEATURES]
            ]
            log_metrics(f"{name} model", most_important=top_features)
    schema = "model_name string, feature string, base_loss double, shuffled_loss double, importance double, place int"
    return small_table(cells.sparkSession, rows, schema)


def partial_dependence(models: CoverModels, cells: DataFrame) -> DataFrame:
    """Compute each black-box model's mean test probability over each numeric feature's 5th-95th percentile range."""
    feature_values = get_holdout_cells(cells).unpivot(
        [], NUMERIC_FEATURES, "feature", "value"
    )
    ranges = sorted(
        quantiles(feature_values, ["feature"], "value", GRID_RANGE).drop("n").collect()
    )
    grids = {
        feature: np.linspace(low, high, GRID_POINTS) for feature, low, high in ranges
    }
    scaled_grids = {
        FEATURES.index(feature): models.scaler.scale(feature, grid)
        for feature, grid in grids.items()
    }
    rows = []
    with models.examples(get_holdout_cells(cells)) as test_set:
        for name, predict in models.black_boxes().items() if test_set.n else ():
            for (feature, grid), curve in zip(
                grids.items(),
                explain.partial_dependence(test_set, predict, scaled_grids),
            ):
                rows += [
                    (name, feature, *point)
                    for point in zip(range(GRID_POINTS), grid, curve)
                ]
    schema = "model_name string, feature string, point_no int, grid_value double, mean_probability double"
    return small_table(cells.sparkSession, rows, schema)


def global_surrogate(models: CoverModels, cells: DataFrame) -> DataFrame:
    """Fit a logistic surrogate to each black-box model's predicted classes and report their test set agreement."""
    test_df = models.scaled(get_holdout_cells(cells))
    with models.examples(get_training_cells(cells)) as train_set:

        def fit_surrogate(name: str, predict: Predictor) -> list[tuple]:
            surrogate = fit_logistic(train_set, teacher=predict)
            if not surrogate:
                return [(name, term, None, None) for term in TERMS]
            predictions_match = (predicted(predict) > 0.5) == (surrogate.score() > 0)
            fidelity = test_df.agg(avg(predictions_match.cast("double"))).first()[0]
            return [(name, *term, fidelity) for term in surrogate.terms(FEATURES)]

        results = run_concurrently(
            cells.sparkSession,
            [partial(fit_surrogate, *item) for item in models.black_boxes().items()],
        )
    schema = "model_name string, term string, coefficient double, fidelity double"
    return small_table(
        cells.sparkSession,
        [row for model_rows in results for row in model_rows],
        schema,
    )


def shapley_values(models: CoverModels, cells: DataFrame) -> DataFrame:
    """Compute exact Shapley values of the boosted log-odds per test cell, with the full training set as background."""
    if not (ensemble := models.boosted):
        schema = "cell_id long, log_odds double, base_value double, attributions array<double>"
        return small_table(cells.sparkSession, [], schema)
    explainer = fit_explainer(ensemble, models.scaled(get_training_cells(cells)))
    return models.scaled(get_holdout_cells(cells)).select(
        "cell_id",
        predicted(ensemble.predict).alias("log_odds"),
        lit(explainer.base_value).alias("base_value"),
        predicted(explainer.attributions, result_type="array<double>").alias(
            "attributions"
        ),
    )


def local_surrogate(
    models: CoverModels, cells: DataFrame, cell_id: int | None = None
) -> DataFrame:
    """Explain the neural network's prediction for one test cell (the first by default) with a local linear surrogate.

    Each weight is the change in probability when its feature increases by one standard deviation.
    ``surrogate_probability`` and ``fit_r2`` indicate how well the surrogate approximates the network.
    """
    schema = (
        "cell_id long, feature string, value double, weight double, place int, "
        "model_probability double, surrogate_probability double, fit_r2 double"
    )
    candidates = get_holdout_cells(
        cells if cell_id is None else cells.filter(col("cell_id") == cell_id)
    )
    cell = (
        candidates.orderBy("cell_id")
        .limit(1)
        .withColumn("features", models.scaler.array())
        .first()
    )
    if cell is None or not (network := models.neural):
        return small_table(cells.sparkSession, [], schema)
    features = np.array(cell["features"])
    with models.examples(get_training_cells(cells)) as train_set:
        surrogate = explain.local_surrogate(train_set, network.predict, features, SEED)
    fit_summary = (
        network.predict(features[None])[0],
        surrogate.intercept,
        surrogate.r_squared,
    )
    rows = [
        (cell["cell_id"], feature, float(cell[feature]), weight, rank, *fit_summary)
        for feature, weight, rank in zip(
            FEATURES,
            surrogate.weights,
            explain.places(FEATURES, abs(surrogate.weights)),
        )
    ]
    return small_table(cells.sparkSession, rows, schema)


def discretised_surrogate(models: CoverModels, cells: DataFrame) -> DataFrame:
    """Explain each of the neural network's test predictions with a local surrogate over quartile bins and flags.

    Each weight is the change in probability when its feature falls in the same bin as the cell's value.
    All cells share one set of samples, with each feature drawn independently from the training data.
    """
    if not (network := models.neural):
        schema = "cell_id long, probability double, bins array<int>, weights array<double>, intercept double"
        return small_table(cells.sparkSession, [], schema)
    feature_values = get_training_cells(cells).unpivot([], FEATURES, "feature", "value")
    positions = materialize(value_positions(feature_values, ["feature"], "value"))
    quartiles = (
        positions.groupBy("feature")
        .agg(array(*map(quantile, QUARTILES.values())))
        .collect()
    )
    bin_edges = {
        FEATURES.index(name): np.unique(edges)
        for name, edges in quartiles
        if name in NUMERIC_FEATURES
    }
    sampled_values = evenly_spaced_values(positions, "feature", SURROGATE_SAMPLES)
    samples = np.random.default_rng(SEED).permuted(
        np.array([sampled_values[name] for name in FEATURES], float).T, axis=0
    )

    def assign_bins(unscaled: np.ndarray) -> np.ndarray:
        columns = enumerate(unscaled.T)
        return np.column_stack(
            [
                np.searchsorted(bin_edges[i], column) if i in bin_edges else column
                for i, column in columns
            ]
        )

    scaled_samples = np.column_stack(
        [models.scaler.scale(name, column) for name, column in zip(FEATURES, samples.T)]
    )
    surrogate = explain.BinnedSurrogate(
        assign_bins(samples), network.predict(scaled_samples)
    )

    def explain_cells(rows: np.ndarray) -> np.ndarray:
        bins = assign_bins(rows[:, :-1])
        return np.c_[bins, surrogate.explain_all(bins, rows[:, -1])]

    n_features = len(FEATURES)
    scored_df = ensure_parallelism(get_holdout_cells(cells)).withColumn(
        "probability", predicted(network.predict, models.scaler.array())
    )
    explanation = predicted(
        explain_cells, to_double_array([*FEATURES, "probability"]), "array<double>"
    )
    return scored_df.withColumn("fit", explanation).select(
        "cell_id",
        "probability",
        F.slice("fit", 1, n_features).cast("array<int>").alias("bins"),
        F.slice("fit", n_features + 1, n_features).alias("weights"),
        element_at("fit", -1).alias("intercept"),
    )


def explain_models(
    spark: SparkSession, cells_path: str, model_path: str, output: str
) -> DataFrame:
    """Write all eight explanations of the saved models under ``output``, and return their row counts."""
    cells = read_cells(spark, cells_path)
    models = load_model(spark, CoverModels, model_path)
    explanation_methods = (
        coefficients,
        linear_effects,
        permutation_importance,
        partial_dependence,
        global_surrogate,
        shapley_values,
        local_surrogate,
        discretised_surrogate,
    )
    row_counts = [
        (
            method.__name__,
            publish_table(method(models, cells), f"{output}/{method.__name__}").count(),
        )
        for method in explanation_methods
    ]
    return small_table(spark, row_counts, "output_name string, row_count long")


def cover_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model and return its coefficients."""
    return coefficients(*_load_and_fit_models(spark, data_dir, "logistic"))


def cover_linear_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model and decompose each test prediction into per-feature effects."""
    return linear_effects(*_load_and_fit_models(spark, data_dir, "logistic"))


def cover_permutation_importance(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = ModelSizes()
) -> DataFrame:
    """Fit both black-box models and rank their features by permutation importance."""
    return permutation_importance(
        *_load_and_fit_models(spark, data_dir, "boosted", "neural", sizes=sizes)
    )


def cover_partial_dependence(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = ModelSizes()
) -> DataFrame:
    """Fit both black-box models and compute their partial dependence on each numeric feature."""
    return partial_dependence(
        *_load_and_fit_models(spark, data_dir, "boosted", "neural", sizes=sizes)
    )


def cover_global_surrogate(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = ModelSizes()
) -> DataFrame:
    """Fit both black-box models and approximate each with a logistic regression surrogate."""
    return global_surrogate(
        *_load_and_fit_models(spark, data_dir, "boosted", "neural", sizes=sizes)
    )


def cover_shapley_values(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = ModelSizes()
) -> DataFrame:
    """Fit the boosted trees and compute Shapley values for each test prediction."""
    return shapley_values(
        *_load_and_fit_models(spark, data_dir, "boosted", sizes=sizes)
    )


def cover_local_surrogate(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = ModelSizes()
) -> DataFrame:
    """Fit the neural network and explain its prediction for the first test cell."""
    return local_surrogate(
        *_load_and_fit_models(spark, data_dir, "neural", sizes=sizes)
    )


def cover_discretised_surrogate(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = ModelSizes()
) -> DataFrame:
    """Fit the neural network and explain each test prediction with a local linear surrogate over quartile bins."""
    return discretised_surrogate(
        *_load_and_fit_models(spark, data_dir, "neural", sizes=sizes)
    )


def _load_and_fit_models(
    spark: SparkSession, data_dir: str, *names: str, sizes: ModelSizes = ModelSizes()
) -> tuple[CoverModels, DataFrame]:
    cells = read_table(spark, data_dir, "forest_cover")
    return fit_models(cells, *names, sizes=sizes), cells
