"""Forest cover classification of map cells with three models, plus feature scoring and selection."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    when,
)

from statloom.functions.numeric import binarize
from statloom.models.examples import Examples, Predictor, predicted
from statloom.models.linear import LinearModel, fit_logistic
from statloom.models.network import Network, fit_network
from statloom.models.store import load_model, save_model
from statloom.models.trees import TreeEnsemble, fit_boosted_classifier
from statloom.operators.metrics import log_loss, roc_auc
from statloom.operators.ranking import top_k
from statloom.operators.scaling import Scaler, fit_min_max
from statloom.operators.selection import mutual_information, variance_scores
from statloom.operators.splitting import is_test_row, random_split
from statloom.reporting import log_metrics
from statloom.scratch import materialize, materialize_with_metrics
from statloom.session import run_concurrently
from statloom.sources.delimited import read_delimited
from statloom.sources.tables import read_table, small_table

NUMERIC_FEATURES = [
    "elevation",
    "aspect",
    "slope",
    "water_distance",
    "water_height",
    "road_distance",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "fire_distance",
]
FLAGS = [f"wilderness_area_{number}" for number in range(1, 5)] + [
    f"soil_type_{number}" for number in range(1, 41)
]
FEATURES = NUMERIC_FEATURES + FLAGS
LABEL = "cover_type"
CELL_SCHEMA = "cell_id bigint, " + ", ".join(
    f"{name} int" for name in [*FEATURES, LABEL]
)

SEED = 733
TEST_SHARE = 0.2
SELECTED_FEATURES = 10
FOLDS = 3


@dataclass(frozen=True)
class ModelSizes:
    """Hyperparameters for the gradient-boosted trees and the neural network, including its stopping criteria."""

    trees: int = 100
    depth: int = 3
    step_size: float = 0.1
    hidden_units: int = 100
    max_iterations: int = 200
    tolerance: float = 1e-4


@dataclass(frozen=True)
class CoverModels:
    """The scaler and models fitted on the training set. Models that were not fitted are None."""

    scaler: Scaler
    logistic: LinearModel | None = None
    boosted: TreeEnsemble | None = None
    neural: Network | None = None

    def black_boxes(self) -> dict[str, Predictor]:
        """Return the probability function of each fitted black-box model, keyed by model name."""
        predictors = {
            "boosted": self.boosted and self.boosted.probability,
            "neural": self.neural and self.neural.predict,
        }
        return {name: predict for name, predict in predictors.items() if predict}

    def scaled(self, cells: DataFrame) -> DataFrame:
        """Return the scaled model input as ``cell_id, features, label``."""
        return cells.select(
            "cell_id", self.scaler.array().alias("features"), col(LABEL).alias("label")
        )

    def examples(self, cells: DataFrame) -> Examples:
        return Examples(self.scaled(cells), "cell_id")


def filter_complete_cells(cells: DataFrame) -> DataFrame:
    """Keep cells with no missing features and a label of 0 or 1."""
    return cells.dropna(subset=FEATURES).filter(col(LABEL).isin(0, 1))


def get_training_cells(cells: DataFrame) -> DataFrame:
    """Return the 80% training split of the complete cells."""
    return filter_complete_cells(cells).filter(~is_test_row("cell_id"))


def get_holdout_cells(cells: DataFrame) -> DataFrame:
    """Return the 20% test split of the complete cells."""
    return filter_complete_cells(cells).filter(is_test_row("cell_id"))


def fit_models(
    cells: DataFrame, *names: str, sizes: ModelSizes = ModelSizes()
) -> CoverModels:
    """Fit the scaler, then fit the named models ('logistic', 'boosted', 'neural') concurrently."""
    scaler = fit_min_max(get_training_cells(cells), FEATURES)
    with CoverModels(scaler).examples(get_training_cells(cells)) as train_set:
        trainers = {
            "logistic": lambda: fit_logistic(train_set),
            "boosted": lambda: fit_boosted_classifier(
                train_set, sizes.trees, sizes.depth, sizes.step_size, SEED
            ),
            "neural": lambda: fit_network(
                train_set,
                sizes.hidden_units,
                sizes.max_iterations,
                sizes.tolerance,
                SEED,
            ),
        }
        fitted_models = run_concurrently(
            cells.sparkSession, [trainers[name] for name in names if train_set.n]
        )
    return CoverModels(scaler, **dict(zip(names, fitted_models)))


def score_models(models: CoverModels, cells: DataFrame) -> DataFrame:
    """Return each model's predicted probability and class per test cell, along with its mean test log loss."""
    probabilities = dict.fromkeys(
        ["logistic", "boosted", "neural"], lit(None).cast("double")
    )
    probabilities |= {
        name: predicted(predict) for name, predict in models.black_boxes().items()
    }
    if models.logistic:
        probabilities["logistic"] = models.logistic.probability()
    scored_df, losses = materialize_with_metrics(
        models.scaled(get_holdout_cells(cells))
        .withColumns(probabilities)
        .drop("features"),
        **{name: log_loss("label", name) for name in probabilities},
    )
    log_metrics("test log loss", **losses)
    loss_by_model = create_map(*[lit(item) for pair in losses.items() for item in pair])
    return scored_df.unpivot(
        ["cell_id", "label"], list(probabilities), "model_name", "probability"
    ).select(
        "model_name",
        "cell_id",
        col("label").alias(LABEL),
        "probability",
        binarize("probability", 0.5).alias("predicted"),
        loss_by_model[col("model_name")].cast("double").alias("log_loss"),
    )


def read_cells(spark: SparkSession, cells_path: str) -> DataFrame:
    """Read cells from CSV files with a header, materializing the result to avoid reparsing."""
    return materialize(read_delimited(spark, cells_path, CELL_SCHEMA))


def train_models(
    spark: SparkSession,
    cells_path: str,
    model_path: str,
    sizes: ModelSizes = ModelSizes(),
) -> DataFrame:
    """Train all three models on CSV input, save them with the scaler, and score the test set."""
    cells = read_cells(spark, cells_path)
    save_model(
        spark,
        fit_models(cells, "logistic", "boosted", "neural", sizes=sizes),
        model_path,
    )
    return score_models(load_model(spark, CoverModels, model_path), cells)


def cover_split_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a random 80/20 split and min-max scale all features, fitting the scaler on training rows only."""
    cells = random_split(
        filter_complete_cells(_cells(spark, data_dir)),
        "cell_id",
        TEST_SHARE,
        SEED,
        "is_test",
    )
    scaler = fit_min_max(cells.filter("NOT is_test"), FEATURES)
    return cells.select("cell_id", "is_test", scaler.array().alias("scaled"), LABEL)


def cover_select_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mutual information with the label and flag the top ten as selected."""
    feature_values = filter_complete_cells(_cells(spark, data_dir)).unpivot(
        LABEL, FEATURES, "feature", "value"
    )
    scores = mutual_information(feature_values, ["feature"], LABEL)
    ranked_df = top_k(scores, [desc("mutual_information"), "feature"], len(FEATURES))
    return ranked_df.withColumn("is_selected", col("place") <= SELECTED_FEATURES)


def cover_variance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ANOVA F and chi-squared scores per feature, as single-pass alternatives to mutual information."""
    feature_values = filter_complete_cells(_cells(spark, data_dir)).unpivot(
        LABEL, FEATURES, "feature", "value"
    )
    return variance_scores(feature_values, ["feature"], LABEL)


def cover_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric feature, both overall and averaged over three folds."""
    is_overall = col("fold") == FOLDS
    feature_values = (
        _cells(spark, data_dir)
        .filter(col(LABEL).isin(0, 1))
        .withColumn("fold", explode(array(pmod("cell_id", lit(FOLDS)), lit(FOLDS))))
        .unpivot([LABEL, "fold"], NUMERIC_FEATURES, "feature", "value")
    )
    fold_auc = when(~is_overall, col("auc"))
    auc_summary = (
        roc_auc(feature_values, ["feature", "fold"], "value", LABEL)
        .groupBy("feature")
        .agg(
            *[
                F.max(when(is_overall, col(name))).alias(name)
                for name in ("n_positive", "n_negative", "auc")
            ],
            when(count(fold_auc) == FOLDS, avg(fold_auc)).alias("mean_fold_auc"),
        )
    )
    feature_names = small_table(spark, zip(NUMERIC_FEATURES), "feature string")
    return feature_names.join(auc_summary, "feature", "left").fillna(
        0, ["n_positive", "n_negative"]
    )


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forest_cover")
