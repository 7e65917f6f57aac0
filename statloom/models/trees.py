"""Gradient-boosted trees, stored as NumPy arrays for explainability."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, posexplode

from statloom.functions.columns import quoted, sql_double
from statloom.models.boosting import fit_boosted_trees
from statloom.models.examples import Examples, with_vectors
from statloom.operators.quantiles import evenly_spaced_values
from statloom.operators.ranking import value_positions
from statloom.operators.scaling import to_double_array
from statloom.scratch import materialize, scratch_path

BINS = 32
ROWS_AT_ONCE = 16_384
# Below this row count, the overhead of launching Python tasks on every pass cancels the savings from bundling.
FEWEST_BUNDLED_ROWS = 500_000


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive ensemble of regression trees.

    Node ``i`` routes values above its threshold to ``children[i, 1]``. Leaf nodes point to themselves.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of the tree predictions for each row."""
        predictions = np.zeros(len(features))
        index_type = np.min_scalar_type(len(self.value)).type
        feature = self.feature.tolist()
        threshold = self.threshold.tolist()
        children = self.children.tolist()

        def find_leaves(node: int, columns: dict[int, np.ndarray]) -> np.ndarray:
            """Return each row's leaf index. In shallow trees, whole-column comparisons outperform per-row traversal."""
            left, right = children[node]
            if left == node:
                return index_type(node)
            left_leaves = find_leaves(left, columns)
            right_leaves = find_leaves(right, columns)
            return left_leaves ^ (
                columns[feature[node]] > np.float64(threshold[node])
            ) * (left_leaves ^ right_leaves)

        for start in range(0, len(features), ROWS_AT_ONCE):
            batch = slice(start, start + ROWS_AT_ONCE)
            columns = {i: features[batch, i].copy() for i in set(feature)}
            for root in self.roots:
                predictions[batch] += self.value.take(find_leaves(root, columns))
        return predictions

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1, for an ensemble that predicts log-odds."""
        return np.exp(-np.logaddexp(0, -self.predict(features)))

    def leaves(self) -> Iterator[tuple[float, dict[int, tuple[float, float]]]]:
        """Yield each leaf's value and the ``(low, high]`` bounds of each feature on its decision path."""
        stack = [(root, {}) for root in self.roots]
        while stack:
            node, bounds = stack.pop()
            left, right = self.children[node]
            if left == node:
                yield self.value[node], bounds
                continue
            feature = self.feature[node]
            threshold = self.threshold[node]
            low, high = bounds.get(feature, (-np.inf, np.inf))
            stack.append((left, bounds | {feature: (low, min(high, threshold))}))
            stack.append((right, bounds | {feature: (max(low, threshold), high)}))


def extract_trees(spark: SparkSession, model: Model, scale: float) -> TreeEnsemble:
    """Extract the trees of a Spark ML ensemble by saving the model and reading back its node data.

    Leaf values are multiplied by their tree's weight and by ``scale``. Features must be continuous.
    """
    model_path = scratch_path(spark, "trees")
    model.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    split_exprs = [
        "greatest(split.featureIndex, 0)",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
    ]
    nodes = nodes_df.selectExpr(
        "treeID", "id", "prediction", "leftChild", "rightChild", *split_exprs
    ).toArrow()
    nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_id, node_id, prediction, left, right, feature, threshold = (
        column.to_numpy() for column in nodes.columns
    )
    roots = np.flatnonzero(node_id == 0)
    is_leaf = left < 0
    children = np.column_stack(
        [roots[tree_id] + np.where(is_leaf, node_id, child) for child in (left, right)]
    )
    value = prediction * is_leaf * np.array(model.treeWeights)[tree_id] * scale
    return TreeEnsemble(roots, feature, threshold, children, value, model.getMaxDepth())


def fit_boosted_classifier(
    examples: Examples, trees: int, depth: int, step_size: float, seed: int
) -> TreeEnsemble:
    """Fit gradient-boosted trees that predict the log-odds of label 1, which is twice Spark ML's margin.

    Large datasets are trained on bundled blocks. That implementation picks the first of any tied splits,
    whereas in Spark ML floating-point rounding breaks the tie. Such ties occur in nodes with few rows.
    """
    if examples.n < FEWEST_BUNDLED_ROWS:
        estimator = GBTClassifier(
            maxIter=trees, maxDepth=depth, stepSize=step_size, seed=seed
        )
        return extract_trees(
            examples.rows.sparkSession,
            estimator.fit(with_vectors(examples.rows)),
            scale=2.0,
        )
    fitted_trees = fit_boosted_trees(examples, trees, depth, step_size, seed)
    roots = np.cumsum([0, *map(len, fitted_trees)])[:-1]
    nodes = [
        (
            node.feature,
            node.threshold,
            root + ([node.left, node.left + 1] if node.left else [i, i]),
            node.value,
        )
        for root, tree in zip(roots, fitted_trees)
        for i, node in enumerate(tree)
    ]
    feature, threshold, children, value = map(np.array, zip(*nodes))
    return TreeEnsemble(roots, feature, threshold, children, 2 * value, depth)


def fit_boosted_regressor(
    rows: DataFrame, columns: Sequence[str], label_col: str, **gbt_params
) -> list[Transformer]:
    """Fit a gradient-boosted regressor in two passes over input of any size and return its pipeline stages.

    Trees only split between quantile bins of their inputs, and under squared loss all rows in the same
    bins are equivalent to one row with their mean label, weighted by their count. Boosting therefore runs
    on these aggregated cells, whose number is bounded when there are few columns. Quantiles are computed
    over all rows. If the input is empty, the stages predict null.
    """
    columns, bin_cols = list(columns), [f"_bin_{i}" for i in range(len(columns))]
    values_df = rows.select(
        posexplode(to_double_array(columns)).alias("position", "value")
    )
    quantiles = evenly_spaced_values(
        value_positions(values_df, ["position"], "value"), "position", BINS
    )
    if not quantiles:
        return [
            SQLTransformer(
                statement="SELECT *, double(NULL) AS prediction FROM __THIS__"
            )
        ]
    # Each bin holds the values nearest to one quantile, so its edges match the trees' split thresholds.
    bin_centres = [np.unique(quantiles[position]) for position in range(len(columns))]
    # Bucketizer requires at least two bins, so add an extra top bin to support constant columns.
    splits = [
        [-np.inf, *((c[1:] + c[:-1]) / 2).tolist(), sys.float_info.max, np.inf]
        for c in bin_centres
    ]
    centre_exprs = [
        f"array({', '.join(map(sql_double, [*centres, centres[-1]]))})[int({bin_col})] AS {quoted(name)}"
        for centres, bin_col, name in zip(bin_centres, bin_cols, columns)
    ]
    cells_df = (
        Bucketizer(inputCols=columns, outputCols=bin_cols, splitsArray=splits)
        .transform(rows)
        .groupBy(bin_cols)
        # Cast to float to drop the mean's low-order bits, which depend on row order.
        .agg(avg(label_col).cast("float").alias("label"), count("*").alias("weight"))
        .selectExpr(
            *centre_exprs, "label", "weight", f"xxhash64({', '.join(bin_cols)}) AS cell"
        )
    )
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    with Examples(materialize(cells_df), "cell") as examples:
        estimator = GBTRegressor(weightCol="weight", maxBins=BINS, **gbt_params)
        return [assembler, estimator.fit(assembler.transform(examples.rows))]
