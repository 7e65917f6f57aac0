"""Gradient-boosted trees with log loss, matching the bins, splits and leaves of Spark ML's classifier.

Each tree level takes one pass that aggregates histograms over all rows. Within a block, features with few bin
combinations form a *bundle* with one code per row, so a pass aggregates a few codes instead of every feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from statloom.functions.arrow import to_matrix
from statloom.models.examples import Examples, PackedBlocks
from statloom.models.splits import BINS

# As in Spark ML, bin edges are quantiles of a sample of about this many rows. Trees are trained on all rows.
BIN_SAMPLE_ROWS = 10_000
CODES_PER_BUNDLE = BINS**2
# Each row's cached margin (the sum of tree predictions so far) is refreshed after this many new trees.
TREES_PER_CHECKPOINT = 5
NODES_PER_PASS = 16
# Gains within this relative tolerance differ only by rounding error and are treated as ties.
TIE_TOLERANCE = 1e-12


@dataclass
class Node:
    """A node of a tree stored as a list. Bins above ``cut`` go to node ``left + 1``; ``left`` is 0 for a leaf."""

    value: float = 0.0
    feature: int = 0
    cut: int = 0
    threshold: float = 0.0
    left: int = 0


def fit_boosted_trees(
    examples: Examples, trees: int, max_depth: int, step_size: float, seed: int
) -> list[list[Node]]:
    """Fit an ensemble of trees whose predictions sum to half the log-odds of label 1."""
    edges = [
        _bin_edges(column, min(examples.n, BIN_SAMPLE_ROWS))
        for column in _sample_rows_for_binning(examples, seed).T
    ]
    ensemble = []
    with PackedBlocks.of(
        examples.rows, examples.blocks, partial(_bundle_features, edges)
    ) as bundled:
        for tree_ids in batched(range(trees), TREES_PER_CHECKPOINT):
            with bundled.rearranged(partial(_with_margins, list(ensemble))) as blocks:
                for tree_id in tree_ids:
                    histogram_fn = partial(
                        _compute_histograms, ensemble[tree_ids[0] :], not tree_id
                    )
                    ensemble.append(
                        _grow_tree(
                            blocks,
                            histogram_fn,
                            edges,
                            max_depth,
                            step_size if tree_id else 1.0,
                        )
                    )
    return ensemble


def _sample_rows_for_binning(examples: Examples, seed: int) -> np.ndarray:
    """Collect the sample that Spark ML uses for binning. Uses the JVM, as no Python sampler draws the same rows."""
    features_df = examples.rows.select("features")
    spark = examples.rows.sparkSession
    if examples.n > BIN_SAMPLE_ROWS:
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = features_df._jdf.javaRDD().sample(
            False, BIN_SAMPLE_ROWS / examples.n, sample_seed
        )
        features_df = DataFrame(
            spark._jsparkSession.createDataFrame(
                sampled_rdd, features_df._jdf.schema()
            ),
            spark,
        )
    return to_matrix(features_df.toArrow()["features"]).astype(float)


def _bin_edges(values: np.ndarray, expected_size: int) -> np.ndarray:
    """Return the midpoints between roughly equal-frequency bins. Samples below ``expected_size`` are zero-padded."""
    nonzero = values[values != 0]
    distinct, counts = np.unique(
        np.r_[nonzero, np.zeros(max(0, expected_size - len(nonzero)))],
        return_counts=True,
    )
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    bins = min(BINS, expected_size)
    if len(distinct) <= bins:
        return midpoints
    edges = []
    cumulative_counts = np.cumsum(counts).tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(edges) + 1) * expected_size / bins
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
    return np.array(edges)


def _grow_tree(
    blocks: PackedBlocks,
    histogram_fn: partial,
    edges: Sequence[np.ndarray],
    max_depth: int,
    weight: float,
) -> list[Node]:
    """Fit one least-squares regression tree to the residuals, scaling its values by ``weight``."""
    tree = [Node()]
    level = range(1)
    bins = max(map(len, edges)) + 1
    for _ in range(max(max_depth, 1)):
        for node_ids in batched(level, NODES_PER_PASS):
            histograms = blocks.total(
                partial(histogram_fn, tree, list(node_ids), bins)
            ).reshape(len(node_ids), 2, -1, bins)
            for node_id, (counts, sums) in zip(node_ids, histograms.cumsum(axis=3)):
                node = tree[node_id]
                count = counts[0, -1]
                total = sums[0, -1]
                node.value, size_products = weight * total / count, counts * (
                    count - counts
                )
                gains = (
                    (sums - counts * total / count) ** 2
                    / np.maximum(size_products, 1)
                    * (size_products > 0)
                )
                if max_depth and gains.max() > (TIE_TOLERANCE * total / count) ** 2:
                    best = node.feature, node.cut = divmod(
                        int(np.argmax(gains >= gains.max() * (1 - TIE_TOLERANCE))), bins
                    )
                    node.threshold, node.left = edges[node.feature][node.cut], len(tree)
                    child_means = sums[best] / counts[best], (total - sums[best]) / (
                        count - counts[best]
                    )
                    tree += [Node(weight * mean) for mean in child_means]
        level = range(level.stop, len(tree))
    return tree


def _bundle_features(
    edges: Sequence[np.ndarray], features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Bin and bundle features. Return label signs, bundle codes, and the feature-to-bundle and code-to-bin lookups."""
    if not (np.isin(labels, (0, 1)).all() and np.isfinite(features).all()):
        raise ValueError("boosting needs labels of 0 or 1 and finite features")
    binned_columns = [
        np.searchsorted(col_edges, column).astype(np.uint8)
        for col_edges, column in zip(edges, features.T)
    ]
    codes = [np.zeros(len(labels), np.uint16)]
    feature_to_bundle = []
    for column in binned_columns:
        joint_codes = column * np.intp(CODES_PER_BUNDLE) + codes[-1]
        is_present = np.bincount(joint_codes) > 0
        if is_present.sum() <= CODES_PER_BUNDLE:
            codes[-1] = (np.cumsum(is_present) - 1).astype(np.uint16)[joint_codes]
        else:
            codes.append(column.astype(np.uint16))
        feature_to_bundle.append(len(codes) - 1)
    code_to_bin = np.zeros((len(binned_columns), CODES_PER_BUNDLE), np.uint8)
    for bin_lookup, bundle_id, column in zip(
        code_to_bin, feature_to_bundle, binned_columns
    ):
        bin_lookup[codes[bundle_id]] = column
    return (
        (2 * labels - 1).astype(np.int8),
        np.array(codes),
        np.array(feature_to_bundle),
        code_to_bin,
    )


def _with_margins(
    trees: Sequence[list[Node]], signs: np.ndarray, *bundles: np.ndarray
) -> tuple[np.ndarray, ...]:
    return _add_tree_predictions(np.zeros(len(signs)), trees, bundles), signs, *bundles


def _add_tree_predictions(
    margins: np.ndarray, trees: Sequence[list[Node]], bundles: Sequence[np.ndarray]
) -> np.ndarray:
    for tree in trees:
        margins += np.array([node.value for node in tree]).take(
            _find_leaf_indices(tree, *bundles)
        )
    return margins


def _find_leaf_indices(
    tree: list[Node],
    codes: np.ndarray,
    feature_to_bundle: np.ndarray,
    code_to_bin: np.ndarray,
    node_id: int = 0,
) -> np.ndarray:
    """Return the index of the leaf that each row reaches from ``node_id``, or a scalar if that node is a leaf."""
    node = tree[node_id]
    if not node.left:
        return np.min_scalar_type(len(tree)).type(node_id)
    left, right = (
        _find_leaf_indices(tree, codes, feature_to_bundle, code_to_bin, child)
        for child in (node.left, node.left + 1)
    )
    return left ^ (code_to_bin[node.feature] > node.cut).take(
        codes[feature_to_bundle[node.feature]]
    ) * (left ^ right)


def _compute_histograms(
    unsaved: Sequence[list[Node]],
    is_first: bool,
    tree: list[Node],
    numbers: list[int],
    bins: int,
    margins: np.ndarray,
    signs: np.ndarray,
    *bundles: np.ndarray,
) -> np.ndarray:
    """Compute a block's row counts and residual sums by feature and bin, for the leaves indexed by ``numbers``."""
    codes, feature_to_bundle, code_to_bin = bundles
    margins = _add_tree_predictions(margins, unsaved, bundles)
    with np.errstate(over="ignore"):
        residuals = (
            1.0 * signs if is_first else 4 * signs / (1 + np.exp(2 * signs * margins))
        )
    # Rows in all other leaves go to an extra trailing slot, which is discarded.
    n_slots = len(numbers)
    node_to_slot = np.full(len(tree), n_slots)
    node_to_slot[numbers] = np.arange(n_slots)
    slot_offsets = (node_to_slot * CODES_PER_BUNDLE).take(
        _find_leaf_indices(tree, *bundles)
    )
    histograms = np.zeros((n_slots, 2, len(code_to_bin), bins))
    for bundle_id, bundle_codes in enumerate(codes):
        code_indices = slot_offsets + bundle_codes
        n_codes = int(bundle_codes.max()) + 1
        features = np.flatnonzero(feature_to_bundle == bundle_id)
        bin_indices = (
            features[:, None] * bins + code_to_bin[features, :n_codes]
        ).ravel()
        for stat_index, weights in enumerate((None, residuals)):
            sums_by_code = np.bincount(
                code_indices, weights, (n_slots + 1) * CODES_PER_BUNDLE
            ).reshape(n_slots + 1, -1)
            for histogram, sums in zip(
                histograms[:, stat_index], sums_by_code[:, :n_codes]
            ):
                histogram += np.bincount(
                    bin_indices, np.tile(sums, len(features)), histogram.size
                ).reshape(-1, bins)
    return histograms
