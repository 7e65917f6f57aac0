"""Exact Shapley values for a tree ensemble, with a background dataset of any size.

A leaf's output depends only on which of its few path conditions a row satisfies, encoded as a bitmask.
One pass counts the background bitmasks at every leaf, which determines each leaf's contribution for
each bitmask. Explaining a row then takes one lookup per leaf, with no cross join against the background.
"""

from dataclasses import dataclass
from math import comb

import numpy as np
from pyspark.sql import DataFrame

from statloom.models.examples import sum_over_scan
from statloom.models.trees import TreeEnsemble

# The lookup table of bitmask pairs has 4^depth entries.
MAX_DEPTH = 10


@dataclass(frozen=True)
class ShapleyExplainer:
    """Computes attributions that sum to a row's prediction minus ``base_value``, the mean background prediction."""

    conditions: list[list[tuple[int, float, float]]]
    contributions: list[np.ndarray]
    base_value: float

    def attributions(self, features: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(features.T)
        result = np.zeros_like(columns)
        for conditions, leaf_contributions in zip(self.conditions, self.contributions):
            masks = _condition_bitmasks(columns, conditions)
            for (feature, *_), contribution_by_mask in zip(
                conditions, leaf_contributions
            ):
                result[feature] += contribution_by_mask[masks]
        return result.T


def fit_explainer(ensemble: TreeEnsemble, background_df: DataFrame) -> ShapleyExplainer:
    """Fit an explainer that marginalises omitted features over all background rows."""
    if ensemble.depth > MAX_DEPTH:
        raise ValueError(f"trees may be at most {MAX_DEPTH} deep")
    leaf_values, paths = [], []
    for value, bounds in ensemble.leaves():
        leaf_values.append(value)
        paths.append([(feature, low, high) for feature, (low, high) in bounds.items()])
    n_masks = 2**ensemble.depth

    def count_bitmasks(features: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(features.T)
        return np.array(
            [
                np.bincount(_condition_bitmasks(columns, path), minlength=n_masks)
                for path in paths
            ]
        )

    counts = sum_over_scan(background_df, count_bitmasks).reshape(-1, n_masks)
    mask_freqs = counts / counts[0].sum()
    shapley_tables = {
        path_length: _leaf_shapley_table(path_length)
        for path_length in set(map(len, paths))
    }
    leaves = [
        (value, len(path), freqs[: 2 ** len(path)])
        for value, path, freqs in zip(leaf_values, paths, mask_freqs)
    ]
    return ShapleyExplainer(
        paths,
        [
            value * (shapley_tables[path_length] @ freqs)
            for value, path_length, freqs in leaves
        ],
        float(sum(value * freqs[-1] for value, _, freqs in leaves)),
    )


def _condition_bitmasks(
    columns: np.ndarray, conditions: list[tuple[int, float, float]]
) -> np.ndarray:
    """Return a bitmask per row, with a bit set for each condition the row satisfies."""
    masks = np.zeros(columns.shape[1], dtype=np.int16)
    for bit, (feature, low, high) in enumerate(conditions):
        masks += ((columns[feature] > low) & (columns[feature] <= high)) * np.int16(
            1 << bit
        )
    return masks


def _leaf_shapley_table(n_conditions: int) -> np.ndarray:
    """Return Shapley values for a leaf with value 1, indexed by condition, row bitmask and background bitmask.

    A hybrid of the explained row and a background row reaches the leaf if it takes from the explained row
    every condition that only that row satisfies, and none that only the background row satisfies.
    """
    full_mask = 2**n_conditions - 1
    table = np.zeros((n_conditions, full_mask + 1, full_mask + 1))
    for row_mask in range(full_mask + 1):
        for background_mask in (
            mask for mask in range(full_mask + 1) if row_mask | mask == full_mask
        ):
            row_only = row_mask & ~background_mask
            background_only = background_mask & ~row_mask
            n_combinations = comb(
                row_only.bit_count() + background_only.bit_count(), row_only.bit_count()
            )
            for sign, exclusive_mask in ((1, row_only), (-1, background_only)):
                bits = [bit for bit in range(n_conditions) if exclusive_mask >> bit & 1]
                table[bits, row_mask, background_mask] = sign / (
                    n_combinations * max(len(bits), 1)
                )
    return table
