"""A neural network classifier with one hidden layer, stored as NumPy arrays for explainability.

The architecture, initial weights, loss and optimiser steps match Spark ML's multilayer perceptron.
Each pass sums the gradient over packed blocks of rows, which takes a fraction of Spark ML's time.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)

from statloom.functions.numeric import seeded_uniform
from statloom.models.descent import minimise
from statloom.models.examples import (
    Examples,
    sum_over_blocks,
    packed_totals,
    with_vectors,
)
from statloom.models.explain import log_losses
from statloom.reporting import log_metrics
from statloom.sources.tables import small_table

ITERATIONS_PER_CHECK = 25
VALIDATION_FRACTION = 0.1
# As in Spark ML, the loss is averaged within each stack of this many rows, then across stacks.
STACK_ROWS = 128
# Small enough for the hidden activations to fit in the CPU cache, and a multiple of 8 so that
# bit-packed features stay byte-aligned.
BATCH_ROWS = 512


@dataclass(frozen=True)
class Network:
    """Weights of the hidden layer and the output (log-odds of class 1), each with its biases in the last row."""

    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def from_spark(cls, model: MultilayerPerceptronClassificationModel) -> "Network":
        return cls.from_weights(model.weights.toArray(), model.getLayers()[1])

    @classmethod
    def from_weights(cls, weights: np.ndarray, units: int) -> "Network":
        """Build a network from weights in Spark ML's layout: the hidden layer, then the two class outputs."""
        hidden, output = np.split(weights, [-2 * (units + 1)])
        return cls(hidden.reshape(-1, units), np.diff(output.reshape(-1, 2)).ravel())

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        batches = np.split(features, range(BATCH_ROWS, len(features), BATCH_ROWS))
        neg_weights = -self.hidden[:-1]
        neg_biases = -self.hidden[-1]
        outputs = [
            _sigmoid_from_negated(batch @ neg_weights + neg_biases) @ self.output[:-1]
            for batch in batches
        ]
        return _sigmoid(np.concatenate(outputs) + self.output[-1])

    def loss_sums(
        self,
        is_binary: np.ndarray,
        packed_bits: np.ndarray,
        dictionary: np.ndarray,
        codes: np.ndarray,
    ) -> np.ndarray:
        """Return a columnar block's stack count, summed stack loss, and gradient in Spark ML's weight layout."""
        labels, row_weights = _dictionary_decode(dictionary, codes[-2:])
        hidden_grad = np.zeros(self.hidden.shape)
        output_grad = np.zeros(self.output.shape)
        log_odds = np.empty(len(labels))
        binary_indices = np.flatnonzero(is_binary)
        non_binary_indices = np.flatnonzero(~is_binary)
        for start in range(0, len(labels), BATCH_ROWS):
            batch = slice(start, start + BATCH_ROWS)
            non_binary = _dictionary_decode(dictionary, codes[:-2, batch])
            bits = packed_bits[:, batch.start // 8 : batch.stop // 8]
            is_set = bits.any(axis=1)
            input_indices = np.concatenate([non_binary_indices, binary_indices[is_set]])
            inputs = np.concatenate(
                [
                    non_binary,
                    np.unpackbits(bits[is_set], axis=1, count=non_binary.shape[1]),
                ]
            )
            activations = _sigmoid_from_negated(inputs.T @ -self.hidden[input_indices])
            log_odds[batch] = activations @ self.output[:-1] + self.output[-1]
            errors = (_sigmoid(log_odds[batch]) - labels[batch]) * row_weights[batch]
            output_grad[:-1] += errors @ activations
            output_grad[-1] += errors.sum()
            activations -= activations * activations
            hidden_grad[input_indices] += (inputs * errors) @ activations
        loss = row_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return np.r_[
            row_weights.sum(),
            loss,
            (hidden_grad * self.output[:-1]).ravel(),
            np.c_[-output_grad, output_grad].ravel(),
        ]


def fit_network(
    examples: Examples, units: int, max_iterations: int, tolerance: float, seed: int
) -> Network:
    """Train on 0/1 labels, stopping early once log loss on a 10% validation split improves by less than ``tolerance``.

    The weights are not regularised, so the training loss would keep decreasing as the network overfits.
    """
    df = examples.rows
    is_validation = seeded_uniform(seed, examples.key) < VALIDATION_FRACTION
    train_df = df.filter(~is_validation)
    validation_df = df.filter(is_validation)
    if train_df.isEmpty() or validation_df.isEmpty():
        train_df = validation_df = df
    first_features = df.first()["features"]
    init_df = with_vectors(
        small_table(
            df.sparkSession,
            [(first_features, 0.0)],
            "features array<double>, label double",
        )
    )
    init_model = MultilayerPerceptronClassifier(
        layers=[len(first_features), units, 2], maxIter=0, seed=seed
    ).fit(init_df)
    best_weights = init_model.weights.toArray()
    best_loss = np.inf
    improvement = np.inf
    iterations = 0
    with packed_totals(train_df, examples.blocks, _to_columnar_block) as sum_blocks:

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            sums = sum_blocks(Network.from_weights(weights, units).loss_sums)
            return sums[1] / sums[0], sums[2:] / sums[0]

        while improvement >= tolerance and iterations < max_iterations:
            steps = min(ITERATIONS_PER_CHECK, max_iterations - iterations)
            weights = minimise(objective, best_weights, steps)
            loss_fn = partial(_summed_log_loss, Network.from_weights(weights, units))
            loss = float(
                np.divide(
                    *sum_over_blocks(validation_df, loss_fn, blocks=examples.blocks)
                )
            )
            improvement, iterations = best_loss - loss, iterations + steps
            if improvement > 0:
                best_weights, best_loss = weights, loss
    log_metrics(
        "network",
        iterations=iterations,
        converged=improvement < tolerance,
        validation_loss=best_loss,
    )
    return Network.from_weights(best_weights, units)


def _to_columnar_block(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Convert a block to columnar layout, storing the binary features separately.

    The bias is appended as a binary feature that is always 1. Rows are sorted by their binary features,
    so each batch has few nonzero binary columns and can skip the rest. Blocks are transferred to Python
    on every pass, so binary features are bit-packed, and the other features, the labels and the per-row
    loss weights are dictionary-encoded.
    """
    is_binary = np.append(((features == 0) | (features == 1)).all(axis=0), True)
    binary_features = np.c_[features == 1, np.ones(len(labels), bool)][:, is_binary]
    order = np.lexsort(np.packbits(binary_features, axis=1).T)
    row_weights = 1 / np.minimum(
        len(labels) - order // STACK_ROWS * STACK_ROWS, STACK_ROWS
    )
    values = np.c_[features[:, ~is_binary[:-1]][order], labels[order], row_weights]
    return (
        is_binary,
        np.packbits(binary_features[order].T.copy(), axis=1),
        *_dictionary_encode(values.T.copy()),
    )


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dictionary of distinct values and each value's index in it.

    If the cardinality is too high for uint16 codes, return an empty dictionary and the values unchanged.
    """
    dictionary = np.unique(values)
    if len(dictionary) > np.iinfo(np.uint16).max:
        return dictionary[:0], values
    return dictionary, np.array(
        [np.searchsorted(dictionary, row).astype(np.uint16) for row in values]
    )


def _dictionary_decode(dictionary: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return dictionary.take(codes) if len(dictionary) else codes


def _sigmoid_from_negated(neg_logits: np.ndarray) -> np.ndarray:
    """Compute ``sigmoid(x)`` in place, given ``-x``."""
    with np.errstate(over="ignore"):
        np.exp(neg_logits, out=neg_logits)
    neg_logits += 1
    return np.divide(1, neg_logits, out=neg_logits)


def _summed_log_loss(
    network: Network, features: np.ndarray, labels: np.ndarray, _: int
) -> np.ndarray:
    return np.array([log_losses(labels, network.predict(features)).sum(), len(labels)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logits, 700)))
