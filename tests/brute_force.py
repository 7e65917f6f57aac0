"""Brute-force reference implementations of the library's algorithms."""

import re
from collections import defaultdict

import numpy as np
import pandas as pd


def words(*texts) -> frozenset:
    return frozenset(re.findall(r"\w+", " ".join(filter(None, texts)).lower())) - {
        "nan"
    }


def jaccard(left, right) -> float:
    return len(set(left) & set(right)) / max(len(set(left) | set(right)), 1)


def build_adjacency(edges) -> dict:
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    return dict(neighbours)


def shortest_paths(neighbours: dict, source) -> tuple[dict, dict]:
    """Return the distance and number of shortest paths to each reachable vertex."""
    distances = {source: 0}
    path_counts = defaultdict(int, {source: 1})
    queue = [source]
    for vertex in queue:
        for neighbour in neighbours[vertex]:
            if neighbour not in distances:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
            if distances[neighbour] == distances[vertex] + 1:
                path_counts[neighbour] += path_counts[vertex]
    return distances, path_counts


def betweenness(neighbours: dict) -> tuple[pd.Series, pd.Series]:
    """Compute vertex and edge betweenness centrality with a breadth-first search from every vertex."""
    vertex_scores = dict.fromkeys(neighbours, 0.0)
    edge_scores = defaultdict(float)
    n = len(neighbours)
    for source in neighbours:
        (distances, path_counts), dependency = shortest_paths(
            neighbours, source
        ), defaultdict(float)
        for vertex in reversed(distances):
            vertex_scores[vertex] += dependency[vertex] * (vertex != source)
            for neighbour in neighbours[vertex]:
                if distances[neighbour] == distances[vertex] - 1:
                    contribution = (
                        path_counts[neighbour]
                        / path_counts[vertex]
                        * (1 + dependency[vertex])
                    )
                    dependency[neighbour] += contribution
                    edge_scores[
                        min(neighbour, vertex), max(neighbour, vertex)
                    ] += contribution
    return pd.Series(vertex_scores) / (n - 1) / (n - 2), pd.Series(edge_scores) / n / (
        n - 1
    )


def components(neighbours: dict) -> list[set]:
    """Return connected components by descending size, breaking ties by smallest vertex."""
    result, visited = [], set()
    for vertex in sorted(neighbours):
        if vertex not in visited:
            result.append(set(shortest_paths(neighbours, vertex)[0]))
            visited |= result[-1]
    return sorted(result, key=lambda members: -len(members))


def pagerank(neighbours: dict) -> pd.Series:
    index = {vertex: i for i, vertex in enumerate(neighbours)}
    sources, targets = np.array(
        [(index[src], index[dst]) for src in neighbours for dst in neighbours[src]]
    ).T
    scores = np.full(len(index), 1 / len(index))
    for _ in range(200):
        scores = 0.15 / len(index) + 0.85 * np.bincount(
            targets, (scores / np.bincount(sources))[sources]
        )
    return pd.Series(scores, list(index))


def with_intercept(features) -> np.ndarray:
    return np.c_[np.ones(len(features)), np.asarray(features, float)]


def fit_logistic_reference(features, labels) -> np.ndarray:
    """Fit the intercept and coefficients using damped iteratively reweighted least squares (IRLS)."""
    design = with_intercept(features)
    labels = np.asarray(labels, float)
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        p = sigmoid(design @ weights)
        weights += (
            np.linalg.solve(
                design.T * (p * (1 - p)) @ design + penalty,
                design.T @ (labels - p) - penalty @ weights,
            )
            / 2
        )
    return weights


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def r_squared(actual, predicted) -> float:
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
