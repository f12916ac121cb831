"""Naive single-machine reference implementations of the library's Spark algorithms."""

import json
import re
from itertools import combinations
from math import factorial, isfinite

import numpy as np


def standardise(
    values: np.ndarray, train_values: np.ndarray | None = None
) -> np.ndarray:
    train_values = values if train_values is None else train_values
    has_variance = np.ptp(train_values, axis=0) > 0
    return (
        has_variance
        * (values - train_values.mean(axis=0))
        / np.where(has_variance, train_values.std(axis=0), 1)
    )


def auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of all (positive, negative) pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def best_single_feature_auc(labels, features: np.ndarray) -> float:
    """Return the highest AUC from ranking by a single feature, ascending or descending."""
    return 0.5 + max(abs(auc(labels, column) - 0.5) for column in features.T)


def lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the final centroids and cluster assignments."""
    centroids, assignments = centroids.copy(), None
    for _ in range(300):
        previous = assignments
        assignments = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
        if np.array_equal(previous, assignments):
            break
        for cluster in set(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    return centroids, assignments


def lowest_squared_error(
    points: np.ndarray, num_clusters: int, num_restarts: int = 150
) -> float:
    rng, errors = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(points, 1)
        while len(centroids) < num_clusters:
            squared_distances = (
                np.square(points[:, None] - centroids).sum(axis=2).min(axis=1)
            )
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=squared_distances / squared_distances.sum()),
                ]
            )
        centroids, assignments = lloyd_kmeans(points, centroids)
        errors.append(np.square(points - centroids[assignments]).sum())
    return min(errors)


def logistic_probabilities(
    features: np.ndarray, labels, test_features: np.ndarray, c_value: float = 1.0
) -> np.ndarray:
    """Fit logistic regression by Newton's method on C * sum(log loss) + ||w||^2 / 2, then score `test_features`."""
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1 / c_value] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = (
            design.T @ (design * (probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - np.asarray(labels)) + penalty @ weights
        )
    return 1 / (1 + np.exp(-weights[0] - test_features @ weights[1:]))


def shapley_values(nodes: list[dict], row: dict) -> tuple[float, dict[str, float]]:
    """Return the base value and each split feature's exact Shapley value by enumerating all coalitions."""
    nodes_by_id = {node["node_id"]: node for node in nodes}
    features = sorted({node["feature"] for node in nodes if not node["is_leaf"]})

    def expected_value(node: dict, coalition: tuple) -> float:
        left = nodes_by_id[node["left_id"]]
        right = nodes_by_id[node["right_id"]]
        if node["is_leaf"]:
            return node["leaf_value"]
        if node["feature"] in coalition:
            return expected_value(
                left if row[node["feature"]] <= node["threshold"] else right, coalition
            )
        return (
            sum(
                expected_value(child, coalition) * child["train_rows"]
                for child in (left, right)
            )
            / node["train_rows"]
        )

    def coalition_value(coalition: tuple) -> float:
        return sum(expected_value(node, coalition) for node in nodes if node["is_root"])

    values = dict.fromkeys(features, 0.0)
    for feature in features:
        for size in range(len(features)):
            weight = (
                factorial(size)
                * factorial(len(features) - size - 1)
                / factorial(len(features))
            )
            for subset in combinations(
                [other for other in features if other != feature], size
            ):
                values[feature] += weight * (
                    coalition_value((*subset, feature)) - coalition_value(subset)
                )
    return coalition_value(()), values


def invalid_request_fields(body: str, feature_names: list[str]) -> str:
    """Validate a request with Python's JSON parser; return its invalid fields comma-separated, or "body" if malformed."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def is_number(value) -> bool:
        if isinstance(value, str) and re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value
        ):
            value = float(value)
        return type(value) in (int, float) and isfinite(value)

    try:
        fields = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "body"
    if not isinstance(fields, dict):
        return "body"
    invalid_fields = [] if isinstance(fields.get("CustomerId"), str) else ["CustomerId"]
    return ",".join(
        invalid_fields
        + [name for name in feature_names if not is_number(fields.get(name))]
    )
