"""Executor-side NumPy helpers shared by several operators."""

import numpy as np


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components joined by edges from `left` to `right` and return the updated roots.

    `roots` maps each node to the smallest node in its component.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(features: np.ndarray, labels: np.ndarray, l2_reg: float) -> np.ndarray:
    """Fit L2-regularised logistic regression and return the weights. Supports soft labels."""

    def loss(weights):
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + l2_reg * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + l2_reg * weights
        scaled = features * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + l2_reg * np.eye(len(weights)), gradient
        )
        if not step @ gradient > 1e-6:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
