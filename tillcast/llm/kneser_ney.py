"""Interpolated Kneser-Ney bigram models, one per class, that back off to shared counts."""

import numpy as np

DISCOUNT = 0.75


def log_likelihoods(counts: np.ndarray, shared_mask: np.ndarray) -> np.ndarray:
    """Return log P(word | context), indexed by class, context and word.

    `counts` has the same shape as the result. Where `shared_mask` is true the classes are not known
    to differ, so both use the pooled count and sampling noise in ordinary wording cancels out. The
    discounted mass backs off to the class's continuation counts, then to the pooled ones.
    """
    pooled = counts.sum(axis=0)
    continuations = (pooled > 0).sum(axis=0) + DISCOUNT
    continuation_probs = continuations / continuations.sum()
    models = np.empty(counts.shape, np.float32)
    for model, class_counts in zip(models, counts):
        # Rescale the class counts so they are comparable with the pooled counts.
        scale = np.where(shared_mask, 1.0, pooled.sum() / max(class_counts.sum(), 1))
        effective_counts = np.where(shared_mask, pooled, class_counts)
        backoff_probs = _discount_and_interpolate(
            (effective_counts > 0).sum(axis=0), 1.0, continuation_probs
        )
        model[:] = np.log(
            _discount_and_interpolate(effective_counts, scale, backoff_probs)
        )
    return models


def _discount_and_interpolate(
    counts: np.ndarray, scale: np.ndarray | float, backoff_probs: np.ndarray
) -> np.ndarray:
    """Apply absolute discounting along the last axis; all-zero rows use `backoff_probs` alone."""
    discounted = scale * np.maximum(counts - DISCOUNT, 0)
    discounted /= np.maximum((scale * counts).sum(axis=-1, keepdims=True), 1)
    return discounted + (1 - discounted.sum(axis=-1, keepdims=True)) * backoff_probs
