"""A weakly supervised quality classifier that needs no labelled data.

Overlapping labelling functions vote on every document, and expectation-maximisation estimates their
accuracies from their agreement (Dawid and Skene, 1979). The posterior labels then train a logistic
regression on hashed features, which also scores texts on which the labelling functions abstain.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from tillcast.errors import TrainingFailedError
from tillcast.llm.arrays import fit_logistic, sigmoid
from tillcast.llm.frames import (
    sample_by_hash,
    as_lists,
    as_matrix,
    limit_arrow_batch_size,
    map_batches,
    unpack_row,
    pack_row,
)
from tillcast.llm.text_signals import GOOD, JUNK, LABELLING_FUNCTIONS, TextSignals

BUCKETS = 512
MAX_EXAMPLES = 10_000
RIDGE = 0.01
# Strength of the accuracy prior, in pseudo-counts per labelling function and class.
PRIOR_VOTES = 10
PRIOR_ACCURACY = {GOOD: 0.95, JUNK: 0.6}
MAX_STEPS = 100_000


@dataclass(frozen=True)
class LabelModel:
    """The prior for good texts, and each labelling function's per-class accuracy when it votes."""

    good_share: float
    accuracy: dict[int, np.ndarray]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good given its votes, ignoring abstentions."""
        log_odds = np.log(self.good_share / (1 - self.good_share))
        for label, accuracy in self.accuracy.items():
            log_likelihood = (votes == label) @ np.log(accuracy) + (
                votes == -label
            ) @ np.log1p(-accuracy)
            log_odds = log_odds + label * log_likelihood
        return sigmoid(log_odds)


@dataclass(frozen=True)
class QualityModel:
    """The label model and the classifier weights: one per hash bucket, then the intercept."""

    labels: LabelModel
    weights: np.ndarray


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by EM over distinct vote patterns, weighted by their `counts`."""
    p_good = 1.0 - (votes == JUNK).any(axis=1)
    for _ in range(MAX_STEPS):
        accuracy = {
            label: (weights @ (votes == label) + PRIOR_VOTES * PRIOR_ACCURACY[label])
            / (weights @ np.abs(votes) + PRIOR_VOTES)
            for label, weights in (
                (GOOD, counts * p_good),
                (JUNK, counts * (1 - p_good)),
            )
        }
        model = LabelModel((counts @ p_good + 1) / (counts.sum() + 2), accuracy)
        prev_p_good, p_good = p_good, model.posterior(votes)
        if np.abs(p_good - prev_p_good).max(initial=0) < 1e-7:
            return model
    raise TrainingFailedError(
        f"the labellers' accuracies did not settle in {MAX_STEPS} steps"
    )


def fit_quality(
    docs: DataFrame, text_col: str = "text", max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit the label model on all documents and the classifier on up to `max_examples` of them.

    The data collected to the driver is bounded: one count per vote pattern, plus a hash-based
    sample of distinct texts. Texts that are null or have no words are excluded from training.
    """
    texts_df = docs.select(col(text_col).alias("text"))

    def compute_votes(texts):
        signals = TextSignals(texts)
        return [as_lists(signals.votes()[signals.n_words > 0])]

    vote_counts = (
        map_batches(texts_df, compute_votes, "votes array<tinyint>")
        .groupBy("votes")
        .count()
        .toArrow()
    )
    counts = vote_counts["count"].to_numpy()
    label_model = fit_label_model(
        as_matrix(vote_counts["votes"], len(LABELLING_FUNCTIONS)), counts
    )

    def build_examples(keys, texts):
        signals = TextSignals(texts)
        has_words = signals.n_words > 0
        features = signals.features(BUCKETS)[has_words].astype(np.float32)
        return (
            keys.filter(has_words),
            label_model.posterior(signals.votes()[has_words]),
            as_lists(features),
        )

    sample_df = sample_by_hash(texts_df, max_examples, int(counts.sum()), "text")
    keyed_df = sample_df.select(xxhash64("text"), "text")
    examples_df = map_batches(
        keyed_df, build_examples, "key long, good double, features array<float>"
    )
    examples = (
        examples_df.dropDuplicates(["key"]).orderBy("key").limit(max_examples).toArrow()
    )
    features = np.ones((examples.num_rows, BUCKETS + 1))
    features[:, :BUCKETS] = as_matrix(examples["features"], BUCKETS)
    return QualityModel(
        label_model, fit_logistic(features, examples["good"].to_numpy(), RIDGE)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add `score` (the probability that the full text is good) and `kept` (`score >= threshold`).

    Texts that are null or have no words score 0. Scores depend only on the text, so duplicate rows
    get the same score. Existing `score` and `kept` columns are overwritten.
    """
    weights = model.weights

    @arrow_udf("double")
    def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for signals in map(TextSignals, batches):
            margins = signals.features(len(weights) - 1) @ weights[:-1] + weights[-1]
            yield pa.array(sigmoid(margins) * (signals.n_words > 0))

    limit_arrow_batch_size(docs.sparkSession)
    scored_df = docs.select(pack_row(), predict_quality(text_col).alias("score"))
    return unpack_row(scored_df, score=col("score"), kept=col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Fit a classifier on `docs` and return the rows scoring at least `threshold`, unchanged."""
    packed_df = docs.select(pack_row(), col(text_col).alias("text"))
    return unpack_row(
        score_quality(packed_df, fit_quality(packed_df), threshold).filter("kept")
    )
