"""Tests for the quality and toxicity models, evaluated on held-out texts."""

import random

import numpy as np
import pytest

from tests.llm.corpus import SYLLABLES, make_documents, random_prose, random_word
from tests.support import collect_sorted_rows
from tillcast.llm import kneser_ney
from tillcast.llm.quality import fit_label_model, fit_quality, score_quality
from tillcast.llm.text_signals import GOOD, JUNK
from tillcast.llm.toxicity import fit_toxicity, score_toxicity
from tillcast.sources.storage import small_table


def make_junk_text(rng):
    """Generate synthetic low-quality text: all caps, symbol noise, menus or repeated words."""
    words = random_prose(rng, rng.randint(30, 200)).split()
    return rng.choice(
        [
            " ".join(f"{word.upper()}!!" for word in words),
            " ".join(word + rng.choice("#$%") * 3 for word in words),
            " | ".join(words),
            " ".join(word for word in words[:8] for _ in range(25)),
        ]
    )


def test_label_model_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracy = {
        GOOD: np.array([0.95, 0.9, 0.8, 0.7, 0.6]),
        JUNK: np.array([0.9, 0.6, 0.85, 0.7, 0.5]),
    }
    true_labels = np.where(rng.random((60_000, 1)) < 0.7, GOOD, JUNK)
    is_correct = rng.random((60_000, 5)) < np.where(
        true_labels == GOOD, accuracy[GOOD], accuracy[JUNK]
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((60_000, 5)) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    for label in (GOOD, JUNK):
        np.testing.assert_allclose(model.accuracy[label], accuracy[label], atol=0.02)
    is_good = true_labels[:, 0] == GOOD
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert np.mean(model_preds == is_good) > np.mean(majority_preds == is_good)


def test_quality_model_rejects_unseen_junk_and_keeps_unseen_prose(spark):
    rng = random.Random(1)
    train_texts = [
        make_junk_text(rng) if n % 6 == 0 else random_prose(rng, rng.randint(1, 300))
        for n in range(600)
    ]
    model = fit_quality(
        make_documents(spark, [*train_texts, None, ""]), max_examples=400
    )
    good_texts = [
        *(random_prose(rng, n) for n in range(1, 120)),
        random_prose(rng, 60_000),
    ]
    junk_texts = [*(make_junk_text(rng) for _ in range(60)), None, "", " \n"]
    rows = [(1, text) for text in good_texts + good_texts[:2]] + [
        (None, text) for text in junk_texts
    ]
    docs = make_documents(spark, rows)
    scored_df = score_quality(docs, model)
    assert [name.lower() for name in scored_df.columns] == [
        name.lower() for name in docs.columns
    ]
    assert collect_sorted_rows(scored_df.groupBy("doc_id", "kept").count()) == [
        (None, False, 63),
        (1, True, 122),
    ]
    assert scored_df.filter("text IS NULL").first().score == 0


def test_quality_model_handles_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert score_quality(empty_df, fit_quality(empty_df)).collect() == []


def test_kneser_ney_matches_hand_computed_probabilities():
    counts = np.array(
        [[[3.0, 1.0], [2.0, 0.0], [0.0, 0.0]], [[0.0, 4.0], [0.0, 0.0], [0.0, 0.0]]]
    )
    probs = np.exp(kneser_ney.log_likelihoods(counts, np.zeros((3, 2), bool)))
    np.testing.assert_allclose(probs.sum(axis=2), 1, rtol=1e-6)
    # In the first class, word 0 follows two contexts and word 1 follows one.
    # Word 0 never occurs in the second class.
    base_prob = 2.75 / 4.5
    continuation_prob = 1.25 / 3 + 0.5 * base_prob
    np.testing.assert_allclose(
        probs[0, ::2, 0],
        [2.25 / 4 + 0.375 * continuation_prob, continuation_prob],
        1e-6,
    )
    assert probs[1, 0, 0] == pytest.approx(0.75 / 4 * 0.75 * base_prob)
    pooled = kneser_ney.log_likelihoods(counts, np.ones((3, 2), bool))
    np.testing.assert_array_equal(pooled[0], pooled[1])


def make_toxic_text(rng, n_words, suffixes):
    """Generate synthetic prose containing invented toxic words that share one stem."""
    words = random_prose(rng, n_words).split()
    for _ in range(2 + n_words // 60):
        words.insert(rng.randrange(len(words)), "grox" + rng.choice(suffixes))
    return " ".join(words)


def test_toxicity_model_detects_words_unseen_variants_and_phrases(spark):
    rng = random.Random(2)

    def make_clean_text(n_words):
        return f"{random_prose(rng, n_words)} go {random_word(rng)} {random_word(rng)} away"

    train_texts = [
        make_toxic_text(rng, rng.randint(5, 300), SYLLABLES[:9]) for _ in range(60)
    ]
    train_texts += [
        f"{random_prose(rng, 40)} go away {random_prose(rng, 9)} go away"
        for _ in range(30)
    ]
    train_texts += [make_clean_text(rng.randint(5, 300)) for _ in range(600)] + [None]
    label_rows = [(i, int(i < 90)) for i in range(len(train_texts))] + [
        (0, 0),
        (100, None),
        (None, 1),
    ]
    # Hundreds of duplicates of one toxic text must not cause its benign words to score as toxic.
    duplicates = [(i, train_texts[0]) for i in range(1000, 1400)]
    labels_df = small_table(
        spark, label_rows + [(i, 1) for i, _ in duplicates], "doc_id long, toxic int"
    )
    model = fit_toxicity(
        make_documents(spark, [*enumerate(train_texts), *duplicates]),
        labels_df,
        max_examples=500,
    )

    toxic_texts = [
        make_toxic_text(rng, n_words, SYLLABLES[:9]) for n_words in (5, 50, 500, 50_000)
    ]
    toxic_texts += [toxic_texts[1].upper().replace(" ", "!! "), "Go away, go away!"]
    toxic_texts += [
        make_toxic_text(rng, n_words, SYLLABLES[9:]) for n_words in (50, 500)
    ]
    clean_texts = [make_clean_text(n_words) for n_words in (1, 5, 50, 500, 50_000)]
    clean_texts += [
        None,
        "",
        "...",
        " ".join(word for word in train_texts[0].split() if "grox" not in word),
    ]
    rows = [(1, text) for text in toxic_texts + toxic_texts[:1]] + [
        (None, text) for text in clean_texts
    ]
    scored_rows = score_toxicity(make_documents(spark, rows), model).collect()
    assert [row.score >= 0.3 for row in scored_rows] == [
        row.doc_id == 1 for row in scored_rows
    ]
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert all(row.if_toxic > row.if_ordinary for row in scored_rows if row.doc_id == 1)


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 0)]])
def test_toxicity_model_handles_empty_or_single_class_labels(spark, marks):
    docs = make_documents(spark, ["one text", "another one", None])
    model = fit_toxicity(docs, small_table(spark, marks, "doc_id long, toxic int"))
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert 0 <= min(scores) <= max(scores) <= 0.5 and np.ptp(scores) < 0.01
    assert score_toxicity(docs.limit(0), model).collect() == []
