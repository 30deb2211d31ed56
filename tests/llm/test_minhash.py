"""Tests for sketches, connected components and near-duplicate groups, checked by brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents,
    random_prose,
    reference_components,
    random_word,
)
from tests.support import LARGE_SCALE_CONF, collect_sorted_rows, settings
from tillcast.llm import odd_sketch
from tillcast.llm.components import connected_components
from tillcast.llm.minhash import drop_near_duplicates, near_duplicates
from tillcast.sources.storage import small_table


def brute_force_groups(texts, shingle_words, threshold_pct):
    def make_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        return {tuple(words[i : i + shingle_words]) for i in starts}

    shingles = dict(enumerate(map(make_shingles, texts)))
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    return [
        (i, len(shingles[i]), root, i == root)
        for i, root in reference_components(shingles, edges).items()
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = random_word(rng)
    return " ".join(words)


@pytest.mark.parametrize("shared", [850, 920, 990])
def test_sketches_estimate_high_similarity_without_false_negatives(shared):
    items = np.random.default_rng(shared).integers(
        1 << 64, size=(300, 1000), dtype=np.uint64
    )
    n_exclusive = (1000 - shared) // 2
    sides = (
        odd_sketch.compute_sketches(sets, 0.85)
        for sets in (items[:, n_exclusive:], items[:, :-n_exclusive])
    )
    (left_bands, left_sketches), (right_bands, right_sketches) = sides
    hamming_distances = np.bitwise_count(
        (left_sketches ^ right_sketches).view(np.uint64)
    ).sum(axis=1)
    estimates = [
        odd_sketch.estimate_jaccard(int(distance)) for distance in hamming_distances
    ]
    assert np.mean(estimates) == pytest.approx(shared / 1000, abs=0.005)
    assert np.std(estimates) < 0.03
    assert hamming_distances.max() <= odd_sketch.max_hamming_distance(0.85)
    assert (left_bands == right_bands).any(axis=1).all()
    assert odd_sketch.estimate_jaccard(odd_sketch.max_hamming_distance(0.85)) > 0.7


def test_groups_match_brute_force_for_transitive_duplicates_and_edge_cases(spark):
    rng = random.Random(5)
    revisions = [random_prose(rng, 200)]
    for _ in range(25):
        revisions.append(apply_random_edits(rng, revisions[-1], 4))
    long_text = random_prose(rng, 40_000)
    unique_words = [f"w{n}" for n in range(22)]
    texts = [
        *rng.sample(revisions, len(revisions)),
        *(random_prose(rng, 80) for _ in range(20)),
        *(
            long_text,
            apply_random_edits(rng, long_text, 500),
            apply_random_edits(rng, long_text, 2500),
        ),
        # Sharing 17 of 20 shingles exactly meets the threshold; 16 falls below it.
        *(
            " ".join(unique_words),
            " ".join(unique_words[:19]),
            " ".join(unique_words[4:]),
        ),
        *(
            "One",
            "oNE\n",
            "one two",
            "ONE\x0btwo",
            "one\xa0two",
            "É",
            "é",
            None,
            None,
            "",
            " \t",
        ),
    ]
    actual = near_duplicates(make_documents(spark, texts), 3, 0.85)
    assert collect_sorted_rows(actual) == brute_force_groups(texts, 3, 85)


def test_dense_cluster_near_threshold_matches_brute_force_with_small_blocks(spark):
    rng = random.Random(6)
    original = random_prose(rng, 300)
    variants = [apply_random_edits(rng, original, 5) for _ in range(60)]
    texts = (
        variants
        + [apply_random_edits(rng, variant, 6) for variant in variants]
        + variants[:1] * 100
    )
    expected = brute_force_groups(texts, 5, 80)
    assert 20 < sum(kept for *_, kept in expected) <= 60
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            collect_sorted_rows(
                near_duplicates(make_documents(spark, texts), block_documents=7)
            )
            == expected
        )


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (5, "A b"),
        (None, "a b"),
        (8, None),
        (9, None),
        (7, "c"),
    ]
    docs = make_documents(spark, rows)
    groups_df = near_duplicates(docs).drop("n_shingles")
    assert collect_sorted_rows(groups_df.filter("doc_id IS NULL OR doc_id < 7")) == [
        *[(None, None, True), (3, 3, True), (3, 3, True), (5, 3, False)]
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df.select("doc_id")) == [
        (None,),
        (3,),
        (7,),
        (8,),
        (9,),
    ]


def test_connected_components_on_graph_exceeding_single_task_limit(spark):
    rng = random.Random(7)
    path = rng.sample(range(-50, 70), 120)
    edges = [
        *zip(path, path[1:]),
        *((n, 999) for n in range(100, 160)),
        (500, 501),
        (501, 500),
    ]
    actual = connected_components(
        small_table(spark, [*edges, (7, 7)], "a long, b long"), 60
    )
    roots = reference_components({node for edge in edges for node in edge}, edges)
    assert collect_sorted_rows(actual) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_handles_empty_input(spark):
    assert near_duplicates(make_documents(spark, [])).collect() == []
