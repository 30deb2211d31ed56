"""Tests for vantage-point search and cover-tree deduplication against brute-force results."""

import math

import numpy as np
import pytest

from tests.llm.corpus import make_embeddings, reference_components
from tests.support import collect_sorted_rows
from tillcast.llm import cover_tree, vantage
from tillcast.llm.embedding_dedup import find_embedding_duplicates

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def make_clustered_points(seed, n_points, dimensions, n_clusters, spread):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n_clusters, dimensions))[
        rng.integers(n_clusters, size=n_points)
    ]
    return centres + spread * rng.normal(size=(n_points, dimensions))


def brute_force_neighbours(points, query_ids, k=10):
    for query_id in query_ids:
        distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1))
        neighbours = [
            i for i in np.argsort(distances, kind="stable").tolist() if i != query_id
        ]
        yield from (
            (query_id, rank, i, distances[i])
            for rank, i in enumerate(neighbours[:k], start=1)
        )


def brute_force_links(points, threshold):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(points), dtype=bool
    )


def test_unrelaxed_search_is_exact_across_shards_blocks_and_ties(spark):
    points = np.vstack(
        [np.ones((700, 3)), make_clustered_points(0, 1500, 3, 5, 0.5).round(1) + 0.05]
    )
    df = make_embeddings(spark, enumerate(points.tolist()))
    index = vantage.build_index(df, shard_rows=800)
    assert (index.count(), index.select("shard").distinct().count()) == (len(points), 3)
    actual = vantage.search(
        index, df.filter("vec_id % 20 = 0"), relaxation=1, block_queries=50
    )
    assert collect_sorted_rows(actual) == list(
        brute_force_neighbours(points, range(0, len(points), 20))
    )


@pytest.mark.parametrize("dimensions", [4, 64])
def test_default_relaxation_meets_recall_and_distance_bound(spark, dimensions):
    points = make_clustered_points(1, 6000, dimensions, 20, 0.7)
    df = make_embeddings(spark, enumerate(points.tolist()))
    index = vantage.build_index(df)
    queries = df.filter("vec_id % 100 = 0")
    expected = list(brute_force_neighbours(points, range(0, len(points), 100)))

    def compute_recall(rows):
        return len({row[::2] for row in rows} & {row[::2] for row in expected}) / len(
            expected
        )

    actual = collect_sorted_rows(vantage.search(index, queries))
    assert (
        compute_recall(actual)
        >= 0.95
        > compute_recall(
            collect_sorted_rows(vantage.search(index, queries, relaxation=200))
        )
    )
    assert all(
        approx[3] <= vantage.RELAXATION * exact[3]
        for approx, exact in zip(actual, expected, strict=True)
    )


def test_search_handles_invalid_duplicate_and_empty_input(spark):
    rows = [
        (0, [3.0]),
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [3.0, -4.0]),
        (None, [3.0, 0.0]),
    ]
    df = make_embeddings(spark, [*rows, *enumerate(INVALID_VECTORS, start=10)])
    actual = vantage.search(
        vantage.build_index(df), df.filter("vec_id != 1 AND vec_id != 2")
    )
    assert collect_sorted_rows(actual) == [(0, 1, 1, 4.0), (0, 2, 2, 4.0)]
    assert vantage.search(vantage.build_index(df.limit(0)), df).collect() == []
    assert vantage.search(vantage.build_index(df), df.limit(0)).collect() == []


def planted(points):
    order, levels = cover_tree.build_cover_tree(cover_tree.normalize_vectors(points))
    return cover_tree.CoverTree(points[order], levels)


def test_cover_tree_levels_are_nested_with_halving_radii():
    tree = planted(
        np.vstack([make_clustered_points(2, 500, 4, 6, 0.2), np.ones((30, 4))])
    )
    for level in range(cover_tree.MAX_LEVEL):
        centres, sizes, radii = tree.nodes(level)
        assert (
            radii.max() <= cover_tree.level_radius(level) + 1e-9 and sizes.sum() == 530
        )
        assert set(centres) <= set(tree.nodes(level + 1)[0])
    assert (
        len(tree.nodes(0)[0]) == 1 and len(tree.nodes(cover_tree.MAX_LEVEL)[0]) == 530
    )


@pytest.mark.parametrize("threshold", [-0.2, 0.9, 0.999])
def test_threshold_join_is_exact_and_prunes_pairs(threshold):
    left, right = map(planted, np.split(make_clustered_points(3, 2400, 3, 12, 0.1), 2))
    adjacency = brute_force_links(np.vstack([left.points, right.points]), threshold)
    left_right_join = cover_tree.ThresholdJoin(left, right, threshold)
    assert list(left_right_join.n_links) == [
        *adjacency[:1200, 1200:].sum(axis=1),
        *adjacency[1200:, :1200].sum(axis=1),
    ]
    assert left_right_join.pairs_measured < 1200**2
    self_join = cover_tree.ThresholdJoin(left, left, threshold)
    assert list(self_join.n_links) == list(adjacency[:1200, :1200].sum(axis=1))


@pytest.mark.parametrize(
    "dimensions, spread, shard_rows", [(3, 0.03, 60), (32, 0.35, 150)]
)
def test_groups_match_brute_force_with_skewed_clusters(
    spark, dimensions, spread, shard_rows
):
    dense_cluster = make_clustered_points(4, 300, dimensions, 1, 0.01)
    points = np.random.default_rng(5).permutation(
        np.vstack(
            [
                make_clustered_points(6, 600, dimensions, 14, spread),
                dense_cluster,
                dense_cluster[:20] * 1e6,
            ]
        )
    )
    adjacency = brute_force_links(points, 0.9)
    roots = reference_components(range(len(points)), np.argwhere(adjacency).tolist())
    actual = find_embedding_duplicates(
        make_embeddings(spark, enumerate(points.tolist())), shard_rows=shard_rows
    )
    assert collect_sorted_rows(actual) == [
        (i, adjacency[i].sum(), root, i == root) for i, root in roots.items()
    ]


def test_groups_handle_edge_cases_and_threshold_boundary(spark):
    rows = [
        (1, [1e300]),
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (3, [3.0, -4.000001]),
        (None, [1.0]),
    ]
    df = make_embeddings(spark, [*rows, *enumerate(INVALID_VECTORS, start=10)])
    assert collect_sorted_rows(find_embedding_duplicates(df, 0.6)) == [
        *[(None, 0, None, True), (1, 1, 1, True), (2, 1, 1, False), (2, 1, 1, False)],
        *((vec_id, 0, vec_id, True) for vec_id in (3, *range(10, 16))),
    ]
    assert find_embedding_duplicates(df.limit(0)).collect() == []
