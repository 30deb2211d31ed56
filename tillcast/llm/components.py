"""Distributed connected components using large-star/small-star (Kiveris et al., 2014)."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tillcast.llm.arrays import union_components
from tillcast.llm.frames import map_stream, store
from tillcast.operators.skew import skew_join

LINKS_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Given pairs of integer ids, map each `id` to its `root`, the smallest id in its component.

    Rows for the roots themselves are omitted. Each task first contracts its own partition locally,
    so a small graph takes one iteration and a large one takes a logarithmic number.
    """
    edges = store(_orient_edges(links))
    while (num_partitions := math.ceil(edges.count() / links_per_task)) > 1:
        edges = store(
            _contract_partitions(edges.repartitionByRange(num_partitions, "root", "id"))
        )
        edges = store(_small_star(store(_large_star(edges))))
        if _is_star_forest(edges):
            return edges
    return store(_contract_partitions(edges.coalesce(1)))


def _orient_edges(links: DataFrame) -> DataFrame:
    """Orient edges from the larger id to the smaller, dropping self-loops and duplicates."""
    pairs = links.toDF("a", "b").filter("a != b")
    edges = pairs.selectExpr(
        "bigint(greatest(a, b)) AS id", "bigint(least(a, b)) AS root"
    )
    return edges.distinct()


def _contract_partitions(edges: DataFrame) -> DataFrame:
    def find_local_components(batches):
        if endpoints := [np.stack([batch["id"], batch["root"]]) for batch in batches]:
            ids, nodes = np.unique(np.hstack(endpoints).ravel(), return_inverse=True)
            roots = ids[union_components(np.arange(len(ids)), *nodes.reshape(2, -1))]
            yield ids[ids != roots], roots[ids != roots]

    return map_stream(edges, find_local_components, "id long, root long")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(
        edges, _min_neighbours(edges).toDF("root", "lowest"), ["root"], unique="right"
    )
    return _orient_edges(joined.select("id", coalesce("lowest", "root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _min_neighbours(edges), ["id"], "inner", unique="right")
    return _orient_edges(joined.selectExpr("if(root = lowest, id, root)", "lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one edge."""
    endpoints = edges.selectExpr("stack(2, id, 1, root, 0) AS (node, hangs)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("hangs").alias("hangs"), count("*").alias("edges")
    )
    return degrees.filter("hangs > 0 AND edges > 1").isEmpty()
