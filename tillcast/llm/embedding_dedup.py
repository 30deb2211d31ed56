"""Exact near-duplicate clustering of embeddings using dual cover tree traversal.

The top levels of the tree are built from a sample and partition the vectors into *cells*. Covering
radii resolve cell pairs where either no vectors or all vectors match without shuffling any vectors,
which handles very large duplicate clusters. Cells are split into shards, each with its own tree,
and each remaining shard pair is traversed in one task. Uniformly distributed high-dimensional
vectors allow little pruning, so the cost becomes quadratic, as with any exact method.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, size, xxhash64

from tillcast.llm import cover_tree
from tillcast.llm.arrays import union_components
from tillcast.llm.components import connected_components
from tillcast.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    ThresholdJoin,
    chord_distance,
    normalize_vectors,
    level_radius,
)
from tillcast.llm.frames import (
    sample_by_hash,
    as_matrix,
    map_batches,
    map_groups,
    store,
    column_type_ddl,
)
from tillcast.llm.vectors import select_valid_vectors
from tillcast.sources.storage import small_table

SHARD_ROWS = 4_096
# Each cell covers at least `CELL_SAMPLES` sampled rows, which bounds the number of cells.
SAMPLE_ROWS = 4_096
CELL_SAMPLES = 4


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Cluster vectors by linking exactly the pairs with cosine similarity of at least `threshold`.

    Returns one row per input row: its integer id, `n_links` (the number of links to other vectors),
    `component_id` (the minimum id in its connected component) and `kept` (true for that id).

    Vectors that are null, zero or contain non-finite values are never linked. Neither are rows with
    a null id, which get a null component and are kept. Rows with the same id and vector count once,
    rows with the same id share links, and short vectors are zero-padded. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be between -1 and 1")
    assigned = _assign_cells(
        store(select_valid_vectors(vectors, id_col, vector_col)), threshold, shard_rows
    )
    cells = _plan_cells(assigned, threshold, shard_rows)
    cell_links = assigned.join(
        broadcast(cells.select("cell", "n_links", "root")), "cell"
    )
    links = _join_shard_pairs(assigned, cells, threshold).union(
        cell_links.select("id", "n_links", "root")
    )
    links = store(links.filter("n_links > 0"))

    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(links.select("id", "root"))
    input_ids = vectors.select(col(id_col).cast("long").alias("id"))
    return (
        input_ids.join(link_counts, "id", "left")
        .join(roots, "id", "left")
        .select(
            col("id").alias(id_col),
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("root", "id").alias("component_id"),
            col("root").isNull().alias("kept"),
        )
    )


def _find_dense_nodes(
    sample: np.ndarray, threshold: float, min_points: float
) -> list[tuple[int, np.ndarray]]:
    """Return, per tree level, the centres with at least `min_points` points not in deeper cells."""
    order, levels = cover_tree.build_cover_tree(normalize_vectors(sample))
    tree = CoverTree(sample[order], levels)
    unassigned = np.ones(len(sample), np.int64)
    dense_nodes = []
    # There is no benefit in descending past the first level whose nodes are fully linked.
    max_level = sum(
        2 * level_radius(level) > chord_distance(threshold)
        for level in range(cover_tree.MAX_LEVEL)
    )
    for level in range(max_level, -1, -1):
        centres, sizes, _ = tree.nodes(level)
        is_dense = np.add.reduceat(unassigned, centres) >= (min_points if level else 0)
        unassigned[np.repeat(is_dense, sizes)] = 0
        if is_dense.any():
            dense_nodes.append((level, tree.points[centres[is_dense]]))
    return dense_nodes[::-1]


def _assign_cells(df: DataFrame, threshold: float, shard_rows: int) -> DataFrame:
    """Add each vector's deepest covering `cell`, its `centre` and the distance to it (`away`)."""
    row_count, n_dims = df.agg(count("*"), F.max(size("vector"))).first()
    sample_df = (
        sample_by_hash(df, SAMPLE_ROWS, row_count, "id")
        .orderBy(xxhash64("id"))
        .limit(SAMPLE_ROWS)
    )
    sample = as_matrix(sample_df.toArrow()["vector"], n_dims or 0)
    min_points = max(shard_rows / 8 * len(sample) / max(row_count, 1), CELL_SAMPLES)
    nodes = _find_dense_nodes(sample, threshold, min_points)

    def assign_batch(ids, vectors):
        points = normalize_vectors(as_matrix(vectors, n_dims))
        cell_offset = 0
        cells = np.zeros(len(points), np.int32)
        centre_distances = np.zeros(len(points))
        for level, centres in nodes:
            cosines = points @ centres.T
            distances = chord_distance(cosines.max(axis=1))
            covered = distances <= level_radius(level) + DISTANCE_TOLERANCE
            cells[covered] = cell_offset + cosines.argmax(axis=1)[covered]
            centre_distances[covered] = distances[covered]
            cell_offset += len(centres)
        return ids, vectors, cells, centre_distances

    schema = f"id long, vector {column_type_ddl(df, 'vector')}, cell int, away double"
    centres = enumerate(
        centre.tolist() for _, level_centres in nodes for centre in level_centres
    )
    centres = small_table(df.sparkSession, centres, "cell int, centre array<double>")
    return store(map_batches(df, assign_batch, schema)).join(broadcast(centres), "cell")


def _plan_cells(assigned: DataFrame, threshold: float, shard_rows: int) -> DataFrame:
    """Return, per cell, the per-vector links implied by radii alone and the remaining comparisons.

    `shards` is the cell's range of shard ids; `partners` has the ranges of the cells to compare.
    """
    aggregations = (count("*"), F.max("away"), F.min("id"))
    cell_stats = (
        assigned.groupBy("cell", "centre").agg(*aggregations).toArrow().sort_by("cell")
    )
    cells, sizes, radii, min_ids = map(np.asarray, cell_stats.drop("centre").columns)
    centres = as_matrix(cell_stats["centre"])
    margin = chord_distance(centres @ centres.T) - chord_distance(threshold)
    slack = radii[:, None] + radii + DISTANCE_TOLERANCE
    linked = margin < -slack
    unresolved = np.abs(margin) <= slack

    shard_counts = -(-sizes // shard_rows)
    shard_ranges = list(
        zip((np.cumsum(shard_counts) - shard_counts).tolist(), shard_counts.tolist())
    )
    plan = zip(
        cells,
        linked @ sizes - linked.diagonal(),
        min_ids[union_components(np.arange(len(cells)), *np.nonzero(linked))],
        shard_ranges,
        (
            [shard_ranges[partner] for partner in np.flatnonzero(mask)]
            for mask in unresolved
        ),
    )
    range_type = "struct<first: long, count: long>"
    schema = f"cell int, n_links long, root long, shards {range_type}, partners array<{range_type}>"
    return small_table(assigned.sparkSession, plan, schema)


def _join_shard_pairs(
    assigned: DataFrame, cells: DataFrame, threshold: float
) -> DataFrame:
    """Return each vector's link count and minimum reachable id per unresolved shard pair."""
    cells = cells.filter("size(partners) > 0")

    def build_shard_tree(shard: pa.Table):
        shard = shard.sort_by("id")
        order, levels = cover_tree.build_cover_tree(
            normalize_vectors(as_matrix(shard["vector"]))
        )
        columns = (column.combine_chunks() for column in shard.take(order).columns)
        return *columns, np.arange(len(order)), levels

    def traverse_trees(tile: pa.Table):
        tile = tile.sort_by([("shard", "ascending"), ("slot", "ascending")])
        ids = tile["id"].to_numpy()
        levels = tile["level"].to_numpy()
        vectors = as_matrix(tile["vector"])
        second_root = np.flatnonzero(levels == 0)[1:]
        trees = list(
            map(
                CoverTree, np.split(vectors, second_root), np.split(levels, second_root)
            )
        )
        join = ThresholdJoin(trees[0], trees[-1], threshold)
        linked = join.n_links > 0
        return ids[linked], join.n_links[linked], ids[join.roots[linked]]

    sharded = assigned.join(
        broadcast(cells.select("cell", "shards")), "cell"
    ).selectExpr(
        "cell",
        "shards.first + pmod(xxhash64(id, vector), shards.count) AS shard",
        "id",
        "vector",
    )
    schema = f"{sharded.schema.toNullable().toDDL()}, slot int, level int"
    tiles = (
        store(map_groups(sharded, ["shard"], build_shard_tree, schema))
        .join(broadcast(cells.select("cell", "partners")), "cell")
        .selectExpr("shard", "id", "vector", "slot", "level", "inline(partners)")
        .selectExpr(
            "* EXCEPT (first, count)",
            "explode(sequence(first, first + count - 1)) AS other",
        )
        .selectExpr(
            "* EXCEPT (other)",
            "least(shard, other) AS low",
            "greatest(shard, other) AS high",
        )
    )
    return map_groups(
        tiles, ["low", "high"], traverse_trees, "id long, n_links long, root long"
    )
