"""Euclidean nearest-neighbour search using one vantage-point tree per shard (Yianilos, 1993).

Each tree is stored implicitly in its row order. A node is a contiguous range: its vantage point,
then the inner subtree, then the outer subtree. Ranges of at most `LEAF_ROWS` rows are leaves.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, row_number, xxhash64

from tillcast.llm.arrays import concat_ranges, run_starts
from tillcast.llm.frames import as_matrix, map_groups, store
from tillcast.llm.vectors import select_valid_vectors

SHARD_ROWS = 16_384
BLOCK_QUERIES = 8_192
LEAF_ROWS = 128
RELAXATION = 1.5
MAX_MATRIX_CELLS = 1 << 22
# Upper bound on the relative rounding error of distances computed by matrix multiplication.
ROUNDING_TOLERANCE = 1e-9
NO_NEIGHBOUR_ID = np.iinfo(np.int64).max


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each valid row with its `shard`, its tree position (`slot`) and its node's `radius`.

    Rows are hash-partitioned by id, so duplicate vectors are spread across shards. The index is a
    regular table that can be saved anywhere and searched later.
    """
    valid_vectors = store(select_valid_vectors(vectors, id_col, vector_col))
    n_shards = max(math.ceil(valid_vectors.count() / shard_rows), 1)

    def build_shard_tree(shard: pa.Table):
        shard = shard.sort_by("id")
        order, radii = _build_vantage_tree(
            as_matrix(shard["vector"]).astype(np.float64)
        )
        columns = (column.combine_chunks() for column in shard.take(order).columns)
        return *columns, np.arange(len(order)), radii

    sharded = valid_vectors.withColumn("shard", pmod(xxhash64("id"), lit(n_shards)))
    schema = f"{sharded.schema.toNullable().toDDL()}, slot int, radius double"
    return store(map_groups(sharded, ["shard"], build_shard_tree, schema))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = RELAXATION,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top `k` neighbours per `query_id`, with `rank`, id and exact distance (`score`).

    A branch is pruned when its triangle-inequality lower bound exceeds the current k-th distance
    divided by `relaxation`. A value of 1 gives an exact search; otherwise each returned distance is
    at most `relaxation` times the true distance at that rank. Ties are broken by the smaller id.

    A query never matches its own id. Rows with a null id or a null, zero or non-finite vector are
    excluded on both sides. Rows are deduplicated by id and vector, queries with the same id share
    one result list, and shorter vectors are zero-padded. Other columns are ignored.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    valid_queries = store(select_valid_vectors(queries, id_col, vector_col))
    n_blocks = max(math.ceil(valid_queries.count() / block_queries), 1)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    tiles = index.withColumn(
        "block", expr(f"explode(sequence(0L, {n_blocks - 1}))")
    ).unionByName(
        valid_queries.selectExpr(
            "*",
            f"pmod(xxhash64(id), {n_blocks}) AS block",
            f"explode(sequence(0L, {last_shard})) AS shard",
        ),
        allowMissingColumns=True,
    )

    def search_tree(tile: pa.Table):
        tile = tile.sort_by("slot")
        tree_size = tile.num_rows - tile["slot"].null_count
        ids = tile["id"].to_numpy()
        points = as_matrix(tile["vector"]).astype(np.float64)
        traversal = _BatchTraversal(
            ids[:tree_size], points[:tree_size], ids[tree_size:], points[tree_size:], k
        )
        traversal.run(tile["radius"].to_numpy(), relaxation)
        found = traversal.nearest != NO_NEIGHBOUR_ID
        return (
            np.repeat(ids[tree_size:], found.sum(axis=1)),
            traversal.nearest[found],
            traversal.distances[found],
        )

    candidates = map_groups(
        tiles, ["shard", "block"], search_tree, "query_id long, id long, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    ranked = candidates.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked.select("query_id", "rank", col("id").alias(id_col), "score")


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(a - b).sum(axis=-1))


def _split_index(start: int, stop: int) -> int:
    return (start + 1 + stop) // 2


def _build_vantage_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the point indices in tree order and the split radius at each vantage point."""
    order = np.arange(len(points))
    radii = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        start, stop = stack.pop()
        if stop - start > LEAF_ROWS:
            # Pick a boundary point: the last in a range is farthest from the parent vantage point.
            vantage = order[stop - 1]
            rest = order[start : stop - 1]
            middle = _split_index(start, stop)
            distances = _distances(points[rest], points[vantage])
            by_distance = np.argsort(distances, kind="stable")
            order[start + 1 : stop], order[start] = rest[by_distance], vantage
            radii[start] = distances[by_distance[middle - start - 1]]
            stack += [(start + 1, middle), (middle, stop)]
    return order, radii


class _BatchTraversal:
    """Vectorized traversal of one tree for a block of queries."""

    def __init__(self, ids, points, query_ids, queries, k: int):
        self.ids, self.points = ids, points
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.distances = np.full((len(queries), k), np.inf)
        self.nearest = np.full((len(queries), k), NO_NEIGHBOUR_ID)

    def run(self, radii: np.ndarray, relaxation: float) -> None:
        """Descend to each query's leaf for an initial bound, then search the unpruned branches."""
        for is_first_pass in (True, False):
            stack = [
                (
                    0,
                    len(self.ids),
                    np.arange(len(self.queries)),
                    np.zeros(len(self.queries)),
                )
            ]
            while stack:
                start, stop, query_indices, lower_bounds = stack.pop()
                cutoff = (
                    0
                    if is_first_pass
                    else self.distances[query_indices, -1]
                    * (1 + ROUNDING_TOLERANCE)
                    / relaxation
                )
                query_indices = query_indices[lower_bounds <= cutoff]
                lower_bounds = lower_bounds[lower_bounds <= cutoff]
                is_leaf = stop - start <= LEAF_ROWS
                self._offer(
                    query_indices[(lower_bounds == 0) == is_first_pass],
                    start,
                    stop if is_leaf else start + 1,
                )
                if len(query_indices) and not is_leaf:
                    margins = (
                        _distances(self.queries[query_indices], self.points[start])
                        - radii[start]
                    )
                    middle = _split_index(start, stop)
                    stack.append(
                        (
                            middle,
                            stop,
                            query_indices,
                            np.maximum(lower_bounds, -margins),
                        )
                    )
                    stack.append(
                        (
                            start + 1,
                            middle,
                            query_indices,
                            np.maximum(lower_bounds, margins),
                        )
                    )

    def _offer(self, query_indices: np.ndarray, start: int, stop: int) -> None:
        """Prefilter top-k candidates by matrix multiplication, then rank them by exact distance."""
        queries = self.queries[query_indices]
        points = self.points[start:stop]
        squared_norms = np.square(queries).sum(axis=1)[:, None] + np.square(points).sum(
            axis=1
        )
        squared_lower_bounds = (
            squared_norms * (1 - ROUNDING_TOLERANCE) - 2 * queries @ points.T
        )
        is_candidate = squared_lower_bounds <= np.square(
            self.distances[query_indices, -1:]
        )
        rows, slots = np.nonzero(
            is_candidate & (self.query_ids[query_indices, None] != self.ids[start:stop])
        )
        chunk_size = max(MAX_MATRIX_CELLS // max(points.shape[1], 1), 1)
        for offset in range(0, len(rows), chunk_size):
            self._admit(
                query_indices[rows[offset : offset + chunk_size]],
                start + slots[offset : offset + chunk_size],
            )

    def _admit(self, rows: np.ndarray, slots: np.ndarray) -> None:
        unique_rows = rows[run_starts(rows)]
        query_indices = np.append(rows, np.repeat(unique_rows, self.k))
        distances = np.append(
            _distances(self.queries[rows], self.points[slots]),
            self.distances[unique_rows],
        )
        ids = np.append(self.ids[slots], self.nearest[unique_rows])
        order = np.lexsort((ids, distances, query_indices))
        top_k = order[
            concat_ranges(
                np.flatnonzero(run_starts(query_indices[order])),
                np.full(len(unique_rows), self.k),
            )
        ]
        self.distances[unique_rows] = distances[top_k].reshape(-1, self.k)
        self.nearest[unique_rows] = ids[top_k].reshape(-1, self.k)
