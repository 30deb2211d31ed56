"""Near-duplicate document clustering with MinHash LSH, odd sketch filtering and exact verification.

Documents with identical shingle sets are deduplicated first. Within an LSH bucket, each member is
compared with a single pivot, which connects a cluster of near duplicates in linear time. If a bucket
still has multiple components, all cross-component pairs are screened in tiles of bounded size.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tillcast.llm import odd_sketch
from tillcast.llm.arrays import concat_ranges, union_components
from tillcast.llm.components import connected_components
from tillcast.llm.frames import (
    TEXT_KEY,
    as_lists,
    as_matrix,
    map_batches,
    map_groups,
    store,
    text_key,
    unpack_row,
    pack_row,
    join_on_text_key,
)
from tillcast.llm.words import shingle_sets
from tillcast.operators.skew import skew_join

BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1_000_000
TILE_KEY = ["bucket", "low", "high"]
TILE_SCHEMA = (
    "bucket long, low long, high long, block long,"
    " id long, root long, bands array<long>, sketch array<long>"
)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row: its integer id, `n_shingles`, `component_id` (the minimum id in
    its connected component) and `kept` (true for that id). Every link is verified on the full sets.
    The false negative rate is about 1 in 10,000 at the threshold and lower for more similar pairs.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which
    get a null component and are kept. Rows with the same id share a component. Other columns are
    ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1] and shingle_words at least 1")
    matcher = _SimilarityMatcher(shingle_words, threshold)
    texts = docs.select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    )
    sketched = store(
        map_batches(
            texts,
            matcher.sketch_texts,
            "id long, n_shingles long, digest binary, bands array<long>, sketch array<long>",
        )
    )
    eligible = sketched.filter("id IS NOT NULL AND n_shingles > 0")
    digest_groups = store(eligible.groupBy("digest").agg(F.min("id").alias("id")))
    representatives = eligible.join(digest_groups, ["digest", "id"], "left_semi").drop(
        "digest"
    )
    roots = _find_components(representatives, texts, matcher, block_documents)

    digest_roots = digest_groups.join(roots, "id", "left").selectExpr(
        "digest", "coalesce(root, id) AS root"
    )
    doc_digests = sketched.select("id", "n_shingles", "digest")
    component = when(col("id").isNotNull(), coalesce("root", "id"))
    return skew_join(doc_digests, digest_roots, ["digest"], unique="right").select(
        col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    clusters = near_duplicates(docs, shingle_words, threshold, id_col, text_col)
    duplicate_ids = clusters.filter("NOT kept").select(col(id_col).alias("id"))
    keyed = docs.select(
        pack_row(), col(id_col).alias("id"), *text_key(id_col, text_col)
    )
    duplicate_keys = store(
        keyed.join(duplicate_ids, "id", "left_semi").select(TEXT_KEY).distinct()
    )
    dedup_window = Window.partitionBy(TEXT_KEY).orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduplicated = keyed.withColumn("repeat", row_number().over(dedup_window)).filter(
        "repeat = 1"
    )
    return unpack_row(join_on_text_key(deduplicated, duplicate_keys, "left_anti"))


class _SimilarityMatcher:
    """Similarity settings and the sketching, screening and verification steps run on executors."""

    def __init__(self, shingle_words: int, threshold: float):
        self.shingle_words = shingle_words
        self.threshold = threshold
        self.ratio = Fraction(threshold).limit_denominator(10**6)
        self.most_bits = odd_sketch.max_hamming_distance(threshold)

    def _reached(self, intersection_size, total_size):
        return self.ratio.denominator * intersection_size >= self.ratio.numerator * (
            total_size - intersection_size
        )

    def sketch_texts(self, ids, texts):
        sets = shingle_sets(texts, self.shingle_words)
        bands, sketches = odd_sketch.compute_sketches(sets, self.threshold)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return (
            ids,
            [len(shingles) for shingles in sets],
            digests,
            as_lists(bands),
            as_lists(sketches),
        )

    def confirm_pairs(self, ids, pivots, *texts):
        is_match = [
            bool(
                self._reached(
                    len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)
                )
            )
            for a, b in zip(*(shingle_sets(side, self.shingle_words) for side in texts))
        ]
        return ids.filter(is_match), pivots.filter(is_match)

    def _candidates(self, tile: pa.Table) -> np.ndarray:
        """Return a mask of cross-component pairs with similar sketches and no earlier shared band."""
        roots = tile["root"].to_numpy()
        blocks = tile["block"].to_numpy()
        left, right = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        hamming_distances = np.zeros((len(left), len(right)), np.uint16)
        for word in as_matrix(tile["sketch"]).view(np.uint64).T:
            hamming_distances += np.bitwise_count(word[left, None] ^ word[right])
        is_candidate = (hamming_distances <= self.most_bits) & (
            roots[left, None] != roots[right]
        )
        bands = as_matrix(tile["bands"])
        for earlier_band in bands.T[: np.argmax(bands[0] == tile["bucket"][0].as_py())]:
            is_candidate &= earlier_band[left, None] != earlier_band[right]
        pairs = np.zeros((len(roots), len(roots)), bool)
        pairs[np.ix_(left, right)] = is_candidate
        return pairs | pairs.T

    def screen_tile(self, tile: pa.Table):
        candidates = tile.filter(self._candidates(tile).any(axis=1))
        return [column.combine_chunks() for column in candidates.columns]

    def confirm_tile(self, tile: pa.Table):
        candidates = self._candidates(tile)
        sets = shingle_sets(tile["text"].combine_chunks(), self.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        starts = np.cumsum(sizes) - sizes
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        root_ids, component = np.unique(tile["root"].to_numpy(), return_inverse=True)
        roots = np.arange(len(root_ids))
        last_seen_row = np.full(len(unique_shingles), -1)
        for row in np.flatnonzero(sizes):
            disconnected = roots[component[:row]] != roots[component[row]]
            if len(
                other_rows := np.flatnonzero(
                    candidates[row, :row] & disconnected & (sizes[:row] > 0)
                )
            ):
                last_seen_row[shingle_ids[starts[row] : starts[row] + sizes[row]]] = row
                hits = (
                    last_seen_row[
                        shingle_ids[
                            concat_ranges(starts[other_rows], sizes[other_rows])
                        ]
                    ]
                    == row
                )
                intersection_sizes = np.add.reduceat(
                    hits, np.cumsum(sizes[other_rows]) - sizes[other_rows]
                )
                linked = component[
                    other_rows[
                        self._reached(
                            intersection_sizes, sizes[other_rows] + sizes[row]
                        )
                    ]
                ]
                roots = union_components(
                    roots, linked, np.full_like(linked, component[row])
                )
        return root_ids, root_ids[roots]


def _find_components(
    representatives: DataFrame,
    texts: DataFrame,
    matcher: _SimilarityMatcher,
    block_documents: int,
) -> DataFrame:
    """Return the `id` and component `root` of each linked representative."""
    entries = representatives.select("id", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.max("id").alias("last")
    )
    shared_buckets = store(buckets.filter("last > pivot").drop("last"))
    entries = store(
        skew_join(
            entries, shared_buckets, ["bucket"], "inner", unique="right"
        ).distinct()
    )

    candidate_ids = entries.select("id").distinct().hint("shuffle_hash")
    members = store(representatives.join(candidate_ids, "id", "left_semi").distinct())
    texts = store(texts.join(candidate_ids, "id", "left_semi").distinct())

    pairs = store(entries.filter("id != pivot").select("id", "pivot").distinct())
    word_indices = range(odd_sketch.SKETCH_BITS // 64)
    hamming_distance = sum(
        expr(f"bit_count(own[{i}] ^ other[{i}])") for i in word_indices
    )
    sketches = _join_pair_values(pairs, members.select("id", "sketch"))
    pairs = store(
        sketches.filter(hamming_distance <= matcher.most_bits).select("id", "pivot")
    )
    links = map_batches(
        _join_pair_values(pairs, texts), matcher.confirm_pairs, "id long, pivot long"
    )
    roots = connected_components(links)

    members = members.join(roots, "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
    candidates = store(
        map_groups(
            _build_tiles(entries, members, block_documents),
            TILE_KEY,
            matcher.screen_tile,
            TILE_SCHEMA,
        )
    )
    if candidates.isEmpty():
        return roots
    links = map_groups(
        candidates.join(texts, "id"),
        TILE_KEY,
        matcher.confirm_tile,
        "id long, root long",
    )
    return connected_components(links.union(roots))


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join each pair to the values for its `id` (as `own`) and its `pivot` (as `other`)."""
    with_pivot = skew_join(
        pairs, values.toDF("pivot", "other"), ["pivot"], "inner", unique="right"
    )
    return with_pivot.join(values.toDF("id", "own"), "id").select(
        "id", "pivot", "own", "other"
    )


def _build_tiles(
    entries: DataFrame, members: DataFrame, block_documents: int
) -> DataFrame:
    """Replicate the members of multi-component buckets once per block pair to compare.

    A bucket's largest component gets dedicated blocks, which are not compared with one another.
    The bucket's pivot is excluded because it has already been compared with every member.
    """
    entries = entries.filter("id != pivot").join(
        members.select("id", "root", "n_shingles"), "id"
    )
    load = greatest(lit(1 / block_documents), col("n_shingles") / BLOCK_SHINGLES)
    unresolved_buckets = store(
        entries.groupBy("bucket", "root")
        .agg(F.sum(load).alias("load"))
        .groupBy("bucket")
        .agg(
            max_by("root", "load").alias("largest"),
            ceil(F.max("load")).alias("inner_blocks"),
            ceil(F.sum("load") - F.max("load")).alias("outer_blocks"),
        )
        .filter("outer_blocks > 0")
    )
    in_largest = col("root") == col("largest")
    block = expr(
        "if(root = largest, outer_blocks + pmod(xxhash64(id), inner_blocks),"
        " pmod(xxhash64(id), outer_blocks))"
    )
    n_partners = col("outer_blocks") + when(in_largest, 0).otherwise(
        col("inner_blocks")
    )
    return (
        skew_join(entries, unresolved_buckets, ["bucket"], "inner", unique="right")
        .select("bucket", "id", block.alias("block"), n_partners.alias("partners"))
        .join(members, "id")
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*TILE_KEY, "block", "id", "root", "bands", "sketch")
    )
