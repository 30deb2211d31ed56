"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Documents are upsampled or downsampled to meet the token constraints while minimising KL divergence
from the original corpus. Sampling rates are exponential in the Lagrange multipliers, which are
found by Newton's method on the convex dual, with one Spark aggregation per iteration.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import cycle, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    floor,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    when,
    xxhash64,
)

from tillcast.errors import TillcastError
from tillcast.llm.frames import (
    as_matrix,
    map_groups,
    store,
    text_or_empty,
    unpack_row,
    pack_row,
)
from tillcast.operators.skew import join_on
from tillcast.sources.storage import small_table

Source = str | None
Weights = Mapping[Source, float] | Sequence[float]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Capped because per-source statistics are collected to the driver and broadcast.
MAX_SOURCES = 100_000
MAX_STEPS = 200
TOLERANCE = 1e-9
# Multiplier that pins a whole source at the maximum number of copies, or at zero when negated.
SATURATION_LIMIT = 500.0
SIZE_CLASSES = 32
SAMPLING_BUCKETS = 1024


def compute_source_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, cap: float
) -> np.ndarray:
    """Allocate `total` by weight, redistributing any excess over `cap` times a source's size."""
    limits = cap * sizes.astype(float)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        remaining = total - limits[is_capped].sum()
        uncapped_weight = weights[~is_capped].sum()
        targets = np.where(
            is_capped, limits, remaining * weights / (uncapped_weight or 1)
        )
        if not (over_limit := targets > limits).any():
            return targets
        is_capped |= over_limit


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    means: Sequence[tuple[Column, float]] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add `size` (word count), `source_size`, `target`, `rate` and integer `copies` columns.

    `budget` times the corpus word count is allocated across sources by `weights`: either a mapping,
    where missing sources get zero weight, or a sequence cycled over the sources in code point
    order, nulls last. Each entry in `means` adds a constraint: a numeric column and its target
    word-weighted mean in the mix. Raises an error if the constraints are infeasible with rates up
    to `max_copies`.

    `copies` is the rate rounded up or down using a hash of the id and text, so each source's word
    count is close to its target and reruns are deterministic. A null source is treated as its own
    source, nulls in `means` count as 0, and texts that are null or have no words get no copies. Ids
    may be null or duplicated, and duplicate rows all count. Existing columns with the same names as
    the added ones are overwritten.
    """
    covariates = [
        coalesce(column.cast("double"), lit(0.0)) - mean for column, mean in means
    ]
    packed_df = docs.select(
        pack_row(),
        col(source_col).cast("string").alias("source"),
        regexp_count(text_or_empty(text_col), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        array(*covariates).cast("array<double>").alias("traits"),
        ((pmod(xxhash64(id_col, text_col), lit(1 << 40)) + 0.5) / (1 << 40)).alias(
            "draw"
        ),
    )
    doc_stats_df = store(packed_df.drop("row"))
    strata_df = store(
        doc_stats_df.groupBy("source", "traits").agg(F.sum("size").alias("size"))
    )

    totals = strata_df.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise TillcastError(
            f"cannot mix more than {MAX_SOURCES} sources; group them first"
        )
    totals.sort(key=lambda row: (row.source is None, row.source))
    sources = [row.source for row in totals]
    sizes = np.array([row[1] for row in totals], np.int64)
    weight_iter = (
        map(weights.get, sources) if isinstance(weights, Mapping) else cycle(weights)
    )
    source_weights = np.array(
        [weight or 0.0 for _, weight in zip(sources, weight_iter)]
    )
    targets = compute_source_targets(
        sizes, source_weights, budget * sizes.sum(), max_copies
    )

    def add_rates(
        df: DataFrame, intercepts: np.ndarray, coefs: np.ndarray
    ) -> DataFrame:
        sources_df = small_table(
            df.sparkSession,
            zip(sources, range(len(sources)), sizes, targets, intercepts),
            "source string, number int, source_size long, target double, level double",
        )
        log_rate = sum(
            (col("traits")[i] * coef for i, coef in enumerate(coefs)), col("level")
        )
        joined_df = join_on(
            df, broadcast(sources_df), ["source"], "inner", match_nulls=True
        )
        return joined_df.withColumn(
            "rate", least(exp(log_rate), lit(float(max_copies)))
        )

    solution = _solve_dual(
        strata_df, add_rates, targets, max_copies * sizes, len(means)
    )
    cutoffs_df = _compute_rounding_cutoffs(add_rates(doc_stats_df, *solution))
    plan_df = add_rates(packed_df, *solution).join(
        broadcast(cutoffs_df), "number", "left"
    )
    rounds_up = (_fractional_rate() > 0) & (
        _sampling_bucket() < col("cuts")[_size_class()]
    )
    copies = floor("rate") + when(rounds_up, 1).otherwise(0)
    return unpack_row(
        plan_df,
        **{name: col(name) for name in ("size", "source_size", "target", "rate")},
        copies=when(col("size") > 0, copies).otherwise(0),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    means: Sequence[tuple[Column, float]] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each input row unchanged, repeated by the number of copies `plan_mix` assigns it."""
    covariate_cols = [f"trait_{i}" for i in range(len(means))]
    input_df = docs.select(
        pack_row(), id_col, text_col, source_col, *(column for column, _ in means)
    )
    plan_df = plan_mix(
        input_df.toDF("original", "doc_id", "text", "source", *covariate_cols),
        weights,
        budget,
        max_copies,
        [(col(name), mean) for name, (_, mean) in zip(covariate_cols, means)],
    )
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return unpack_row(plan_df.select(col("original").alias("row"), repeats))


def _solve_dual(
    strata_df: DataFrame,
    add_rates: Callable[[DataFrame, np.ndarray, np.ndarray], DataFrame],
    targets: np.ndarray,
    limits: np.ndarray,
    n_covariates: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for the source and covariate Lagrange multipliers using damped Newton steps.

    Sources are disjoint, so their block of the Hessian is diagonal and is eliminated first.
    """
    free = (targets > 0) & (targets < limits)
    intercepts = np.where(
        free, 0.0, np.where(targets > 0, SATURATION_LIMIT, -SATURATION_LIMIT)
    )
    coefs = np.zeros(n_covariates)
    if not targets.any():
        return intercepts, coefs
    words = col("size") * col("rate")
    covariates = [col("traits")[i] for i in range(n_covariates)]
    moments = {
        "taken": [F.sum(words)],
        "first": [F.sum(words * covariate) for covariate in covariates],
        "second": [F.sum(words * a * b) for a, b in product(covariates, covariates)],
        "reach": [F.max(F.abs(covariate)) for covariate in covariates],
    }
    aggs = [
        array(*exprs).cast("array<double>").alias(name)
        for name, exprs in moments.items()
    ]
    for _ in range(MAX_STEPS):
        stats = (
            add_rates(strata_df, intercepts, coefs)
            .groupBy("number")
            .agg(*aggs)
            .toArrow()
            .sort_by("number")
        )
        totals, first, second, max_abs = (as_matrix(stats[name]) for name in moments)
        imbalance = first.sum(axis=0)
        totals = totals[free, 0]
        first = first[free]
        excess = totals - targets[free]
        residuals = np.append(excess / targets[free], imbalance / targets.sum())
        if np.abs(residuals).max(initial=0) <= TOLERANCE:
            return intercepts, coefs
        schur = (
            second[free].sum(axis=0).reshape(n_covariates, n_covariates)
            - first.T / totals @ first
        )
        coef_step = np.linalg.lstsq(schur, first.T @ (excess / totals) - imbalance)[0]
        intercept_step = -(excess + first @ coef_step) / totals
        # `step_norm` bounds the change in any exponent, so the damped step decreases the dual.
        step_norm = np.abs(intercept_step).max(initial=0) + np.abs(
            coef_step
        ) @ max_abs.max(axis=0)
        if not 0 < step_norm < np.inf:
            break
        intercepts[free] += np.log1p(step_norm) / step_norm * intercept_step
        coefs += np.log1p(step_norm) / step_norm * coef_step
    raise TillcastError(
        "no rates meet all constraints of the mix; loosen them or allow more copies"
    )


def _fractional_rate() -> Column:
    return col("rate") - floor("rate")


def _size_class() -> Column:
    return length(F.bin("size")) - 1


def _sampling_bucket() -> Column:
    """Bucket the Pareto sampling rank so that P(lower half) equals the fractional rate."""
    numerator = col("draw") * (1 - _fractional_rate())
    denominator = (1 - col("draw")) * _fractional_rate()
    return floor(SAMPLING_BUCKETS * numerator / (numerator + denominator))


def _compute_rounding_cutoffs(rates_df: DataFrame) -> DataFrame:
    """Compute the bucket below which rates are rounded up, per source and size class.

    Size classes are processed from largest to smallest, each offsetting the accumulated error.
    """
    buckets_df = (
        rates_df.filter((col("size") > 0) & (_fractional_rate() > 0))
        .groupBy(
            "number",
            _size_class().alias("size_class"),
            _sampling_bucket().alias("bucket"),
        )
        .agg(
            F.sum("size").alias("words"),
            F.sum((col("size") * _fractional_rate()).cast("decimal(28, 6)"))
            .cast("double")
            .alias("due"),
        )
    )

    def compute_cutoffs(group: pa.Table):
        source_ids, classes, buckets, words, expected = map(
            np.asarray, group.sort_by("bucket").columns
        )
        cutoffs = np.zeros(SIZE_CLASSES, np.int32)
        carry = 0.0
        for size_class in np.unique(classes)[::-1]:
            in_class = classes == size_class
            is_shorter = classes < size_class
            residuals = (
                carry
                + expected[in_class].sum()
                - np.append(0, np.cumsum(words[in_class]))
            )
            remaining = residuals + expected[is_shorter].sum()
            irreducible_error = np.abs(
                remaining - remaining.clip(0, words[is_shorter].sum())
            ).round()
            best = np.lexsort((np.abs(residuals), irreducible_error))[0]
            cutoffs[size_class], carry = (
                np.append(0, buckets[in_class] + 1)[best],
                residuals[best],
            )
        return source_ids[:1], [cutoffs]

    return store(
        map_groups(
            buckets_df, ["number"], compute_cutoffs, "number int, cuts array<int>"
        )
    )
