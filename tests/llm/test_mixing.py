"""Tests for source targets, reweighted sampling rates and rounding rates to copy counts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows
from tillcast.errors import TillcastError
from tillcast.llm.mixing import mix_sources, plan_mix, compute_source_targets
from tillcast.sources.storage import small_table

SCHEMA = "doc_id long, text string, source string, lang string"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    sources = rng.choices(["Z", "a", "é", "b", None], [1, 30, 10, 8, 6], k=1500)
    rows = [
        (
            doc_id,
            "w " * round(rng.lognormvariate(3, 1)),
            source,
            rng.choice(["en", "en", "de", None]),
        )
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (None, "no\xa0id", "a", None),
        (2000, None, "a", None),
        (2001, " \n", "empty", None),
    ]
    edge_cases += [(2002, "w\t" * 5000, "a", "en"), rows[0], rows[0]]
    return with_conflicting_columns(small_table(spark, rows + edge_cases, SCHEMA))


def test_excess_is_redistributed_until_no_source_exceeds_cap():
    targets = compute_source_targets(
        np.array([10, 100, 890, 0]), np.array([5.0, 2.0, 1.0, 5.0]), 1000, 3
    )
    assert list(targets) == [30, 300, 670, 0]


def test_plan_approximates_source_targets_regardless_of_partitioning(corpus):
    columns = ["doc_id", "source", "size", "source_size", "target", "rate", "copies"]
    plan_df = plan_mix(corpus, (5, 2, 1)).select(columns)
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        plan_mix(corpus.repartition(7), (5, 2, 1)).select(columns)
    )

    plan_pdf = plan_df.fillna("null", ["source"]).toPandas()
    plan_pdf["taken"] = plan_pdf["size"] * plan_pdf.copies
    source_stats = plan_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max", "rate": "max"}
    )
    unit_target = (plan_pdf["size"].sum() - 3 * source_stats["size"]["Z"]) / 6
    expected = {
        "Z": 3 * source_stats["size"]["Z"],
        "a": 2 * unit_target,
        "b": unit_target,
        "empty": 0,
        "é": 2 * unit_target,
    }
    assert source_stats.target.to_dict() == pytest.approx(
        expected | {"null": unit_target}
    )
    np.testing.assert_allclose(
        source_stats.rate * source_stats["size"], source_stats.target, 1e-8
    )
    np.testing.assert_allclose(source_stats.taken, source_stats.target, 0.002)
    non_empty_pdf = plan_pdf[plan_pdf["size"] > 0]
    assert (
        abs(non_empty_pdf.copies - non_empty_pdf.rate) < 1
    ).all() and plan_pdf.copies.max() == 3
    assert not plan_pdf.copies[plan_pdf["size"] == 0].any()


def test_mean_constraint_reweights_all_sources_by_same_ratio(corpus):
    is_german = col("lang") == "de"
    plan_df = plan_mix(corpus, {"a": 1, "b": 1}, budget=0.3, means=[(is_german, 0.5)])
    strata_df = plan_df.groupBy("source", is_german.eqNullSafe(True)).agg(
        expr("sum(size * rate)"), F.max("rate")
    )
    word_counts, rates = (
        {row[:2]: row[i] for row in strata_df.collect()} for i in (2, 3)
    )
    half_total = sum(word_counts.values()) / 2
    assert word_counts["a", True] + word_counts["a", False] == pytest.approx(half_total)
    assert word_counts["a", True] + word_counts["b", True] == pytest.approx(half_total)
    assert rates["a", True] / rates["a", False] == pytest.approx(
        rates["b", True] / rates["b", False]
    )


def test_rejects_infeasible_constraints(corpus):
    with pytest.raises(TillcastError, match="no rates meet"):
        plan_mix(corpus, {"a": 1}, budget=0.1, means=[(col("source") == "b", 0.5)])


def test_mix_replicates_rows_unchanged(corpus):
    mixed_df = mix_sources(corpus, (5, 2, 1))
    planned_copies_df = plan_mix(corpus, (5, 2, 1)).groupBy("doc_id").sum("copies")
    assert mixed_df.columns == corpus.columns and set(mixed_df.collect()) <= set(
        corpus.collect()
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        dict(planned_copies_df.collect())
    )


def test_handles_empty_input(corpus):
    assert plan_mix(corpus.limit(0), (5, 2, 1)).collect() == []
