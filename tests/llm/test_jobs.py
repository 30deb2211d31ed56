"""Tests for the corpus jobs and pipeline on sample data and edge cases."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import random_prose, with_conflicting_columns
from tests.support import assert_tables_equal, run_sql
from tillcast.llm import jobs, statements
from tillcast.llm.frames import read_table, store
from tillcast.sources.storage import small_table


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.warc_round_trip, statements.WARC_ROUND_TRIP_SQL),
        (jobs.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["archive", "near_duplicates"],
)
def test_jobs_match_reference_sql(spark, sample_dir, job, statement):
    assert_tables_equal(job(spark, sample_dir), run_sql(sample_dir, statement))


def test_embedding_groups_match_reference_sql(spark, sample_dir, tmp_path):
    original = np.stack(
        pq.read_table(f"{sample_dir}/embeddings.parquet")["embedding"].to_numpy()
    )
    perturbed = original[:200] + np.random.default_rng(0).normal(
        0, 0.06, original[:200].shape
    )
    vectors = pa.array(
        [*original.tolist(), *perturbed.tolist(), None], pa.list_(pa.float32())
    )
    table = pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = run_sql(tmp_path, statements.EMBEDDING_GROUPS_SQL)
    assert 40 < expected["kept"].to_pylist().count(False) < 190
    assert_tables_equal(jobs.embedding_groups(spark, str(tmp_path)), expected)


def test_repeated_passage_threshold_uses_bytes_not_words(spark, tmp_path):
    rng = random.Random(4)
    # Synthetic passages: one with 80 words in 399 bytes, the other with 40 words in 400 bytes.
    short_passage = " ".join("".join(rng.choices("abcdef", k=4)) for _ in range(80))
    long_passage = (
        " ".join("".join(rng.choices("abcdef", k=9)) for _ in range(40)) + "."
    )
    texts = [
        f"<{short_passage}>",
        f"[{short_passage}]",
        f"<{long_passage}>",
        f"[{long_passage}]",
    ]
    pq.write_table(
        pa.table({"doc_id": range(4), "text": texts}), tmp_path / "documents.parquet"
    )
    assert sorted(jobs.repeated_passages(spark, str(tmp_path)).collect()) == [
        (0, 401, 0, 0, sha256(texts[0].encode()).hexdigest()),
        (1, 401, 0, 0, sha256(texts[1].encode()).hexdigest()),
        (2, 402, 400, 1, sha256(b"<>").hexdigest()),
        (3, 402, 400, 1, sha256(b"[]").hexdigest()),
    ]


def test_classifiers_agree_with_held_out_labels(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.001", "sf0.01")
    labels_df = read_table(spark, data_dir, "labels")
    quality = jobs.quality_scores(spark, data_dir).join(labels_df, "doc_id").toPandas()
    assert quality.kept[quality.quality == 1].mean() > 0.99
    assert quality.kept[quality.quality == 0].mean() < 0.05
    held_out_df = jobs.toxicity_scores(spark, data_dir).where("held_out")
    toxicity = held_out_df.join(labels_df, "doc_id").toPandas()
    assert toxicity.predicted[toxicity.toxic == 1].mean() > 0.7
    assert toxicity.predicted[toxicity.toxic == 0].mean() < 0.03


def collect_stage_results(spark, docs, data_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    sample_df = read_table(spark, sample_dir, "documents")
    rng = random.Random(1)
    # The email address is fictitious.
    pii_text = f"{random_prose(rng, 200)} Write to kim.7@example.org today."
    long_text = random_prose(rng, 20_000)
    edge_cases = [
        (900, None),
        (901, ""),
        (902, pii_text),
        (902, pii_text),
        (903, f"{pii_text} Yours."),
    ]
    edge_cases += [
        (904, long_text),
        (None, random_prose(rng, 50)),
        (905, "BUY!! NOW!! " * 40),
    ]
    edge_cases = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in edge_cases
    ]
    docs = with_conflicting_columns(
        sample_df.union(small_table(spark, edge_cases, sample_df.schema))
    )
    raw, filtered, deduped, pseudonymized, mixed, encoded = collect_stage_results(
        spark, docs, sample_dir
    )

    def count_edge_case_ids(rows):
        return Counter(row.doc_id for row in rows if row.source is None)

    assert count_edge_case_ids(filtered) == Counter([902, 902, 903, 904, None]) and set(
        filtered
    ) < set(raw)
    assert count_edge_case_ids(deduped) == Counter([902, 904, None]) and set(
        deduped
    ) < set(filtered)
    assert Counter(row.doc_id for row in pseudonymized) == Counter(
        row.doc_id for row in deduped
    )
    assert all(
        "@example.org" not in row.text and row.n_chars == len(row.text)
        for row in pseudonymized
    )
    assert set(mixed) < set(pseudonymized) and max(Counter(mixed).values()) == 3
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (pseudonymized, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.05)
    assert Counter((row.doc_id, row.text) for row in encoded) == Counter(
        row[:2] for row in mixed
    )
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded)


def test_pipeline_handles_empty_input(spark, sample_dir, tmp_path):
    empty_table = pq.read_table(f"{sample_dir}/documents.parquet").slice(0, 0)
    pq.write_table(empty_table, tmp_path / "documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.collect()) == (
        ["doc_id", "ids", "n_tokens", "text"],
        [],
    )
