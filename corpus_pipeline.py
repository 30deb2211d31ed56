"""Five-stage pipeline that converts raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns, regardless of name. Empty input produces empty output.

    python corpus_pipeline.py CORPUS OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit, struct

from tillcast.llm import bpe
from tillcast.llm.frames import read_table, materialize_and_clean_up, unpack_row
from tillcast.llm.jobs import (
    SOURCE_WEIGHTS,
    load_corpus_vocabulary,
    get_surrogate_secret,
)
from tillcast.llm.minhash import drop_near_duplicates
from tillcast.llm.mixing import mix_sources
from tillcast.llm.quality import drop_low_quality
from tillcast.llm.surrogates import replace_pii
from tillcast.session import build_session
from tillcast.sources.storage import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the weakly supervised classifier rejects, including null or empty text."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on five-word shingles (Jaccard >= 0.8), keeping the smallest id in each group.

    Rows with the same id and text collapse to one. Rows with a null id are never grouped.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and adjust `n_chars` by the change in text length.

    No rows are dropped. Null texts and texts without PII are unchanged.
    """
    packed_row = struct("*").withField("text", lit("")).alias("row")
    input_df = docs.select(
        packed_row, "doc_id", "text", length("text").alias("given_length")
    )
    outputs = {"text": col("text")}
    if "n_chars" in docs.columns:
        outputs["n_chars"] = expr(
            "row.n_chars + coalesce(length(text) - given_length, 0)"
        )
    return unpack_row(replace_pii(input_df, get_surrogate_secret(spark)), **outputs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times to match the source weights 5, 2, 1, 5, ...

    Copies keep their document id. Null counts as a separate source, and texts without words are
    dropped.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids`, `n_tokens` and the decoded `text` for each input row.

    Duplicate rows are preserved. Null text is treated as an empty string.
    """
    vocabulary = load_corpus_vocabulary()
    encoded_df = bpe.encode(docs, vocabulary)
    with_counts_df = encoded_df.selectExpr(
        "*", "bigint(size(ids)) AS n_tokens", "ids AS to_decode"
    )
    return bpe.decode(with_counts_df, vocabulary, "to_decode")


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, stage, spark, docs, sf_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="From raw documents to token ids.")
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the table training_tokens")
    args = parser.parse_args()
    tokens_df = run(build_session("tillcast corpus pipeline"), args.corpus)
    write_table(tokens_df, f"{args.output}/training_tokens")


if __name__ == "__main__":
    main()
