"""Jobs that run each corpus operator on a directory of tables and return a compact report."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2, size

from tillcast.errors import MissingInputError
from tillcast.llm import bpe, capture_index, vantage, warc
from tillcast.llm.embedding_dedup import find_embedding_duplicates
from tillcast.llm.frames import read_table
from tillcast.llm.minhash import near_duplicates
from tillcast.llm.mixing import plan_mix
from tillcast.llm.quality import fit_quality, score_quality
from tillcast.llm.repeats import remove_repeats
from tillcast.llm.surrogates import replace_pii
from tillcast.llm.toxicity import fit_toxicity, score_toxicity
from tillcast.llm.vocabulary import Vocabulary, load_vocabulary
from tillcast.sources.storage import output_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
SECRET_SETTING = "spark.tillcast.surrogateSecret"
SOURCE_WEIGHTS = (5, 2, 1)


def load_corpus_vocabulary(tokenizer: str | None = None) -> Vocabulary:
    """Load the vocabulary from the `tokenizer` file, defaulting to the one in `$TOKENIZER_DIR`."""
    if not tokenizer and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            f"name a tokenizer file, or set TOKENIZER_DIR to find {TOKENIZER_FILE}"
        )
    return load_vocabulary(
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def get_surrogate_secret(spark: SparkSession) -> str | None:
    """Return the session's secret for generating PII surrogates, or None if it is not set."""
    return spark.conf.get(SECRET_SETTING, None)


def warc_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive and index all pages, then look up every URL and report the records found."""
    archive_dir = f"{output_folder(spark, output_dir)}/archive"
    captures = warc.write_archives(read_table(spark, input_dir, "pages"), archive_dir)
    capture_index.build_index(captures, archive_dir)
    matches = capture_index.find_captures(captures.select("url"), archive_dir)
    return warc.read_records(matches, archive_dir).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
    )


def repeated_passages(
    spark: SparkSession, input_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Remove repeated passages; report each document's bytes removed and remaining text digest."""
    return remove_repeats(
        read_table(spark, input_dir, "documents"), min_bytes
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    vocabulary = load_corpus_vocabulary(tokenizer)
    encoded = bpe.encode(
        read_table(spark, input_dir, "documents"), vocabulary
    ).selectExpr(
        "*",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
    )
    decoded = bpe.decode(encoded, vocabulary)
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def quality_scores(
    spark: SparkSession, input_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score each document's probability of being high-quality prose with an unsupervised model."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return score_quality(docs, fit_quality(docs), threshold).drop("text")


def toxicity_scores(
    spark: SparkSession, input_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's probability of being toxic, holding out a quarter of the labels."""
    held_out = expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, input_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        "if_ordinary",
        "if_toxic",
    )


def source_mix(
    spark: SparkSession, input_dir: str, budget: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Report the words sampled per document for a mix with source weights cycling 5, 2, 1."""
    plan = plan_mix(
        read_table(spark, input_dir, "documents"), SOURCE_WEIGHTS, budget, max_copies
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def nearest_neighbours(
    spark: SparkSession,
    input_dir: str,
    k: int = 10,
    relaxation: float = vantage.RELAXATION,
) -> DataFrame:
    """Find the `k` nearest other embeddings for each embedding whose id is divisible by 100."""
    vectors = read_table(spark, input_dir, "embeddings")
    queries = vectors.filter("vec_id % 100 = 0")
    return vantage.search(vantage.build_index(vectors), queries, k, relaxation)


def near_duplicate_groups(
    spark: SparkSession, input_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Report each document's near-duplicate cluster and whether the document is kept."""
    return near_duplicates(
        read_table(spark, input_dir, "documents"), shingle_words, threshold
    )


def pii_surrogates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and report the entity types replaced."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    replaced = replace_pii(docs, get_surrogate_secret(spark))
    return replaced.withColumn("n_replaced", size("replaced").cast("long"))


def embedding_groups(
    spark: SparkSession, input_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Report each embedding's near-duplicate count, its cluster and whether it is kept."""
    return find_embedding_duplicates(
        read_table(spark, input_dir, "embeddings"), threshold
    )
