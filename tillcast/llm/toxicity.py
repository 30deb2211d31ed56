"""Toxicity scoring by the per-word likelihood ratio of a toxic and a non-toxic language model.

The vocabulary consists of the most frequent words plus *cues*: discriminative words and stems that
are far more common in one class. Each word maps to the strongest cue among itself and its stems,
so that rare forms share counts. Words with no match map to the out-of-vocabulary symbol.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tillcast.llm import kneser_ney
from tillcast.llm.arrays import fit_logistic, run_starts, sigmoid
from tillcast.llm.frames import (
    limit_arrow_batch_size,
    map_batches,
    store,
    unpack_row,
    pack_row,
)
from tillcast.llm.words import shingle_sets, split_on_whitespace

MAX_EXAMPLES = 100_000
FREQUENT_WORDS = 300
MAX_CUES = 4_000
STEM_LENGTHS = (6, 5, 4)
# Minimum G statistic for a frequency difference between the classes to be significant.
MIN_G_STATISTIC = 15.0
# A cue must be at least this many times as frequent in one class as in the other.
CUE_RATIO = 6.0
# Cap on the effective sample size, since style varies between texts regardless of their length.
MAX_EVIDENCE_WORDS = 500
RIDGE = 0.1
# Reserved context ids: the start of a text, and any word outside the frequent words.
START, INFREQUENT = 0, 1


@dataclass(frozen=True)
class SymbolVocabulary:
    """The `frequent` words followed by the cues, strongest first. Symbol 0 is out-of-vocabulary."""

    units: pa.Array
    frequent: int

    @property
    def shape(self) -> tuple[int, int]:
        """The number of contexts and the number of symbols."""
        return self.frequent + 2, len(self.units) + 1

    def bigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's flat index in the context-by-symbol table, and its text index."""
        forms, word_ids, text_indices = _extract_word_forms(texts)
        vocab_indices = pc.min_element_wise(
            *(pc.index_in(form, self.units) for form in forms)
        )
        symbols = vocab_indices.fill_null(-1).to_numpy()[word_ids].astype(np.int64) + 1
        previous = np.roll(symbols, 1)
        contexts = np.where(
            previous <= self.frequent, previous + INFREQUENT, INFREQUENT
        )
        contexts[run_starts(text_indices)] = START
        return contexts * self.shape[1] + symbols, text_indices


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class log-likelihoods (non-toxic first) and the calibration from their ratio to a score.

    `neutral_ratio` is the baseline for wording common to both classes. Only the excess is evidence.
    """

    symbols: SymbolVocabulary
    log_likelihoods: np.ndarray
    neutral_ratio: float
    calibration: tuple[float, float] = (0.0, 0.0)

    def per_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's word count and its mean non-toxic and toxic log-likelihoods."""
        bigram_ids, text_indices = self.symbols.bigrams(texts)
        n_words = np.bincount(text_indices, minlength=len(texts))
        sums = (
            np.bincount(text_indices, table.ravel()[bigram_ids], len(texts))
            for table in self.log_likelihoods
        )
        return n_words, *(total / np.maximum(n_words, 1) for total in sums)


def _calibration_features(excess_ratio: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the calibration features, scaling up longer texts because their mean is less noisy."""
    confidence = np.sqrt(n_words / (1 + n_words / MAX_EVIDENCE_WORDS))
    return np.column_stack(
        [np.arcsinh(excess_ratio.clip(0) * confidence), np.ones(len(n_words))]
    )


def _extract_word_forms(
    texts: pa.Array,
) -> tuple[list[pa.Array], np.ndarray, np.ndarray]:
    """Tokenize with `split_on_whitespace`, then lowercase, strip punctuation and add stems."""
    unique_words, word_ids, text_indices = split_on_whitespace(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(unique_words), r"[\pP\pS\pZ\pC]+", ""
    )
    stems = (
        pc.utf8_replace_slice(normalized, length, 1 << 40, "-")
        for length in STEM_LENGTHS
    )
    non_empty = (pc.binary_length(normalized).to_numpy() > 0)[word_ids]
    return [normalized, *stems], word_ids[non_empty], text_indices[non_empty]


def _first_occurrences_per_text(
    items: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the index of the first occurrence of each (text, item) pair."""
    return np.unique(text_indices << 32 | items, return_index=True)[1]


def _count_per_class(items: np.ndarray, labels: np.ndarray, n_items: int) -> np.ndarray:
    """Count item occurrences per label, as an array of shape (2, `n_items`)."""
    return np.bincount(
        (labels * n_items + items).ravel(), minlength=2 * n_items
    ).reshape(2, n_items)


def _g_statistic(class_sizes: dict[int, int]) -> Column:
    """Return the G statistic of `uses_0` and `uses_1`; 0 if the rate ratio is below `CUE_RATIO`."""
    rates = [
        col(f"uses_{label}") / max(class_sizes.get(label, 0), 1) for label in (0, 1)
    ]
    pooled_rate = (col("uses_0") + col("uses_1")) / max(sum(class_sizes.values()), 1)
    terms = (
        when(rate > 0, col(f"uses_{label}") * log(rate / pooled_rate)).otherwise(0)
        for label, rate in enumerate(rates)
    )
    return when(
        greatest(*rates) >= CUE_RATIO * least(*rates), 2 * sum(terms)
    ).otherwise(0)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return a sample of labelled texts, with most near-duplicates removed, and its class sizes."""
    sample_window = Window.partitionBy("label").orderBy(xxhash64("id"), "id")
    labels = store(labels.dropna().groupBy("id").agg(F.max("label").alias("label")))
    class_sizes = dict(labels.groupBy("label").count().collect())
    class_size = array(*(lit(class_sizes.get(label, 1)) for label in (0, 1)))[
        col("label")
    ]
    downsampled = labels.filter(
        pmod(xxhash64("id", "label"), class_size) < max_examples
    )
    sample = downsampled.withColumn("place", row_number().over(sample_window)).filter(
        f"place <= {max_examples}"
    )

    def compute_minhash(ids, texts, labels):
        return (
            ids,
            [shingles[:1].tobytes() for shingles in shingle_sets(texts, 5)],
            labels,
        )

    labelled = texts.join(broadcast(sample.drop("place")), "id")
    minhashes = map_batches(
        labelled, compute_minhash, "id string, mark binary, label int"
    )
    deduplicated = store(
        minhashes.groupBy("mark", "label").agg(F.min("id").alias("id")).drop("mark")
    )
    examples = texts.join(broadcast(deduplicated), "id").select("text", "label")
    return examples, dict(deduplicated.groupBy("label").count().collect())


def _choose_symbols(
    examples: DataFrame, frequent_words: int, max_cues: int
) -> SymbolVocabulary:
    """Build the vocabulary. Within a text, a word counts once and a stem once per word form."""

    def count_units(texts, labels):
        forms, word_ids, text_indices = _extract_word_forms(texts)
        units = pa.concat_arrays(forms).dictionary_encode()
        unit_ids = units.indices.to_numpy().reshape(len(forms), -1)
        first_indices = _first_occurrences_per_text(unit_ids[0, word_ids], text_indices)
        labels = labels.to_numpy()[text_indices[first_indices]]
        n_units = len(units.dictionary)
        return units.dictionary, *_count_per_class(
            unit_ids[:, word_ids[first_indices]], labels, n_units
        )

    batch_counts = map_batches(
        examples, count_units, "unit string, uses_0 long, uses_1 long"
    )
    unit_counts = store(batch_counts.groupBy("unit").sum().toDF(*batch_counts.columns))
    word_counts = unit_counts.filter(~col("unit").endswith("-"))
    class_sizes = {
        label: total or 1
        for label, total in enumerate(word_counts.groupBy().sum().first())
    }
    g_stat = _g_statistic(class_sizes)
    neutral_words = word_counts.filter(g_stat < MIN_G_STATISTIC).orderBy(
        expr("-uses_0 - uses_1"), "unit"
    )
    cues = unit_counts.filter(g_stat >= MIN_G_STATISTIC).orderBy(-g_stat, "unit")

    def smoothed_rate_ratio(cue) -> float:
        rates = [
            cue[f"uses_{label}"] / class_sizes[label] + 1 / sum(class_sizes.values())
            for label in class_sizes
        ]
        return min(rates) / max(rates)

    frequent_rows = neutral_words.limit(frequent_words).collect()
    vocab_rows = frequent_rows + sorted(
        cues.limit(max_cues).collect(), key=smoothed_rate_ratio
    )
    return SymbolVocabulary(
        pa.array([row.unit for row in vocab_rows], pa.string()), len(frequent_rows)
    )


def _fit_language_models(
    examples: DataFrame, class_sizes: dict[int, int], symbols: SymbolVocabulary
) -> ToxicityModel:
    def count_bigrams(texts, labels):
        bigram_ids, text_indices = symbols.bigrams(texts)
        bigram_ids = pa.array(bigram_ids).dictionary_encode()
        codes = bigram_ids.indices.to_numpy()
        labels = labels.to_numpy()[text_indices]
        first_indices = _first_occurrences_per_text(codes, text_indices)
        n_bigrams = len(bigram_ids.dictionary)
        doc_freqs = _count_per_class(
            codes[first_indices], labels[first_indices], n_bigrams
        )
        return (
            bigram_ids.dictionary,
            *_count_per_class(codes, labels, n_bigrams),
            *doc_freqs,
        )

    batch_counts = map_batches(
        examples,
        count_bigrams,
        "cell long, count_0 long, count_1 long, uses_0 long, uses_1 long",
    )
    totals = (
        batch_counts.groupBy("cell")
        .sum(*batch_counts.columns[1:])
        .toDF(*batch_counts.columns)
    )
    bigram_stats = totals.select(
        "cell", "count_0", "count_1", _g_statistic(class_sizes) < MIN_G_STATISTIC
    ).toArrow()
    bigram_ids, non_toxic, toxic, is_neutral = map(np.asarray, bigram_stats.columns)
    counts = np.zeros((2, *symbols.shape))
    is_shared = np.ones(symbols.shape, bool)
    (
        counts[0].flat[bigram_ids],
        counts[1].flat[bigram_ids],
        is_shared.flat[bigram_ids],
    ) = (non_toxic, toxic, is_neutral)
    is_shared[:, symbols.frequent + 1 :] = False
    log_probs = kneser_ney.log_likelihoods(counts, is_shared)
    neutral_counts = counts.sum(axis=0) * is_shared
    neutral_ratio = (neutral_counts * (log_probs[1] - log_probs[0])).sum() / max(
        neutral_counts.sum(), 1
    )
    return ToxicityModel(symbols, log_probs, neutral_ratio)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    frequent_words: int = FREQUENT_WORDS,
    max_cues: int = MAX_CUES,
) -> ToxicityModel:
    """Fit both models on the full text of at most `max_examples` labelled documents per class.

    A label above 0 means toxic. Null labels and ids are ignored, and conflicting labels resolve to
    toxic. If either class has no examples, all texts get roughly the same score. Model size scales
    with `frequent_words` times `max_cues`, independent of corpus size.
    """
    join_key = col(id_col).cast("string").alias("id")
    examples, class_sizes = _sample_examples(
        docs.select(join_key, col(text_col).alias("text")),
        labels.select(
            join_key, (col(label_col).cast("int") > 0).cast("int").alias("label")
        ),
        max_examples,
    )
    symbols = _choose_symbols(examples, frequent_words, max_cues)
    model = _fit_language_models(examples, class_sizes, symbols)

    def compute_log_ratios(texts, labels):
        n_words, non_toxic, toxic = model.per_word(texts)
        return toxic - non_toxic, n_words, labels

    ratios_df = map_batches(
        examples, compute_log_ratios, "ratio double, n_words long, label int"
    )
    ratios, n_words, is_toxic = map(
        np.asarray, ratios_df.limit(2 * max_examples).toArrow().columns
    )
    calibration = fit_logistic(
        _calibration_features(ratios - model.neutral_ratio, n_words), is_toxic, RIDGE
    )
    return replace(model, calibration=tuple(calibration.round(9)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add each text's mean log-likelihoods, `if_ordinary` and `if_toxic`, and a `score` in [0, 1].

    Null texts and texts without words provide no evidence and get the same score as neutral text.
    The score depends only on the text, so duplicate rows score the same. Existing columns with
    these names are overwritten.
    """
    output_cols = ["if_ordinary", "if_toxic", "score"]

    @arrow_udf(", ".join(f"{name} double" for name in output_cols))
    def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for n_words, non_toxic, toxic in map(model.per_word, batches):
            features = _calibration_features(
                toxic - non_toxic - model.neutral_ratio, n_words
            )
            scores = sigmoid(features @ model.calibration)
            yield pa.StructArray.from_arrays([non_toxic, toxic, scores], output_cols)

    limit_arrow_batch_size(docs.sparkSession)
    scored = docs.select(pack_row(), toxicity_udf(text_col).alias("found"))
    return unpack_row(scored, **{name: col("found")[name] for name in output_cols})
