"""Inputs to the quality classifier: labelling function votes and hashed word-shape features."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.arrays import run_starts, splitmix64
from tillcast.llm.frames import flatten_bytes
from tillcast.llm.words import split_on_whitespace

GOOD, ABSTAIN, JUNK = 1, 0, -1

# The most common function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that it for was on with as be by at this from are "
    "der die und den von zu das mit sich des auf für ist im nicht ein eine "
    "de la le et les en un du une que est pour qui dans par sur "
    "el y los se del las por con no una su para es"
).split()

# Bit flags for character classes. Unlisted characters are treated as letters.
LETTER, DIGIT, STOP, PUNCTUATION, SHOUT, SYMBOL, SEPARATOR = (
    1 << bit for bit in range(7)
)
CHARACTER_CLASSES = {
    DIGIT: b"0123456789",
    STOP: b".",
    PUNCTUATION: b",;:'\"()-",
    SHOUT: b"!?",
    SYMBOL: b"#$%&*+=@^_`~" + bytes(range(32)),
    SEPARATOR: b"|/\\<>[]{}",
}
KIND_OF_BYTE = np.array(
    [
        next(
            (kind for kind, chars in CHARACTER_CLASSES.items() if byte in chars), LETTER
        )
        for byte in range(256)
    ],
    np.uint8,
)
# Added to the word count when normalising, to shrink the features of short texts towards zero.
SMOOTHING_WORDS = 3


class LabellingFunction(NamedTuple):
    """Votes junk or good when its metric reaches that threshold, and abstains in between."""

    junk: float
    good: float
    min_words: int


# Each metric is a fraction of the text's words.
LABELLING_FUNCTIONS = {
    "plain": LabellingFunction(junk=0.6, good=0.8, min_words=10),
    "capitals": LabellingFunction(junk=0.5, good=0.2, min_words=4),
    "symbols": LabellingFunction(junk=0.25, good=0.1, min_words=4),
    "letterless": LabellingFunction(junk=0.35, good=0.2, min_words=10),
    "stuttered": LabellingFunction(junk=0.3, good=0.1, min_words=6),
    "repeated_phrases": LabellingFunction(junk=0.5, good=0.25, min_words=10),
    "repeated_words": LabellingFunction(junk=0.92, good=0.6, min_words=20),
    "sentence_ends": LabellingFunction(junk=0.002, good=0.02, min_words=50),
    "function_words": LabellingFunction(junk=0.01, good=0.08, min_words=50),
}


class TextSignals:
    """Word-level flags and shapes for a batch of texts."""

    def __init__(self, texts: pa.Array):
        vocab, word_ids, self._owners = split_on_whitespace(texts)
        self.n_words = np.bincount(self._owners, minlength=len(texts))

        data, bounds = flatten_bytes(vocab)
        classes = KIND_OF_BYTE[data]
        class_mask = np.bitwise_or.reduceat(classes, bounds[:-1])
        n_nonletters = np.add.reduceat(classes != LETTER, bounds[:-1])
        last_class = classes[bounds[1:] - 1]
        vocab_flags = {
            "plain": (class_mask & LETTER > 0)
            & (class_mask & (DIGIT | SYMBOL | SEPARATOR) == 0)
            & (n_nonletters < 2),
            "capitals": np.asarray(pc.utf8_is_upper(vocab))
            & (np.diff(bounds) - n_nonletters > 2),
            "symbols": class_mask & (SYMBOL | SEPARATOR) > 0,
            "letterless": class_mask & LETTER == 0,
            "sentence_ends": (last_class & (STOP | SHOUT) > 0) & (n_nonletters < 2),
            "function_words": np.asarray(pc.is_in(vocab, pa.array(FUNCTION_WORDS))),
        }
        shapes = class_mask.astype(np.uint64) << 2 | np.minimum(n_nonletters, 3).astype(
            np.uint64
        )
        for flag in vocab_flags.values():
            shapes = shapes << 1 | flag

        # Token hashes are equal only for the same word in the same text.
        tokens = splitmix64(
            self._owners.astype(np.uint64) << 32 | word_ids.astype(np.uint64)
        )
        trigrams = (
            splitmix64(splitmix64(self._behind(tokens, 2)) + self._behind(tokens, 1))
            + tokens
        )
        repeat_flags = {
            "stuttered": ~run_starts(tokens),
            "repeated_phrases": _flag_duplicates(trigrams),
            "repeated_words": _flag_duplicates(tokens),
        }
        is_run_start = ~repeat_flags["stuttered"]
        self._flags = {
            name: flag[word_ids] & is_run_start for name, flag in vocab_flags.items()
        } | repeat_flags
        self._shapes = shapes[word_ids]

    def _behind(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Lag `values` by `offset` words within each text, padding with 0."""
        lagged = np.zeros_like(values)
        lagged[offset:] = values[:-offset] * (
            self._owners[offset:] == self._owners[:-offset]
        )
        return lagged

    def votes(self) -> np.ndarray:
        """Return each labelling function's vote on each text."""
        votes = np.empty((len(self.n_words), len(LABELLING_FUNCTIONS)), np.int8)
        for column, (name, (junk, good, min_words)) in zip(
            votes.T, LABELLING_FUNCTIONS.items()
        ):
            n_flagged = np.bincount(
                self._owners[self._flags[name]], minlength=len(column)
            )
            score = (n_flagged / np.maximum(self.n_words, 1) - junk) / (good - junk)
            conditions = [self.n_words < min_words, score >= 1, score <= 0]
            column[:] = np.select(conditions, [ABSTAIN, GOOD, JUNK], ABSTAIN)
        return votes

    def features(self, n_buckets: int) -> np.ndarray:
        """Return hashed frequencies of word shapes, shape bigrams and repetition types per text."""
        bigrams = (
            splitmix64(self._behind(self._shapes, 1) + np.uint64(1)) + self._shapes
        )
        repeat_types = self._flags["stuttered"] + 2 * self._flags[
            "repeated_phrases"
        ].astype(np.uint64)
        counts = np.zeros(len(self.n_words) * n_buckets)
        for feature in (self._shapes, bigrams, ~repeat_types):
            indices = self._owners * n_buckets + (
                splitmix64(feature) % n_buckets
            ).astype(np.int64)
            counts += np.bincount(indices, minlength=len(counts))
        return counts.reshape(-1, n_buckets) / (self.n_words + SMOOTHING_WORDS)[:, None]


def _flag_duplicates(hashes: np.ndarray) -> np.ndarray:
    """Flag hashes seen at an earlier index, comparing only bits left after packing in the index."""
    index_bits = len(hashes).bit_length()
    keys = np.sort(hashes << index_bits | np.arange(len(hashes), dtype=np.uint64))
    is_duplicate = np.empty(len(hashes), bool)
    is_duplicate[keys & (1 << index_bits) - 1] = ~run_starts(keys >> index_bits)
    return is_duplicate
