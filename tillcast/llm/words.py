"""Whitespace tokenization and word shingling for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillcast.llm.arrays import run_starts, splitmix64


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace; return the unique words and each token's word id and text index.

    Null texts produce no tokens.
    """
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    non_empty = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(non_empty).dictionary_encode()
    text_indices = tokens.value_parent_indices().filter(non_empty)
    return words.dictionary, words.indices.to_numpy(), text_indices.to_numpy()


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    ASCII letters are lowercased first. A text with fewer than `width` words yields one shingle,
    and a text with no words yields none.
    """
    unique_words, word_ids, text_indices = split_on_whitespace(pc.ascii_lower(texts))
    word_bytes = unique_words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad after each text so that short texts still form a full shingle.
    padded = np.zeros(len(word_ids) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(word_ids)) + width * text_indices] = hashes[word_ids]
    shingles = padded[:-width]
    for offset in range(1, width):
        shingles = splitmix64(shingles) + padded[offset : offset - width]

    counts = np.bincount(text_indices, minlength=len(texts))
    starts = np.cumsum(counts + width) - counts - width
    stops = starts + np.maximum(counts - width + 1, counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:stop]) for start, stop in zip(starts, stops)
    )
    return [
        text_shingles[run_starts(text_shingles)] for text_shingles in sorted_shingles
    ]
