"""LSH band keys and odd sketches from MinHash signatures (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit per MinHash value. Values shared by two sets cancel when their sketches
are XORed, leaving only the differences, so the estimate is most precise for highly similar sets.
"""

import math
from collections.abc import Sequence

import numpy as np

from tillcast.llm.arrays import splitmix64

NUM_HASHES = 256
SKETCH_BITS = 512
# Maximum probability that a pair exactly at the threshold shares no band (a false negative).
BAND_MISS_PROBABILITY = 1e-4
# Prune a pair only if its estimate is this many standard deviations below the threshold.
SKETCH_SIGMAS = 4.5
SHINGLE_BATCH_SIZE = 512
MULTIPLIERS = (
    splitmix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def band_width(threshold: float) -> int:
    """Return the largest number of hashes per band that satisfies `BAND_MISS_PROBABILITY`."""
    widths = range(1, NUM_HASHES // 8 + 1)
    return max(
        (
            r
            for r in widths
            if (1 - threshold**r) ** (NUM_HASHES // r) <= BAND_MISS_PROBABILITY
        ),
        default=1,
    )


def compute_sketches(
    sets: Sequence[np.ndarray], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each set's LSH band keys and odd sketch, both as rows of 64-bit integers."""
    signatures = np.full((len(sets), NUM_HASHES), 0xFFFFFFFF, np.uint32)
    for signature, shingles in zip(signatures, sets):
        odd_hashes = (shingles >> np.uint64(32)).astype(np.uint32) | 1
        for start in range(0, len(odd_hashes), SHINGLE_BATCH_SIZE):
            permuted = (
                odd_hashes[start : start + SHINGLE_BATCH_SIZE, None] * MULTIPLIERS
            )
            np.minimum(signature, permuted.min(axis=0), out=signature)
    samples = splitmix64(
        signatures | np.arange(NUM_HASHES, dtype=np.uint64) << np.uint64(32)
    )

    width = band_width(threshold)
    bands = samples[:, NUM_HASHES % width :].reshape(len(sets), -1, width).sum(axis=2)
    bits = (samples % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(sets)
    )[:, None]
    parity = np.packbits(
        np.bincount(bits.ravel(), minlength=SKETCH_BITS * len(sets)) & 1
    )
    return bands.view(np.int64), parity.view(np.int64).reshape(len(sets), -1)


def estimate_jaccard(hamming_distance: int) -> float:
    """Estimate Jaccard similarity from the Hamming distance between two sketches."""
    if 2 * hamming_distance >= SKETCH_BITS:
        return 0.0
    symmetric_diff_size = (
        -SKETCH_BITS / 2 * math.log1p(-2 * hamming_distance / SKETCH_BITS)
    )
    return max(1 - symmetric_diff_size / (2 * NUM_HASHES), 0.0)


def max_hamming_distance(threshold: float) -> int:
    """Return the largest Hamming distance at which a pair may still meet the threshold."""
    minhash_var = threshold * (1 - threshold) / NUM_HASHES
    load = 8 * NUM_HASHES * (1 - threshold) / SKETCH_BITS
    sketch_var = SKETCH_BITS * (math.expm1(load) - load) / (4 * NUM_HASHES) ** 2
    lower_bound = (
        threshold - SKETCH_SIGMAS * math.sqrt(minhash_var + sketch_var) - 1 / NUM_HASHES
    )
    return max(
        bits for bits in range(SKETCH_BITS + 1) if estimate_jaccard(bits) >= lower_bound
    )
