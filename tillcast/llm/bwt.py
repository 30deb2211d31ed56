"""Build and merge Burrows-Wheeler transforms (BWTs) of small shards of strings.

The merge iteratively refines an interleave of the shards' rows, following Holt and McMillan (2014).
Their algorithm extends the sorted prefix by one symbol per pass; this one triples its length.
"""

from collections.abc import Sequence

import numpy as np

from tillcast.llm.arrays import run_starts

END_MARKER = 0
BLOCK_BITS = 21
MAX_ROWS = (1 << BLOCK_BITS) - 257


def _symbol_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank single symbols. End markers sort first with unique ranks, so no match can span one."""
    is_end = symbols == END_MARKER
    end_counts = np.cumsum(is_end)
    return np.where(is_end, end_counts, symbols + end_counts[-1]) - 1


def transform(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of a shard.

    Each symbol is a byte value plus one. Positions include an end marker after every string.
    """
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8) + np.uint16(1)
    text[np.cumsum([len(string) + 1 for string in strings]) - 1] = END_MARKER
    size = len(text)
    position_bits = len(text).bit_length()
    ranks = _symbol_ranks(text).astype(np.uint64)
    depth = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for offset in range(depth, ranks_per_key * depth, depth):
            keys <<= rank_bits
            keys[: max(size - offset, 0)] |= ranks[offset:]
        keys = np.sort(keys << position_bits | np.arange(size, dtype=np.uint64))
        suffix_array = (keys & (1 << position_bits) - 1).astype(np.int64)
        is_new_rank = run_starts(keys >> position_bits)
        if is_new_rank.all():
            return text[suffix_array - 1], suffix_array
        ranks[suffix_array] = np.cumsum(is_new_rank) - 1
        depth *= ranks_per_key


class Interleave:
    """Merged row order of several BWTs, sorted by at least the first `depth` symbols.

    Rows are numbered consecutively across the transforms; `rows` lists them in merged order.
    Rows with the same sorted prefix form a block. Only the transforms are read, and row order
    within a shard is preserved, so each pass merges runs that are already sorted.
    """

    def __init__(self, transforms: Sequence[np.ndarray], depth: int):
        offsets = np.cumsum([0, *map(len, transforms)])
        if offsets[-1] > MAX_ROWS:
            raise ValueError(f"cannot merge more than {MAX_ROWS} rows at once")
        # The inverse last-to-first (LF) mapping maps each suffix to the next shorter one.
        jump = np.concatenate(
            [
                np.argsort(bwt, kind="stable") + offset
                for bwt, offset in zip(transforms, offsets)
            ]
        )
        blocks = _symbol_ranks(np.concatenate(transforms)[jump])
        self._passes, prefix_len = [], 1
        while prefix_len <= depth:
            self._passes.append(
                (prefix_len, blocks.astype(np.int32), jump.astype(np.int32))
            )
            double_jump = jump[jump]
            keys = (blocks << BLOCK_BITS | blocks[jump]) << BLOCK_BITS | blocks[
                double_jump
            ]
            self.rows = np.argsort(keys, kind="stable")
            blocks[self.rows] = np.cumsum(run_starts(keys[self.rows])) - 1
            jump = jump[double_jump]
            prefix_len = 3 * prefix_len

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length in bytes for each pair of distinct rows.

        Lengths are exact up to the merge depth.
        """
        left, right, lcp = left.copy(), right.copy(), np.zeros(len(left), np.int64)
        for prefix_len, blocks, jump in reversed(self._passes):
            matching = np.arange(len(left))
            for _ in range(2):
                matching = matching[blocks[left[matching]] == blocks[right[matching]]]
                left[matching], right[matching] = (
                    jump[left[matching]],
                    jump[right[matching]],
                )
                lcp[matching] += prefix_len
        return lcp


def find_repeated_intervals(
    shards: Sequence[Sequence[bytes]], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start and stop of each run of duplicated `length`-byte windows."""
    transforms, suffix_arrays = zip(*map(transform, shards))
    offsets = np.cumsum([0, *map(len, transforms)])
    positions = np.concatenate(
        [sa + offset for sa, offset in zip(suffix_arrays, offsets)]
    )
    sizes = np.array([len(string) + 1 for shard in shards for string in shard])
    stops = np.cumsum(sizes)
    has_full_window = np.repeat(stops, sizes) - np.arange(stops[-1]) > length

    merged = Interleave(transforms, length)
    rows = merged.rows[has_full_window[positions][merged.rows]]
    is_match = merged.common_prefixes(rows[:-1], rows[1:]) >= length
    repeated = np.zeros(stops[-1], np.int8)
    repeated[positions[rows[:-1][is_match]]] = repeated[
        positions[rows[1:][is_match]]
    ] = 1

    starts, ends = np.flatnonzero(np.diff(repeated, prepend=0)).reshape(-1, 2).T
    string_indices = np.searchsorted(stops, starts, side="right")
    string_offsets = (stops - sizes)[string_indices]
    return string_indices, starts - string_offsets, ends - string_offsets + length - 1
