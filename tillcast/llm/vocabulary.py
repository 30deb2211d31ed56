"""Byte-level BPE vocabulary from a `tokenizers` file: tokens, merges and pre-tokenization regex."""

import heapq
import json
import re
from dataclasses import dataclass
from functools import cache
from pathlib import Path

from tokenizers.pre_tokenizers import ByteLevel

from tillcast.errors import TillcastError

# Bytes that map to themselves in a vocabulary file; the rest map to code points from U+0100 up.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Unicode whitespace characters.
SPACE = (
    r"\t-\r \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
# Code point ranges that contain letters and digits, excluding ASCII and surrogates.
CODE_POINTS = (range(0x80, 0xD800), range(0xF900, 0x40000))


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. `merges` maps a pair of adjacent token ids to (rank, merged token id)."""

    pieces: dict[int, bytes]
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    added: dict[str, int]

    def encode_word(self, word: str) -> list[int]:
        """BPE-encode a word in O(n log n), merging lowest rank first and leftmost first on ties."""
        if word in self.added:
            return [self.added[word]]
        ids = [*(self.byte_ids[byte] for byte in word.encode()), None]
        get_merge = self.merges.get
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (merge, pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if (merge := get_merge(pair))
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_merge((ids[pos], ids[right])) is merge:
                ids[pos], ids[right] = merge[1], None
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                if merge := get_merge((ids[prev_pos[pos]], ids[pos])):
                    heapq.heappush(heap, (merge, prev_pos[pos]))
                if merge := get_merge((ids[pos], ids[next_pos[pos]])):
                    heapq.heappush(heap, (merge, pos))
        return [token_id for token_id in ids if token_id is not None]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a plain byte-level BPE tokenizer, ignoring truncation and padding. Reject other types."""
    spec = json.loads(Path(path).read_text("utf-8"))
    model, pre_tokenizer, added_tokens = (
        spec["model"],
        spec["pre_tokenizer"] or {},
        spec["added_tokens"],
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, ("dropout", "end_of_word_suffix", "ignore_merges")))
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise TillcastError(f"{path} is not a plain byte-level BPE tokenizer")

    non_printable = sorted(set(range(256)) - set(PRINTABLE))
    char_to_byte = {chr(byte): byte for byte in PRINTABLE}
    char_to_byte |= {
        chr(0x100 + offset): byte for offset, byte in enumerate(non_printable)
    }
    vocab = model["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    added_tokens = {token["content"]: token["id"] for token in added_tokens}
    return Vocabulary(
        pieces={
            vocab[piece]: bytes(map(char_to_byte.get, piece))
            for piece in vocab.keys() - added_tokens.keys()
        }
        | {token_id: content.encode() for content, token_id in added_tokens.items()},
        byte_ids=[vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
        merges={
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        },
        added=added_tokens,
    )


@cache
def _unicode_class(name: str, member: str) -> str:
    """Build a Java character class, including characters newer than the JVM's Unicode version."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    char_ranges = "".join(
        f"{chr(code_points[start])}-{chr(code_points[stop - 1])}"
        for code_points in CODE_POINTS
        for _, (start, stop) in pre_tokenize("".join(map(chr, code_points)))
        if len(pre_tokenize(member + chr(code_points[start]))) == 1
    )
    return rf"\p{{{name}}}[\p{{Cn}}&&[{char_ranges}]]"


def word_pattern(vocabulary: Vocabulary) -> str:
    """Build the Java regex that pre-tokenizes text into words. Merges never cross word boundaries.

    An added token matches as one word, and the preceding text is split as if the input ended there.
    """
    letter = _unicode_class("L", "a")
    digit = _unicode_class("N", "1")
    added = (
        "|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True)))
        or "(?!)"
    )
    # The alternatives for Latin letters and for a single period or comma are only fast paths.
    latin = "".join(filter(str.isalpha, map(chr, range(256))))
    return (
        rf"{added}| ?(?>[{latin}]+)(?![^\x00-\xff])|[.,](?= )"
        rf"| ?[{letter}]++|'(?:s|t|re|ve|m|ll|d)| ?[{digit}]++"
        rf"| ?(?:(?!{added})[^{SPACE}{letter}{digit}])++"
        rf"|[{SPACE}]+(?={added}|[{SPACE}]|\z)|[{SPACE}]"
    )
