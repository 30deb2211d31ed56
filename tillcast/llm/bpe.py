"""Byte-pair encoding (BPE) via a distinct-word lookup table, and decoding via a piece table."""

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode_outer,
    get,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
)

from tillcast.llm.frames import (
    sample_by_hash,
    flatten_bytes,
    map_batches,
    map_stream,
    store,
    materialize_and_clean_up,
    text_or_empty,
    column_type_ddl,
)
from tillcast.llm.vocabulary import Vocabulary, word_pattern
from tillcast.operators.skew import skew_join
from tillcast.sources.storage import scratch_scope, small_table

COMMON_WORDS = 1 << 19
MAX_COMMON_WORDS = 1 << 20
# Minimum relative frequency at which a word is worth broadcasting, regardless of corpus size.
COMMON_SHARE = 1e-7
COMMON_WORD_BYTES = 32
SAMPLE_DOCUMENTS = 50_000
TOKENS_PER_ROW = 16


def split_words(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Split text into words that concatenate back to the original text."""
    return regexp_extract_all(text, lit(word_pattern(vocabulary)), 0)


def _packing_format(vocabulary: Vocabulary) -> tuple[str, int]:
    """Return the unsigned type code for packed token ids and an unused end-of-word sentinel id."""
    sentinel = max(vocabulary.pieces) + 1
    return "H" if sentinel < 1 << 16 else "I", sentinel


def build_word_table(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode a DataFrame of distinct words into a lookup table of `word` to `packed` token ids."""
    id_type, sentinel = _packing_format(vocabulary)

    def encode_words(words):
        encoded = map(vocabulary.encode_word, words.to_numpy(zero_copy_only=False))
        return words, [
            array(id_type, [*token_ids, sentinel]).tobytes() for token_ids in encoded
        ]

    return map_batches(words.select("word"), encode_words, "word string, packed binary")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Return each row's id and the token `ids` of its full text, running BPE once per distinct word.

    The lookup table is split in two. Up to `common_words` short words, the most frequent in a
    sample of the documents, are broadcast and joined map-side to avoid shuffling them. All other
    words use a shuffle join and are reassembled by position. The split does not affect the result.

    Null text is treated as empty and produces no tokens. Ids may be null or non-unique, duplicate
    rows produce duplicate results, and other columns are ignored.
    """
    if common_words > MAX_COMMON_WORDS:
        raise ValueError(f"common_words must be at most {MAX_COMMON_WORDS}")
    spark, (id_type, sentinel) = docs.sparkSession, _packing_format(vocabulary)
    words = split_words(text_or_empty(text_col), vocabulary)
    doc_words = docs.select(id_col, words).toDF("id", "words")
    with scratch_scope(spark):
        common_bc = spark.sparkContext.broadcast(
            _build_common_word_table(doc_words, vocabulary, common_words)
        )
    outlines = store(
        _encode_common_words(doc_words, common_bc).withColumn(
            "text", monotonically_increasing_id()
        )
    )
    rare_ids = materialize_and_clean_up(spark, _encode_rare_words, outlines, vocabulary)

    def assemble_token_ids(doc_ids, outlines, rare_ids):
        common = common_bc.value["packed"]
        ranks, doc_word_offsets = _decode_varints(outlines)
        rare = flatten_bytes(rare_ids)[0].view(id_type)
        rare = _as_binary(rare, np.append(0, np.flatnonzero(rare == sentinel) + 1))

        rows = ranks - 1
        rows[rows < 0] = len(common) + np.arange(len(rare))
        tokens = flatten_bytes(pa.concat_arrays([*common.chunks, rare]).take(rows))[
            0
        ].view(id_type)
        word_token_offsets = np.append(
            0, np.flatnonzero(tokens == sentinel) - np.arange(len(rows))
        )
        offsets = word_token_offsets[doc_word_offsets]
        return doc_ids, pa.ListArray.from_arrays(
            offsets, tokens[tokens != sentinel].astype(np.int32)
        )

    joined = outlines.join(rare_ids.hint("shuffle_hash"), "text", "left")
    schema = f"`{id_col}` {column_type_ddl(docs, id_col)}, ids array<int>"
    return map_batches(
        joined.select("id", "outline", "rare_ids"), assemble_token_ids, schema
    )


def _build_common_word_table(
    doc_words: DataFrame, vocabulary: Vocabulary, max_words: int
) -> pa.Table:
    """Build the broadcast lookup table of common words, sorted by descending frequency."""
    counts = store(
        sample_by_hash(doc_words, SAMPLE_DOCUMENTS, doc_words.count(), "id")
        .select(explode_outer("words").alias("word"))
        .filter(octet_length("word") <= COMMON_WORD_BYTES)
        .groupBy("word")
        .count()
    )
    frequent = counts.filter(
        col("count") >= COMMON_SHARE * counts.agg(F.sum("count")).scalar()
    )
    ranked = store(
        frequent.orderBy(desc("count"), length("word"), "word").limit(max_words)
    )
    repartitioned = ranked.repartition(
        doc_words.sparkSession.sparkContext.defaultParallelism
    )
    table = build_word_table(repartitioned, vocabulary).toArrow()
    return table.take(
        pc.index_in(ranked.toArrow()["word"], table["word"])
    ).combine_chunks()


def _encode_varints(values: np.ndarray, doc_offsets: np.ndarray) -> pa.Array:
    """Encode each document's values as varints: seven data bits and a continuation bit per byte."""
    digits = values[:, None] >> np.array([0, 7, 14], np.int32)
    needed = (digits > 0) | [True, False, False]
    digits = digits[needed]
    packed = np.where(digits > 127, digits | 128, digits).astype(np.uint8)
    return _as_binary(
        packed, np.append(0, np.flatnonzero(packed < 128) + 1)[doc_offsets]
    )


def _decode_varints(outlines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints into a flat array of values and each document's offset into it."""
    packed, byte_offsets = flatten_bytes(outlines)
    ends = np.flatnonzero(packed < 128)
    values = packed[ends].astype(np.int32)
    lengths = np.diff(ends, prepend=-1)
    for lookback in (1, 2):
        longer = np.flatnonzero(lengths > lookback)
        values[longer] = values[longer] << 7 | packed[ends[longer] - lookback] & 127
    return values, np.searchsorted(ends, byte_offsets)


def _as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _encode_common_words(doc_words: DataFrame, common_bc: Broadcast) -> DataFrame:
    """Return each document's `rare` words and its `outline`: one rank per word, 0 if rare."""

    def look_up_common_words(doc_ids, words):
        ranks = (
            pc.index_in(words.flatten(), common_bc.value["word"])
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        offsets = np.append(0, np.cumsum(words.value_lengths()))
        rare_offsets = np.append(0, np.cumsum(ranks == 0))[offsets]
        rare = pa.ListArray.from_arrays(
            rare_offsets, words.flatten().filter(ranks == 0)
        )
        return doc_ids, _encode_varints(ranks, offsets), rare

    schema = (
        f"id {column_type_ddl(doc_words, 'id')}, outline binary, rare array<string>"
    )
    return map_batches(doc_words, look_up_common_words, schema)


def _encode_rare_words(outlines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the packed token ids of each document's rare words, ordered by position."""

    def join_word_table() -> DataFrame:
        exploded = outlines.select("text", posexplode("rare").alias("position", "word"))
        table = store(build_word_table(exploded.select("word").distinct(), vocabulary))
        return skew_join(exploded, table, ["word"], "inner", unique="right").drop(
            "word"
        )

    ordered_ids = sort_array(collect_list(struct("position", "packed")))["packed"]
    rare_ids = (
        concat_ws("", ordered_ids.cast("array<string>"))
        .cast("binary")
        .alias("rare_ids")
    )
    encoded_words = materialize_and_clean_up(outlines.sparkSession, join_word_table)
    return encoded_words.repartition("text").groupBy("text").agg(rare_ids)


def decode(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    text_col: str = "text",
) -> DataFrame:
    """Replace a column of token ids with the decoded text.

    Tokens are split into fixed-size chunks and broadcast-joined to the piece table. This preserves
    their order, so no shuffle is needed. Null and unknown ids are skipped, a null list decodes to
    an empty string, and invalid UTF-8 becomes U+FFFD. Other columns are preserved, except that an
    existing `text_col` is overwritten.
    """
    replaced_cols = (ids_col.lower(), text_col.lower())
    other_cols = [name for name in encoded.columns if name.lower() not in replaced_cols]
    fields = (col(f"`{name}`").alias(f"kept_{i}") for i, name in enumerate(other_cols))
    slots, ids = range(TOKENS_PER_ROW), col(ids_col)
    starts = sequence(lit(0), greatest(array_size(ids) - 1, lit(0)), lit(len(slots)))
    chunks = transform(
        starts, lambda start: F.array(*(get(ids, start + i) for i in slots))
    )
    # Only a document's first chunk has a non-null row struct, which marks the document boundary.
    row = F.array(struct(lit(True).alias("opens"), *fields))
    tokens = encoded.select(inline(arrays_zip(row, chunks))).toDF("row", "run")

    pieces = small_table(
        encoded.sparkSession, vocabulary.pieces.items(), "id int, piece binary"
    )
    pieces = broadcast(store(pieces.coalesce(1)))
    for slot in slots:
        slot_pieces = pieces.toDF(f"id_{slot}", f"piece_{slot}")
        tokens = tokens.join(slot_pieces, col("run")[slot] == col(f"id_{slot}"), "left")
    chunk_bytes = concat(*(coalesce(f"piece_{slot}", lit(b"")) for slot in slots))
    chunks_df = tokens.select("row", chunk_bytes.alias("spelling"))

    def concat_chunks(batches):
        pending_row, pending_text = [], bytearray()
        for batch in batches:
            data, offsets = flatten_bytes(batch["spelling"])
            doc_starts = np.flatnonzero(batch["row"].is_valid())
            continuation, *texts = np.split(data, offsets[doc_starts])
            pending_text += continuation.data
            if texts:
                rows = pa.concat_arrays([*pending_row, batch["row"].take(doc_starts)])
                completed = [pending_text] * len(pending_row) + texts[:-1]
                yield rows[:-1], [str(text, "utf-8", "replace") for text in completed]
                pending_row = [rows[-1:]]
                pending_text = bytearray(texts[-1].data)
        for last_row in pending_row:
            yield last_row, [str(pending_text, "utf-8", "replace")]

    decoded = map_stream(
        chunks_df,
        concat_chunks,
        f"row {column_type_ddl(chunks_df, 'row')}, text string",
    )
    restored_cols = (
        col(f"row.kept_{i}").alias(name) for i, name in enumerate(other_cols)
    )
    return decoded.select(*restored_cols, col("text").alias(text_col))
