"""Tests that BPE encoding and decoding match the `tokenizers` library."""

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents, random_prose
from tests.support import get_physical_plan, settings
from tillcast.errors import TillcastError
from tillcast.llm import bpe
from tillcast.llm.jobs import TOKENIZER_FILE, load_corpus_vocabulary
from tillcast.sources.storage import small_table

END_OF_TEXT = "<|endoftext|>"
# Synthetic inputs: contractions, unusual whitespace, combining marks and recent Unicode additions.
FRAGMENTS = [
    *(
        "it",
        "It",
        "'s",
        "'ll",
        "'S",
        "'",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
    ),
    *(
        "\u2028",
        "\u3000",
        "\u180e",
        "\u200b",
        "\ufeff",
        "\0",
        "12",
        "²",
        "٣",
        "é",
        "e\u0301",
    ),
    *(
        "漢字",
        "🙂",
        "\U0001e4d0",
        "\U00011f50",
        "\U00010d4a",
        "!?",
        "<|",
        "|>",
        END_OF_TEXT,
    ),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_corpus_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")


@pytest.mark.parametrize("common_words", [0, 40, bpe.COMMON_WORDS])
def test_encode_matches_reference_for_any_common_word_cutoff(
    spark, vocabulary, library, common_words
):
    rng = random.Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(400)]
    texts += [
        None,
        "",
        random_prose(rng, 30_000),
        "a" * 50_001,
        " " * 50_000 + "x",
        "!?" * 30_000,
    ]
    rows = [*enumerate(texts), (7, "same id"), (7, "same id"), (None, "no id")]
    actual = bpe.encode(
        make_documents(spark, rows), vocabulary, common_words=common_words
    ).collect()
    expected = (
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    )
    assert Counter((doc_id, *ids) for doc_id, ids in actual) == Counter(
        (doc_id, *ids) for doc_id, ids in expected
    )


def test_pre_tokenization_matches_reference_for_all_characters(
    spark, vocabulary, library
):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    (words,) = (
        make_documents(spark, [text])
        .select(bpe.split_words("text", vocabulary))
        .first()
    )
    assert words == [
        text[start:end]
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]


def test_decode_matches_reference_without_shuffle(spark, vocabulary, library):
    rng = random.Random(4)
    sequences = [rng.choices(range(rng.choice([256, 50_300])), k=n) for n in range(60)]
    sequences += [[50_256], [], None, [72, None, 73]]
    df = small_table(spark, enumerate(sequences), "row long, ids array<int>")
    df = df.selectExpr("*", "1 text")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        decoded_df = bpe.decode(df, vocabulary)
        assert "ShuffleQueryStage" not in get_physical_plan(decoded_df)
        actual = dict(decoded_df.collect())
    non_null_ids = (
        [token for token in ids or [] if token is not None] for ids in sequences
    )
    assert actual == {
        i: library.decode(ids, skip_special_tokens=False)
        for i, ids in enumerate(non_null_ids)
    }


def test_encode_and_decode_handle_empty_input(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(TillcastError, match="not a plain byte-level"):
        load_corpus_vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
