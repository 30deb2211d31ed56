"""Synthetic corpus builders and reference implementations for testing the operators."""

import random

from pyspark.sql.functions import lit

from tillcast.sources.storage import small_table

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we ñe zö".split()
STOP_WORDS = "the of and to a in is that it for".split()
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id row data anchor word position bucket root size Score kept id_hash text_hash copies kind "
    "value edits replaced rate target shard vector rank payload file label ids"
).split()


def random_word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))


def random_prose(rng: random.Random, n_words: int) -> str:
    """Generate random sentences with a total of `n_words` words."""
    words = [
        rng.choice(STOP_WORDS) if rng.random() < 0.3 else random_word(rng)
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[i : i + 11]).capitalize() + "." for i in range(0, n_words, 11)
    )
    return " ".join(sentences)


def make_documents(spark, rows):
    """Build a DataFrame from (id, text) pairs or texts indexed from 0, plus conflicting columns."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return with_conflicting_columns(
        small_table(spark, pairs, "doc_id long, text string")
    )


def make_embeddings(spark, rows):
    """Build a DataFrame from (id, vector) pairs, plus conflicting columns."""
    return with_conflicting_columns(
        small_table(spark, rows, "vec_id long, embedding array<double>")
    )


def with_conflicting_columns(df):
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "odd.name"], lit("extra"))
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
