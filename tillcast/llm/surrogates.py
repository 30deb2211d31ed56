"""Pseudonymise PII with synthetic values of the same type, using only native Spark expressions.

The mapping from entities to surrogates is consistent and one-to-one across the corpus, and no
surrogate collides with a real entity in the corpus.
"""

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    inline,
    left,
    length,
    lit,
    map_from_entries,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillcast.errors import TillcastError
from tillcast.llm.entities import (
    GENDERED_SUFFIX_PATTERN,
    GIVEN_NAMES,
    MENTION_PATTERN,
    NUMERIC_KINDS,
    split_characters,
    normalize_entity,
    luhn_sum,
    parse_mention,
)
from tillcast.llm.frames import (
    TEXT_KEY,
    store,
    text_key,
    unpack_row,
    pack_row,
    join_on_text_key,
)
from tillcast.operators.skew import skew_join

ENTITY_KEY = ["kind", "entity"]
MAX_ATTEMPTS = 64
# After this many collisions, assume the format is running out of values and relax its length.
STRICT_ATTEMPTS = 4
# (pattern, alphabet) pairs. Each character is replaced from the first matching pattern's alphabet.
ALPHABETS = (
    (r"\d", "0123456789"),
    ("[aeiou]", "aeiou"),
    ("[à-æè-ïò-öø-ü]", "áäéèíóöúü"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстф"),
    ("[αάεέηήιίοόυύωώ]", "αεηιοω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)
WORD_BOUNDARY_PATTERN = r"(?<=[\p{L}-])(?![\p{L}-])|(?<![\p{L}-])(?=[\p{L}-])"


def replace_pii(
    docs: DataFrame,
    key: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace all PII matched by `entities.RULES` and list the entity kinds in `replaced`.

    Surrogates preserve length, punctuation, case and script. Card numbers keep their network and
    pass the Luhn check, addresses stay valid, and names keep their gender. A standalone surname is
    also replaced if the same text contains the full name. Surrogates are deterministic for a given
    `key`. The default key is a digest of the texts containing mentions, which cannot be derived
    from the output.

    Texts without mentions, including null and empty ones, are unchanged. Ids may be null or
    duplicated, and duplicate rows are preserved. All columns are kept, except that an existing
    `replaced` column is overwritten.
    """
    packed_df = docs.select(pack_row(), *text_key(id_col, text_col))
    text = col("row")[text_col]
    mentions_df = store(
        packed_df.select(
            *TEXT_KEY,
            posexplode_outer(regexp_extract_all(text, lit(MENTION_PATTERN), 0)),
        )
        .toDF(*TEXT_KEY, "position", "mention")
        .filter("mention IS NOT NULL")
    )
    parsed_df = mentions_df.select("*", inline(array(parse_mention(col("mention")))))
    parsed_df = store(
        parsed_df.withColumn("entity", normalize_entity(col("kind"), col("value")))
    )
    if key is None:
        key = str(
            mentions_df.agg(F.sum(col("text_hash").cast("decimal(38, 0)"))).first()[0]
        )
    secret = hashlib.sha256(key.encode()).digest()

    mapping_df = assign_surrogates(
        parsed_df.select(ENTITY_KEY).dropna().distinct(), secret
    )
    edits_df = store(
        _build_edits(
            skew_join(parsed_df, mapping_df, ENTITY_KEY, unique="right"), secret
        )
    )
    joined_df = join_on_text_key(packed_df, edits_df)
    return unpack_row(
        joined_df,
        **{text_col: when(col("edits").isNull(), text).otherwise(_apply_edits(text))},
        replaced=coalesce(array_compact("edits.kind"), array()),
    )


def assign_surrogates(entities_df: DataFrame, secret: bytes) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (`kind`, `entity`) pair.

    An entity is retried if its candidate is a real entity or is already assigned. If several
    entities generate the same candidate, the one that sorts first gets it and the rest are retried.
    """
    pending_df = store(entities_df)
    reserved_df = pending_df.toDF("kind", "surrogate")
    assigned_dfs = []
    n_pending = pending_df.count()
    changes_gender = (col("kind") == "person") & col("surrogate").rlike(
        f"({GENDERED_SUFFIX_PATTERN})$"
    )
    for attempt in range(MAX_ATTEMPTS):
        seed = sha2(concat_ws("\n", lit(secret.hex()), lit(attempt), *ENTITY_KEY), 256)
        candidates_df = pending_df.withColumn("seed", seed).select(
            *ENTITY_KEY, _generate_candidate(attempt).alias("surrogate")
        )
        available_df = (
            store(candidates_df)
            .filter(~changes_gender)
            .join(reserved_df, reserved_df.columns, "left_anti")
        )
        assigned_dfs.append(
            store(
                available_df.groupBy(reserved_df.columns).agg(
                    F.min("entity").alias("entity")
                )
            )
        )
        n_pending -= assigned_dfs[-1].count()
        if not n_pending:
            return reduce(DataFrame.union, assigned_dfs)
        reserved_df = reserved_df.union(assigned_dfs[-1].drop("entity"))
        pending_df = store(pending_df.join(assigned_dfs[-1], ENTITY_KEY, "left_anti"))
    raise TillcastError(f"{n_pending} entities found no free surrogate of their format")


def _keyed_random_int(upper_bound: Column | int, *salts: Column) -> Column:
    """Return a pseudorandom integer in [0, `upper_bound`) derived from `seed` and `salts`."""
    return pmod(xxhash64("seed", *salts), lit(upper_bound)).cast("int")


def _match_case(reference: Column, character: Column) -> Column:
    return when(reference != F.lower(reference), upper(character)).otherwise(character)


def _substitute_characters(value: Column) -> Column:
    """Replace each letter and digit with one of the same class. Hex strings remain valid hex."""
    is_hex = substring(value, 1, 64).rlike(r"^(?=.*\d)\p{XDigit}{8,}$")

    def replace_character(character: Column, index: Column) -> Column:
        def sample_from(alphabet: str) -> Column:
            return lit(alphabet).substr(
                _keyed_random_int(len(alphabet), index) + 1, lit(1)
            )

        lower = F.lower(character)
        choices = (
            when(lower.rlike(pattern), sample_from(alphabet))
            for pattern, alphabet in ALPHABETS
        )
        hex_letter = when(lower.between("a", "f") & is_hex, sample_from("abcdef"))
        return _match_case(character, coalesce(hex_letter, *choices, character))

    return array_join(transform(split_characters(value), replace_character), "")


def _generate_candidate(attempt: int) -> Column:
    """Generate a candidate surrogate for each `entity` from its `seed`."""
    kind = col("kind")
    entity = col("entity")
    relax_level = attempt // STRICT_ATTEMPTS

    def generate_octet(original: Column, index: Column) -> Column:
        if relax_level:
            return _keyed_random_int(256, index)
        low, count = (
            lit(lookup)[length(original) - 1] for lookup in ([1, 10, 100], [9, 90, 124])
        )
        return low + _keyed_random_int(count, index)

    # Area codes cannot start with 0 or 1, and social security numbers cannot start with 9.
    first_digit = when(kind == "card", entity.substr(1, 1)).otherwise(
        (2 + _keyed_random_int(7)).cast("string")
    )
    body = concat(
        first_digit, _substitute_characters(entity).substr(lit(2), length(entity) - 2)
    )
    check_digit = pmod(-luhn_sum(concat(body, lit("0"))), lit(10))
    last_digit = when(kind == "card", check_digit).otherwise(
        _keyed_random_int(10, lit("last"))
    )
    return (
        when(
            kind == "ip",
            concat_ws(".", transform(split(entity, r"\."), generate_octet)),
        )
        .when(kind.isin(*NUMERIC_KINDS), concat(body, last_digit))
        .when(
            kind == "email",
            _substitute_characters(concat(lit("na" * relax_level), entity)),
        )
        .otherwise(_substitute_characters(concat(entity, lit("an" * relax_level))))
    )


def _format_surrogate() -> Column:
    """Format `surrogate` with the separators and capitalisation of the original `value`."""
    kind = col("kind")
    value = col("value")
    surrogate = col("surrogate")

    def replace_digit(character: Column, index: Column) -> Column:
        digit_position = regexp_count(left(value, index + 1), lit(r"\d"))
        replacement = surrogate.substr(digit_position, lit(1))
        return when(character.between("0", "9"), replacement).otherwise(character)

    def restore_case(character: Column, index: Column) -> Column:
        return _match_case(value.substr(index + 1, lit(1)), character)

    return (
        when(
            kind.isin(*NUMERIC_KINDS),
            array_join(transform(split_characters(value), replace_digit), ""),
        )
        .when(
            kind == "email",
            array_join(transform(split_characters(surrogate), restore_case), ""),
        )
        .otherwise(surrogate)
    )


def _build_given_name_map(secret: bytes) -> Column:
    """Build a keyed one-to-one map between given names of the same script and gender."""
    name_map = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(secret, name.encode(), "sha256")
        )
        name_map.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return str_to_map(lit(",".join(map(":".join, name_map.items()))))


def _build_edits(mentions_df: DataFrame, secret: bytes) -> DataFrame:
    """Build each text's ordered `edits` and a `surnames` replacement map from its full names."""
    name_map = _build_given_name_map(secret)
    prefix = array_join(
        transform(split("lead", " "), lambda word: coalesce(name_map[word], word)), " "
    )
    has_surrogate = col("surrogate").isNotNull()
    text = when(has_surrogate, concat(prefix, _format_surrogate(), "tail")).otherwise(
        col("mention")
    )
    edit = struct(
        "position", text.alias("text"), when(has_surrogate, col("kind")).alias("kind")
    )
    surname_entry = struct(concat("value", "tail"), concat("surrogate", "tail"))
    surname_entries = collect_set(when(col("kind") == "person", surname_entry))
    return mentions_df.groupBy(TEXT_KEY).agg(
        sort_array(collect_set(edit)).alias("edits"),
        map_from_entries(surname_entries).alias("surnames"),
    )


def _apply_edits(text: Column) -> Column:
    """Replace each match with its entry in `edits`, and replace surnames between the matches."""

    def replace_surname(word: Column) -> Column:
        return coalesce(col("surnames")[word], word)

    def apply_edit(segment: Column, edit: Column) -> Column:
        replaced = array_join(
            transform(split(segment, WORD_BOUNDARY_PATTERN), replace_surname), ""
        )
        segment = when(size("surnames") == 0, segment).otherwise(replaced)
        return concat_ws("", segment, edit["text"])

    return array_join(zip_with(split(text, MENTION_PATTERN), "edits", apply_edit), "")
