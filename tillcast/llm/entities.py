"""Detect PII and credentials in text using only native Spark expressions."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

# Common given names by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Ingrid Isabel "
        "Jennifer Jessica Julia Karen Katharina Laura Linda Lucía Margaret Maria María Marie Mary "
        "Monika Nancy Nathalie Olivia Patricia Sabine Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Alejandro Andreas Andrew Antonio Carlos Charles Daniel David François George Hans Jacques "
        "James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel "
        "Nicolas Paul Peter Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang"
    ).split(),
    ("Cyrillic", "female"): (
        "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна"
    ).split(),
    ("Cyrillic", "male"): (
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей"
    ).split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# Honorifics that precede a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)
# Gender-specific suffixes of Slavic and Greek surnames.
GENDERED_SUFFIX_PATTERN = r"(?:ов|ев|ин)а?|ский|ская|sk[ia]|ος|ου|ης"

TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.? "
GIVEN_NAME_PATTERN = (
    rf"(?:{'|'.join(name for names in GIVEN_NAMES.values() for name in names)}) "
)
OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


class Rule(NamedTuple):
    """Java regexes for a mention's prefix (`lead`), identifying `value` and suffix (`tail`)."""

    kind: str
    lead: str
    value: str
    tail: str


RULES = (
    Rule(
        "email",
        "",
        r"[\p{LC}\d][\p{LC}\d._%+'-]{0,63}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}",
        r"\p{LC}{2,24}",
    ),
    Rule(
        "card",
        "",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        r"(?!\w)",
    ),
    Rule("ssn", "", r"\d{3}-\d\d-\d{4}", r"(?!-?\d)"),
    Rule(
        "ip", r"(?<!\d\.)", rf"{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}", r"(?!\.?\d)"
    ),
    Rule(
        "phone",
        r"(?:\+?1[ .-]?)?",
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        r"(?!\d)",
    ),
    Rule(
        "phone", r"\+(?:[17]|\d\d)[ .-]?", r"\(?\d(?:[ .()-]{0,2}\d){6,11}", r"(?!\d)"
    ),
    Rule("secret", "AKIA|ASIA", "[A-Z0-9]{16}", r"(?!\w)"),
    Rule(
        "secret",
        "(?i:password|passwd|secret|token|api[_-]?key)"
        r"""["']?(?: ?= ?|: ?(?=\p{L}*+[\d"']))["']?""",
        r"""[^\s"',;]{6,}+""",
        "",
    ),
    Rule(
        "person",
        rf"(?=\p{{Lu}})(?:{TITLE_PATTERN}|{GIVEN_NAME_PATTERN}){{1,4}}",
        r"(?:O'|Mc|Mac)?\p{Lu}\p{Ll}+?(?:-\p{Lu}\p{Ll}+?)?",
        rf"(?:{GENDERED_SUFFIX_PATTERN})?(?!\p{{L}}|-\p{{Lu}})",
    ),
)
# A mention cannot start in the middle of a word or number.
MENTION_PATTERN = r"(?<![\p{LC}\d])(?=[\p{LC}\d+(])(?:%s)" % "|".join(
    f"(?:{rule.lead})(?:{rule.value})(?:{rule.tail})" for rule in RULES
)
NUMERIC_KINDS = ("card", "phone", "ssn")


def split_characters(text: Column) -> Column:
    """Split a string into an array of characters."""
    return split(text, "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum, which is a multiple of ten for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.try_cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    return aggregate(
        transform(split_characters(reverse(digits)), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )


def parse_mention(mention: Column) -> Column:
    """Parse a `MENTION_PATTERN` match into a struct with the fields of its `Rule`."""
    branches = []
    for rule in RULES:
        pattern = rf"^({rule.lead})({rule.value})({rule.tail})\z"
        parts = [
            lit(rule.kind),
            *(regexp_extract(mention, pattern, group) for group in (1, 2, 3)),
        ]
        fields = (part.alias(name) for part, name in zip(parts, Rule._fields))
        branches.append(when(mention.rlike(pattern), struct(*fields)))
    return coalesce(*branches)


def normalize_entity(kind: Column, value: Column) -> Column:
    """Return a value's canonical form, or null for a card number that fails the Luhn check."""
    digits = regexp_replace(value, r"\D", "")
    return (
        when(kind == "card", when(luhn_sum(digits) % 10 == 0, digits))
        .when(kind.isin(*NUMERIC_KINDS), digits)
        .when(kind == "email", lower(value))
        .otherwise(value)
    )
