"""Synthetic annotated sentences for bootstrapping a model when no annotated corpus is available.

Random values in known PII and non-PII formats are embedded among random words, with and without context
cues. No real personal data is used.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm.columns import nested_literal
from cellmeter.llm.pii.candidates import CUES, NON_PII_CUES, extract_digits, luhn_sum

# Each placeholder in a format is replaced with a random character. A trailing "!" is a Luhn check digit.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
# Formats that count as PII without a context cue.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~(at)~~~~~.org",
        "~~~~## at ~~~~~~ dot net",
        "~~é~~.~~~~@~~~~~.fr",
        "~~ü~.##@~~~~#.~~~~~~~.com",
        "~~~~~~ @ ~~~~~.com",
    ),
    "ip": (
        "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%",
        "2a0#:%%%%:%%%::%%%%",
        "fe80::%%%:%%%%:%%%%:%%%%",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###-####-####-###!",
        "37## ###### ####!",
        "6###.####.####.###!",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+# (###) ###-####",
        "+## ### ### ####",
        "0# ## ## ## ##",
    ),
    "national_id": ("###-##-####",),
    "secret": (
        "AKIA" + "^" * 16,
        "ghp_" + "*" * 36,
        "sk-" + "*" * 32,
        "AIza" + "*" * 35,
        "xoxb-#########-" + "*" * 24,
    ),
}
# Formats that count as PII only when preceded by a cue for their kind.
_AMBIGUOUS_FORMATS = {
    "card": (
        "1###############",
        "9###############",
        "8### #### #### ####",
        "7##############!",
        "2############",
    ),
    "phone": ("##########", "0### ######", "### ### ####", "0##/#######"),
    "national_id": ("#########", "### ## ####"),
    "secret": ("%" * 32, "%" * 40, "%" * 64, "*" * 24, "~~~~~~##~~", "*" * 12),
}
_NON_PII_FORMATS = (
    "##:##:##",
    "####-##-##",
    "978-#-###-#####-#",
    "### ### ###",
    "#.#########",
    "####-####",
    "~~~~~@#.##.#",
    "~~~~ @ ~~~~~~",
    "~~~~~ at ~~~ dot ~~~~~~~",
    "~~~_~~~~~~~_~~~~~_~~~~~~",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "~~~~~: ~~~~~~~~~~",
    "~~~~ = ~~~~~.~~~~~(~)",
)
_CUE_SEPARATORS = (" ", ": ", ' = "', " is ", "=")
_NEUTRAL_PREFIXES = ("", "(", "~~~~~: ", "~~~~. ", "#### ")
_SUFFIXES = (" ~~~~~ ~~~.", ". ~~~", '" ~~~~~~', "\n~~~~", " ### ~~~", "")


def _build_templates() -> list[dict]:
    def build_prefixes(cues: tuple[str, ...]) -> list[str]:
        return [cue + separator for cue in cues for separator in _CUE_SEPARATORS]

    def make_template(kind: str | None, fmt: str, prefixes) -> dict:
        return {"kind": kind, "form": fmt, "leads": prefixes}

    templates = [
        make_template(None, fmt, _NEUTRAL_PREFIXES) for fmt in _NON_PII_FORMATS
    ]
    for kind, formats in _UNAMBIGUOUS_FORMATS.items():
        templates += [
            make_template(kind, fmt, prefixes)
            for fmt in formats
            for prefixes in (_NEUTRAL_PREFIXES, build_prefixes(CUES[kind]))
        ]
    for kind, formats in _AMBIGUOUS_FORMATS.items():
        templates += [
            make_template(kind, fmt, build_prefixes(CUES[kind])) for fmt in formats
        ]
        templates += [
            make_template(None, fmt, prefixes)
            for fmt in formats
            for prefixes in (_NEUTRAL_PREFIXES, build_prefixes(NON_PII_CUES))
        ]
    return templates + [
        make_template(None, fmt, build_prefixes(NON_PII_CUES))
        for fmt in ("###-###-####", "###-##-####")
    ]


def _fill_template(fmt: Column, *seed: Column) -> Column:
    def sample_char(symbol: Column, index: Column) -> Column:
        alphabet = F.coalesce(
            F.try_element_at(nested_literal(_ALPHABETS, "map<string, string>"), symbol),
            symbol,
        )
        return F.substr(
            alphabet, F.pmod(F.hash(index, *seed), F.length(alphabet)) + 1, F.lit(1)
        )

    return F.array_join(
        F.transform(F.regexp_extract_all(fmt, F.lit("(?s)."), 0), sample_char), ""
    )


def _seeded_choice(options: Column, *seed: Column) -> Column:
    return options[F.pmod(F.hash(*seed), F.size(options))]


def generate_synthetic_examples(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Return `count` rows of `text` and ground-truth `spans`, each with a `kind`, `start` and `end`."""

    def derive_seed(purpose: str) -> tuple[Column, ...]:
        return F.col("id"), F.lit(f"{purpose} {seed}")

    templates = nested_literal(
        _build_templates(),
        "array<struct<kind: string, form: string, leads: array<string>>>",
    )
    sampled = spark.range(count).withColumn(
        "template", _seeded_choice(templates, *derive_seed("template"))
    )
    parts = sampled.select("id", "template.*").select(
        "kind",
        _fill_template(
            F.concat(
                F.lit("~~~~ ~~ "), _seeded_choice(F.col("leads"), *derive_seed("cue"))
            ),
            *derive_seed("lead"),
        ).alias("lead"),
        _fill_template(F.col("form"), *derive_seed("value")).alias("value"),
        _fill_template(
            _seeded_choice(F.lit(list(_SUFFIXES)), *derive_seed("ending")),
            *derive_seed("rest"),
        ).alias("rest"),
    )
    check_digit = F.pmod(
        -luhn_sum(F.concat(extract_digits(F.col("value")), F.lit("0"))), F.lit(10)
    ).cast("string")
    span = F.struct(
        "kind",
        F.length("lead").alias("start"),
        (F.length("lead") + F.length("value")).alias("end"),
    )
    return parts.withColumn(
        "value", F.replace("value", F.lit("!"), check_digit)
    ).select(
        F.concat("lead", "value", "rest").alias("text"),
        F.filter(F.array(span), lambda annotation: annotation.kind.isNotNull()).alias(
            "spans"
        ),
    )
