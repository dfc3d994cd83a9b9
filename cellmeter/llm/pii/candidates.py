"""Generate candidate PII spans and extract their format and context features.

The patterns use possessive quantifiers and match only from the start of a run, so they take linear time and
do not overflow the stack on long tokens. Offsets are zero-based, end-exclusive and measured in code points.
"""

import operator
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmeter.llm.columns import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "national_id", "secret")
BASE_KINDS = KINDS[:4]
CONTEXT_CHARS = 32


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost non-overlapping matches of `pattern`.

    `signs` lists substrings used to prefilter texts. This is only an optimization, so every match must
    contain one of them. If `signs` is empty, all texts are searched.
    """

    kind: str
    pattern: str
    signs: tuple[str, ...] = ()
    base: bool = False


_DIGITS = tuple("0123456789")
_AT = r"(?: ?[\[({]at[\])}] ?| at )"
_AT_SIGNS = ("at]", "at)", "at}", " at ")
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"

GENERATORS = (
    # Strict patterns. Matches that pass validation are always redacted, regardless of the model score.
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
        base=True,
    ),
    CandidateGenerator("ip", r"\d(?<!\d\d)\d*+(?:\.\d++){3}", _DIGITS, base=True),
    CandidateGenerator("card", r"\d(?:[ -]?\d)++", _DIGITS, base=True),
    CandidateGenerator("phone", r"\+\d[ ().\d-]+\d", ("+",), base=True),
    # Loose patterns, which also match order numbers, versions, hashes and plain prose.
    CandidateGenerator(
        "email",
        r"(?<![\p{L}\w.%+-])[\p{L}\w.%+-]++ ?@ ?[\p{L}\d-]++(?:\.[\p{L}\d-]++)*+",
        ("@",),
    ),
    CandidateGenerator(
        "email",
        rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[A-Za-z]{{2,}}+)++",
        _AT_SIGNS,
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?+\p{XDigit}{1,4}+){2,7}+", (":",)
    ),
    CandidateGenerator(
        "card",
        r"\d(?<!\d\d)(?:\d{12,18}+|\d{3}(?:[ .-]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{5})(?!\d)",
        _DIGITS,
    ),
    CandidateGenerator(
        "phone",
        r"(?=[+(\d])(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ ./-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
        _DIGITS,
    ),
    CandidateGenerator("phone", r"0(?<!\d0)\d(?:[ .-]\d\d){4}(?!\d)", ("0",)),
    CandidateGenerator(
        "national_id", r"\d(?<!\d\d)\d\d[ -]?\d\d[ -]?\d{4}(?!\d)", _DIGITS
    ),
    CandidateGenerator("secret", r"(?<![\w+-])(?![A-Z]?[a-z-]++(?![\w+]))[\w+-]{20,}+"),
    CandidateGenerator(
        "secret", r"(?<=[:=][ \"']{0,2})[^\s\"':=/][^\s\"']{7,}+", (":", "=")
    ),
)

# Context keywords that indicate each kind of PII, followed by those that indicate non-PII identifiers.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "address", "client", "host", "login from"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social security", "taxpayer", "passport"),
    "secret": ("token", "secret", "password", "passwd", "api_key", "key", "bearer"),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "tracking",
    "serial",
    "version",
    "commit",
    "checksum",
    "timestamp",
    "sku",
)
# Prefixes of well-known access key formats.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "sk-", "sk_live_", "xoxb-")


def extract_digits(value: Column) -> Column:
    """Return only the ASCII digits of a value."""
    return F.regexp_replace(value, r"\D", "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum of a short digit string. The sum is a multiple of 10 for a valid card number."""

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        value = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _is_card_number(value: Column, min_digits: int) -> Column:
    digits = extract_digits(value)
    return F.when(
        F.length(digits).between(min_digits, 19), luhn_sum(digits) % 10 == 0
    ).otherwise(False)


def is_valid_base(span: Column) -> Column:
    """Return whether a span comes from a base generator and passes validation for its kind."""
    has_valid_octets = F.forall(
        F.split(span.value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )
    return span.base & (
        F.when(span.kind == "ip", has_valid_octets)
        .when(span.kind == "card", _is_card_number(span.value, 16))
        .when(span.kind == "phone", F.length(extract_digits(span.value)).between(8, 15))
        .otherwise(True)
    )


def _find_matches(
    text: Column, has_digit: Column, generator: CandidateGenerator
) -> Column:
    may_match = (
        has_digit
        if generator.signs == _DIGITS
        else F.exists(F.lit(list(generator.signs)), text.contains)
    )
    return F.when(
        may_match if generator.signs else F.lit(True),
        F.struct(
            F.lit(generator.kind).alias("kind"),
            F.lit(generator.base).alias("base"),
            F.lit(generator.pattern).alias("pattern"),
            F.regexp_extract_all(text, F.lit(generator.pattern), 0).alias("found"),
        ),
    )


def _locate_matches(text: Column, matches: Column) -> Column:
    """Derive each match's offsets and surrounding context from the gaps between matches."""

    def build_spans(gaps: Column) -> Column:
        strides = F.transform(
            matches.found, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(strides, operator.add),
            lambda end, i: F.struct(
                matches.kind.alias("kind"),
                (end - F.length(matches.found[i])).alias("start"),
                end.alias("end"),
                matches.base.alias("base"),
                matches.found[i].alias("value"),
                F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    return let(F.split(text, matches.pattern), build_spans)


def find_candidates(text: Column) -> Column:
    """Return all candidate spans, which may overlap: `kind`, `start`, `end`, `base`, `value`, `before` and `after`."""
    all_matches = let(
        text.rlike(r"\d"),
        lambda has_digit: F.array(
            *[_find_matches(text, has_digit, generator) for generator in GENERATORS]
        ),
    )
    non_empty_matches = F.filter(
        all_matches, lambda matches: F.array_size(matches.found) > 0
    )
    return F.flatten(
        F.transform(non_empty_matches, lambda matches: _locate_matches(text, matches))
    )


def _has_preceding_cue(span: Column, cues: tuple[str, ...]) -> Column:
    return span.before.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}})")


def extract_features(span: Column) -> Column:
    """Build the feature vector used to score a candidate span."""
    value, length = span.value, F.length(span.value)

    def count_chars(pattern: str) -> Column:
        return length - F.length(F.regexp_replace(value, pattern, ""))

    format_features = [
        *[span.kind == kind for kind in KINDS],
        length,
        *[count_chars(pattern) for pattern in (r"\d", " ", r"\.", "-", ":", r"[(\[{]")],
        *[count_chars(pattern) / length for pattern in (r"\d", r"\p{Lu}", r"\p{Ll}")],
        *[
            value.rlike(prefix)
            for prefix in (
                r"\A\+",
                r"\A0",
                r"\A[3-6]",
                rf"\A(?:{'|'.join(KEY_PREFIXES)})",
            )
        ],
        value.rlike(r"\A\p{XDigit}++\z"),
        value.rlike(r"(?:\.|dot\W{1,2})[A-Za-z]{2,4}\z"),
        _is_card_number(value, 13),
    ]
    context_features = [
        F.coalesce(
            *[
                F.when(span.kind == kind, _has_preceding_cue(span, cues))
                for kind, cues in CUES.items()
            ]
        ),
        _has_preceding_cue(span, NON_PII_CUES),
        span.before.rlike(r"[:=][ \"']*\z"),
        span.before.rlike(r"(?:\w|\d[.-])\z") | span.after.rlike(r"\A(?:\w|[.-]\d)"),
        span.before.rlike(r"\d \z") | span.after.rlike(r"\A \d"),
    ]
    return F.array(
        *[feature.cast("double") for feature in format_features + context_features]
    )
