"""Phone number normalization and prefix bucketing. Elsewhere, phone numbers are treated as opaque strings."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmeter.functions.text import FULL_WIDTH_DIGITS, parse_long

# Maps each bucket to its inclusive range of three-digit prefixes.
PREFIX_RANGES = {0: (130, 139), 1: (150, 159), 2: (180, 189)}
OTHER_BUCKET = 3
# Sentinel for phones without a valid prefix, used in summaries that must account for every phone.
NO_BUCKET = -1
PREFIX_LENGTH = 3
# Formatting characters to strip from phone numbers.
PUNCTUATION = ' -"'


def phone_prefix(phone: Column) -> Column:
    """Return the first three characters of the phone number, or the whole string if it is shorter."""
    return F.substring(phone, 1, PREFIX_LENGTH)


def prefix_bucket(phone: Column) -> Column:
    """Return the phone's bucket, or null if its prefix is too short or not numeric."""
    prefix = F.when(F.length(phone) >= PREFIX_LENGTH, parse_long(phone_prefix(phone)))
    bucket = F.when(prefix.isNull(), None)
    for bucket_id, (low, high) in PREFIX_RANGES.items():
        bucket = bucket.when(prefix.between(low, high), bucket_id)
    return bucket.otherwise(OTHER_BUCKET)


def clean_phone(phone: Column) -> Column:
    """Normalize a phone number to digits-only national format, leaving unparseable values unchanged."""
    normalized = F.translate(phone, FULL_WIDTH_DIGITS + PUNCTUATION, string.digits)
    national_number = F.regexp_replace(normalized, r"\A(?:\+86|0086)", "")
    return F.when(national_number.rlike(r"\A[0-9]+\z"), national_number).otherwise(
        phone
    )
