"""Landing object keys, serving table keys and content hashes for pins."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID_GROUPS = [rf"\p{{XDigit}}{{{width}}}" for width in (8, 4, 4, 4, 12)]

# Unlike $, \z does not match before a trailing newline.
_UUID_PATTERN = rf"^{'-'.join(_UUID_GROUPS)}\z"
_BARE_UUID_PATTERN = rf"^({')('.join(_UUID_GROUPS)})\z"

# Use a zero-width lookahead so that overlapping UUIDs are also matched.
_EMBEDDED_UUID_PATTERN = rf"(?=({'-'.join(_UUID_GROUPS)}))"
_UUID_DELIMITER_PATTERN = r"[ \t\r\n{}-]"

OBJECT_SUFFIX = ".json"

# Matches a landing key and captures its index and date.
LANDING_KEY_PATTERN = r"^(-?[0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json\z"


def is_uuid(text: Column) -> Column:
    """Return whether the text is exactly 8-4-4-4-12 hex digits, ignoring case. False for null."""
    return text.isNotNull() & text.rlike(_UUID_PATTERN)


def pin_key(unique_id: Column) -> Column:
    """Return the serving table key: the lowercase UUID, or null if the ID is not a valid UUID."""
    return F.when(is_uuid(unique_id), F.lower(unique_id))


def repair_uuid_key(unique_id: Column) -> Column:
    """Normalize an ID to a lowercase, hyphenated UUID.

    Return null unless it is exactly 32 hex digits, ignoring whitespace, braces and hyphens.
    """
    digits = F.regexp_replace(unique_id, _UUID_DELIMITER_PATTERN, "")
    hyphenated = F.regexp_replace(digits, _BARE_UUID_PATTERN, "$1-$2-$3-$4-$5")
    return F.when(digits.rlike(_BARE_UUID_PATTERN), F.lower(hyphenated))


def extract_uuid_keys(text: Column) -> Column:
    """Extract all UUIDs in the text as a lowercase, comma-separated string. Empty for null."""
    return F.lower(
        F.concat_ws(",", F.regexp_extract_all(text, F.lit(_EMBEDDED_UUID_PATTERN), 1))
    )


def landing_key(pin_index: Column, timestamp: Column) -> Column:
    """Return the object key ``{index}_{YYYY-MM-DD}.json``, or null if the index is null.

    The date comes from the message timestamp, not processing time, so replays produce the same keys.
    """
    date_str = timestamp.cast("date").cast("string")
    return F.concat(
        pin_index.cast("string"), F.lit("_"), date_str, F.lit(OBJECT_SUFFIX)
    )


def is_pin_object(object_key: Column) -> Column:
    """Return whether an object key matches ``*.json`` at the top level of its bucket."""
    return object_key.endswith(OBJECT_SUFFIX) & ~object_key.contains("/")


def fingerprint(*columns: str) -> Column:
    """Return a 32-byte SHA-256 digest of the given columns for null-safe equality checks.

    Jobs that only compare content shuffle this digest instead of long strings. The values are
    length-prefixed so that a string cannot be mistaken for a null or for two separate values.
    """
    values = [F.col(column).cast("string") for column in columns]
    lengths = [
        F.coalesce(F.octet_length(value).cast("string"), F.lit("null"))
        for value in values
    ]
    return F.unhex(F.sha2(F.concat_ws(",", *lengths, *values), 256))
