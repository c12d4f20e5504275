"""JSON serialization and parsing for pin documents."""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

from corkboard.schemas import JSON_FIELD_NAMES

ASCII_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "writeNonAsciiCharacterAsCodePoint": "true",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_SENTINEL = token_hex(8)

# An unterminated string matches to the end of the document, so matching never restarts inside it.
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)(?:"|\\?\z)'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_MARKED_NUMBER_PATTERN = r"^(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?~\z"

MARKED_NULL = "null~"


def encode_pin() -> Column:
    """Serialize the 11 raw pin columns as single-line ASCII JSON, including null fields."""
    fields = (F.col(column).alias(name) for column, name in JSON_FIELD_NAMES.items())
    return F.to_json(F.struct(*fields), ASCII_JSON_OPTIONS)


def payload_text() -> Column:
    """Decode a message's ``payload`` as UTF-8. Invalid bytes become replacement characters."""
    return F.make_valid_utf8(F.col("payload").cast("string"))


def parse_with_sentinels(text: Column, object_type: str) -> Column:
    """Parse ``text`` between two sentinels; use :func:`unwrap_parsed_object` to get the object.

    ``from_json`` stops after the first value and ignores trailing content. Placing the text in an
    array between two sentinels detects this: both are parsed at the expected positions only if the
    text is exactly one value. ``object_type`` must be a map of strings, or a struct with a string
    field ``seal``.
    """
    sentinel = f'{{"seal":"{_SENTINEL}"}}'
    wrapped = F.concat(F.lit(f'{{"items":[{sentinel},'), text, F.lit(f",{sentinel}]}}"))
    return F.from_json(
        wrapped, f"items array<{object_type}>, damage string", _STRICT_JSON_OPTIONS
    )


def unwrap_parsed_object(parsed: Column) -> Column:
    """Extract the object from a :func:`parse_with_sentinels` result.

    Return null unless the input was exactly one strictly valid JSON object.
    """
    items = parsed["items"]
    is_valid = (
        parsed["damage"].isNull()
        & (F.size(items) == 3)
        & (F.get(items, 0)["seal"] == _SENTINEL)
        & (F.get(items, 2)["seal"] == _SENTINEL)
    )
    return F.when(is_valid, F.get(items, 1))


def extract_json_integer(value: Column, sql_type: str) -> Column:
    """Cast a variant to ``sql_type`` if it is a JSON integer that fits, otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(sql_type))


def mark_values(document: Column) -> Column:
    """Like :func:`mark_strings`, but also quote numbers and ``null`` with a ``~`` suffix.

    This preserves each field's JSON type and each number's exact digits when parsed as strings.
    Numbers used as keys are left unquoted so that a malformed document stays malformed.
    """
    pattern = rf"{_JSON_STRING_PATTERN}|((?>{_JSON_NUMBER_PATTERN}|null))(?!\s*:)"
    return F.regexp_replace(document, pattern, '"$2~$1"')


def parse_marked_string(value: Column) -> Column:
    """Return the text of a :func:`mark_values` value, or null if it was not a JSON string."""
    return F.when(value.startswith("~"), unmark(value))


def parse_marked_integer(value: Column, sql_type: str) -> Column:
    """Parse a :func:`mark_values` value as an integer of ``sql_type``.

    Return null if it is not an integer or is out of range. ``12.0``, ``1e3``, ``"+12"`` and
    ``true`` are also accepted. The decimal point is shifted using string operations, since casting
    to double would lose precision.
    """
    sign, int_part, fraction, exponent_str = (
        F.regexp_extract(value, _MARKED_NUMBER_PATTERN, n) for n in range(1, 5)
    )
    digits = F.rtrim(F.concat(int_part, fraction), F.lit("0"))
    exponent = (
        F.when(exponent_str == "", 0)
        .otherwise(exponent_str.try_cast("int"))
        .cast("bigint")
    )
    n_zeros = exponent + F.length(int_part) - F.length(digits)
    integer_str = (
        F.when(value.rlike(r"^(~[+-]?[0-9]+|-?[0-9]+~)\z"), F.btrim(value, F.lit("~")))
        .when(value == "true", "1")
        .when((value == "false") | ((int_part != "") & (digits == "")), "0")
        .when(
            n_zeros.between(0, 18),
            F.concat(sign, digits, F.repeat(F.lit("0"), n_zeros)),
        )
    )
    return integer_str.try_cast(sql_type)


def mark_strings(document: Column) -> Column:
    """Prefix every string in a JSON document, including keys, with ``~``.

    Parsing into a map of strings would otherwise make ``12`` and ``"12"`` indistinguishable.
    """
    return F.regexp_replace(document, _JSON_STRING_PATTERN, '"~$1"')


def unmark(text: Column) -> Column:
    """Strip the prefix added by :func:`mark_strings` from a parsed string."""
    return F.substr(text, F.lit(2))


def infer_json_type(value: Column) -> Column:
    """Infer the JSON type of a value parsed as a string after :func:`mark_strings`."""
    first_char = F.left(value, F.lit(1))
    return (
        F.when(value.isNull(), "null")
        .when(first_char == "~", "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .when(value.rlike(r"^-?[0-9]+\z"), "integer")
        .otherwise("fraction")
    )
