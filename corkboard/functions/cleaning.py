"""Column-level cleaning rules.

Every rule is case-sensitive, propagates nulls and returns null for invalid input instead of
failing, even in ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw value formats used by the collectors, and their normalized equivalents.
COUNT_SUFFIX_ZEROS = {"k": "000", "M": "000000", "B": "000000000"}
LINK_PREFIX = "https"
SAVE_LOCATION_PREFIX = "Local save in"
NO_TAGS_MARKER = "N,o, ,T,a,g,s,"
MULTI_MEDIA_PREFIX = "multi"
MULTI_MEDIA_LABEL = "multi-video"

_INTEGER_PART_PATTERN = r"^[+-]?[0-9]+(?=(\.[0-9]*)?\z)"


def followers(count: Column, exact: bool = False) -> Column:
    """Parse a count such as ``742``, ``12 000``, ``25k`` or ``3M`` as a 64-bit integer.

    By default, fractions are truncated before scaling to match the serving table's existing
    behavior, so ``1.5k`` is 1000. With ``exact`` it is 1500. Scaling appends digits to the string,
    which avoids floating-point error and lets a single cast detect any overflow.
    """
    number = F.replace(count, F.lit(" "))
    low_digits = F.lit("")
    for suffix, zeros in COUNT_SUFFIX_ZEROS.items():
        has_suffix = count.endswith(suffix)
        number = F.when(has_suffix, F.trim(F.replace(count, F.lit(suffix)))).otherwise(
            number
        )
        low_digits = F.when(has_suffix, zeros).otherwise(low_digits)
    if exact:
        fraction = F.regexp_extract(number, r"\.([0-9]*)", 1)
        low_digits = F.left(F.concat(fraction, low_digits), F.length(low_digits))
    return F.concat(
        F.regexp_substr(number, F.lit(_INTEGER_PART_PATTERN)), low_digits
    ).try_cast("bigint")


def secure_link(link: Column) -> Column:
    """Return the link if it starts with ``https``; error messages and other text become null."""
    return F.when(link.startswith(LINK_PREFIX), link)


def saved_folder(note: Column) -> Column:
    """Extract the folder from a collector's save location, or null if the prefix is missing."""
    return F.when(
        note.startswith(SAVE_LOCATION_PREFIX),
        F.replace(note, F.lit(SAVE_LOCATION_PREFIX + " ")),
    )


def real_tags(tag_list: Column) -> Column:
    """Return the tag list, or null if it is the collector's "no tags" placeholder."""
    return F.when(~tag_list.startswith(NO_TAGS_MARKER), tag_list)


def flag(number: Column) -> Column:
    """Convert a number to a boolean: false for 0, true for any other number."""
    return number != 0


def narrow_index(index: Column) -> Column:
    """Cast the index to a 32-bit integer, returning null on overflow."""
    return F.when(fits_int32(index), index.try_cast("int"))


def fits_int32(number: Column) -> Column:
    """Return whether the number is within the signed 32-bit integer range."""
    return number.between(-(2**31), 2**31 - 1)


def media_label(label: Column) -> Column:
    """Normalize all variants of the multi-part media label to a single value."""
    return F.when(label.startswith(MULTI_MEDIA_PREFIX), MULTI_MEDIA_LABEL).otherwise(
        label
    )


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))
