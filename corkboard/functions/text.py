"""Extract tags, words and hosts from a pin's text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_set(tag_list: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, lowercase, non-empty tags.

    Return an empty array for null input.
    """
    tags = F.split(F.lower(F.coalesce(tag_list, F.lit(""))), ",")
    return F.array_remove(
        F.array_distinct(F.transform(tags, lambda tag: F.trim(tag))), ""
    )


def words(*columns: str) -> Column:
    """Tokenize text columns into lowercase words in any Unicode script, keeping duplicates."""
    text = F.lower(F.concat_ws(" ", *columns))
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def link_host(link: Column) -> Column:
    """Return the lowercase host of an ``https://`` URL without the port, or null for other text."""
    return F.nullif(
        F.lower(F.regexp_extract(link, r"^https://([^/:?#]*)", 1)), F.lit("")
    )
