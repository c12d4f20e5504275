"""Streaming and batch cleaning profiles. Each is one projection, with no filtering or shuffle.

Apply these to raw pins only. Cleaning is not idempotent, because a cleaned ``save_location`` no
longer matches the raw format.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.functions import cleaning
from corkboard.schemas import PIN_FIELDS

CleaningRules = Mapping[str, Callable[[Column], Column]]

STREAM_RULES = {
    "follower_count": cleaning.followers,
    "save_location": cleaning.saved_folder,
    "downloaded": cleaning.flag,
    "pin_index": cleaning.narrow_index,
}
BATCH_RULES = STREAM_RULES | {
    "image_src": cleaning.secure_link,
    "tag_list": cleaning.real_tags,
    "is_image_or_video": cleaning.media_label,
}


def apply_rules(pins: DataFrame, rules: CleaningRules) -> DataFrame:
    """Apply each cleaning rule to its column, skipping missing columns."""
    cleaned_cols = {
        name: rules[name](F.col(name)) for name in pins.columns if name in rules
    }
    return pins.withColumns(cleaned_cols) if cleaned_cols else pins


def nullify_empty_strings(pins: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string-typed pin column."""
    string_cols = [
        name for name, dtype in pins.dtypes if dtype == "string" and name in PIN_FIELDS
    ]
    return apply_rules(pins, dict.fromkeys(string_cols, cleaning.empty_to_null))


def clean_for_stream(pins: DataFrame) -> DataFrame:
    """Clean the follower count, save location, download flag and index for streaming output."""
    return apply_rules(pins, STREAM_RULES)


def clean_for_serving(pins: DataFrame) -> DataFrame:
    """Apply the full cleaning profile for the serving table.

    Empty strings are converted to null last, to include any produced by the other rules.
    """
    return nullify_empty_strings(apply_rules(pins, BATCH_RULES))
