"""Select the top N rows per group, for groups of any size.

Spark plans a filter on ``row_number`` as a window group limit that also runs before the shuffle.
Each task therefore shuffles at most ``n`` rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in the ``place`` column."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(place, F.row_number().over(window)).filter(F.col(place) <= n)


def first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key when sorted by ``order_by``."""
    return top_n_per_group(df, key, order_by, 1, place="_place").drop("_place")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key. Nulls rank lowest."""
    return first(df, key, [F.desc(column) for column in order_by])
