"""An optimizer barrier for evaluating expensive columns exactly once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind an optimizer barrier so downstream operators cannot re-evaluate them.

    Catalyst inlines a projected expression into every filter that uses it, so a JSON string could
    be parsed many times. It does not inline through a generator, even one that yields a single row.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))
