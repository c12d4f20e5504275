"""Window functions over groups that are too large for one task.

A standard window shuffles an entire group to one task. This module first splits each group into
blocks of consecutive rows. One window runs within each block, a second runs over per-block
aggregates, and the two results are merged for each row.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from corkboard.operators.skew import HotKeys
from corkboard.scratch import materialize

BLOCK_COLUMN = "block"

# A block of distinct integers holds at most 2 ** INTEGER_BLOCK_BITS rows.
INTEGER_BLOCK_BITS = 18

# Called as evaluator(df, name=measure, ...); adds one column per measure.
WindowEvaluator = Callable[..., DataFrame]


class WindowMeasure(NamedTuple):
    """A window function decomposed for evaluation across block boundaries.

    ``within`` evaluates the function over a window of rows. ``summarise`` aggregates a block, given
    its rows' sort key. ``across`` computes each block's carry-in value from a window over those
    aggregates, and ``merge`` combines it with a row's block-local result.
    """

    within: Callable[[WindowSpec], Column]
    summarise: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def running_total(value: Column) -> WindowMeasure:
    """Build a measure for the cumulative sum of a non-null ``value``, including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summarise=lambda sort_key: F.sum(value),
        across=lambda block_sum, window: F.sum(block_sum).over(
            _preceding_rows_window(window)
        ),
        merge=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def total(value: Column) -> WindowMeasure:
    """Build a measure for the sum of ``value`` over the entire group."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        within=lambda window: F.sum(value).over(window.rowsBetween(*full_frame)),
        summarise=lambda sort_key: F.sum(value),
        across=lambda block_sum, window: F.sum(block_sum).over(
            window.rowsBetween(*full_frame)
        ),
        merge=lambda local, carry: carry,
    )


def preceding_max(value: Column) -> WindowMeasure:
    """Build a measure for the maximum ``value`` over all preceding rows."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(_preceding_rows_window(window)),
        summarise=lambda sort_key: F.max(value),
        across=lambda block_max, window: F.max(block_max).over(
            _preceding_rows_window(window)
        ),
        merge=F.greatest,
    )


def preceding_min(value: Column) -> WindowMeasure:
    """Build a measure for the minimum ``value`` over all preceding rows."""
    return WindowMeasure(
        within=lambda window: F.min(value).over(_preceding_rows_window(window)),
        summarise=lambda sort_key: F.min(value),
        across=lambda block_min, window: F.min(block_min).over(
            _preceding_rows_window(window)
        ),
        merge=F.least,
    )


def lag_value(value: Column) -> WindowMeasure:
    """Build a lag measure for a non-null ``value``. A group's first row gets null."""
    return WindowMeasure(
        within=lambda window: F.lag(value).over(window),
        summarise=lambda sort_key: F.max_by(value, sort_key),
        across=lambda block_last, window: F.lag(block_last).over(window),
        merge=F.coalesce,
    )


def lead_value(value: Column) -> WindowMeasure:
    """Build a lead measure for a non-null ``value``. A group's last row gets null."""
    return WindowMeasure(
        within=lambda window: F.lead(value).over(window),
        summarise=lambda sort_key: F.min_by(value, sort_key),
        across=lambda block_first, window: F.lead(block_first).over(window),
        merge=F.coalesce,
    )


def with_integer_blocks(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``block`` without a shuffle, using an integer sort key that is unique within a group."""
    return df.withColumn(BLOCK_COLUMN, F.shiftright(order_col, INTEGER_BLOCK_BITS))


def with_range_blocks(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``block`` for any sort order, using range partitioning to balance block sizes.

    Range boundaries are nondeterministic, so the result is materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols)
    return materialize(partitioned.withColumn(BLOCK_COLUMN, F.spark_partition_id()))


def apply_block_windows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over each group sorted ascending by ``order_cols``.

    ``df`` is scanned twice and must have a ``block`` column that is non-decreasing in that order.
    """
    # A struct join key matches null group keys and lets the join reuse the window's shuffle.
    keyed_df = df.withColumn("_part", F.struct(*group_cols, BLOCK_COLUMN))
    sort_key = F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)
    block_aggregates = keyed_df.groupBy(*group_cols, BLOCK_COLUMN).agg(
        *(measure.summarise(sort_key).alias(name) for name, measure in measures.items())
    )
    cross_block_window = Window.partitionBy(*group_cols).orderBy(BLOCK_COLUMN)
    carry_df = block_aggregates.select(
        F.struct(*group_cols, BLOCK_COLUMN).alias("_part"),
        F.struct(
            *(
                measure.across(F.col(name), cross_block_window).alias(name)
                for name, measure in measures.items()
            )
        ).alias("_carried"),
    )

    local_window = Window.partitionBy("_part").orderBy(*order_cols)
    local_cols = {
        name: measure.within(local_window) for name, measure in measures.items()
    }
    merged_cols = {
        name: measure.merge(F.col(name), F.col("_carried")[name])
        for name, measure in measures.items()
    }
    has_carry = F.expr(" OR ".join(f"_carried.{name} IS NOT NULL" for name in measures))
    return (
        keyed_df.withColumns(local_cols)
        .join(carry_df.filter(has_carry), "_part", "left")
        .withColumns(merged_cols)
        .drop("_part", "_carried")
    )


def apply_skew_aware_windows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    transform: Callable[[DataFrame, WindowEvaluator], DataFrame],
) -> DataFrame:
    """Run ``transform(df, evaluator)``, where ``evaluator`` computes measures over entire groups.

    Only groups with hot keys are split into blocks. The rest use standard windows, which share one
    shuffle and one sort no matter how often ``evaluator`` is called.
    """

    def evaluate_standard(subset_df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(*order_cols)
        return subset_df.withColumns(
            {name: measure.within(window) for name, measure in measures.items()}
        )

    def evaluate_blockwise(
        subset_df: DataFrame, **measures: WindowMeasure
    ) -> DataFrame:
        blocks = (
            materialize(subset_df)
            if BLOCK_COLUMN in subset_df.columns
            else with_range_blocks(subset_df, group_cols, order_cols)
        )
        return apply_block_windows(blocks, group_cols, order_cols, **measures)

    hot_keys = HotKeys.of(df, group_cols)
    regular_df, skewed_df = hot_keys.split(df)
    result = transform(regular_df.repartition(*group_cols), evaluate_standard)
    if hot_keys:
        result = result.unionByName(
            transform(skewed_df, evaluate_blockwise).drop(BLOCK_COLUMN)
        )
    return result


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
