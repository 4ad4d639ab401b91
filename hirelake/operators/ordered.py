"""Row numbering and window functions that avoid moving a whole table or skewed group to one partition."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hirelake import settings
from hirelake.functions.text import as_column
from hirelake.operators.skew import hot_keys
from hirelake.sources.scratch import materialize

# monotonically_increasing_id stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1
# Use more slices than tasks to reduce the imbalance from hash partitioning collisions.
_SLICES_PER_TASK = 4


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, start: int = 1
) -> DataFrame:
    """Add ``output_column`` with consecutive row numbers from ``start``, ordered by ``order_by``.

    Each task numbers one sorted range partition; only partition counts are collected, to compute the
    offsets. The partitions are materialized first because Spark resamples range boundaries on every sort.
    """
    # The source partition ID breaks ties, so a long run of equal rows can span several range partitions.
    sort_keys = [*order_by, "_origin"]
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *sort_keys
    )
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partitioned = partitioned.sortWithinPartitions(*sort_keys).select(
        *df.columns, F.spark_partition_id().alias("_range"), position.alias("_position")
    )
    partitioned = materialize(partitioned)
    row_counts = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    offset = F.lit(list(offsets))[F.col("_range")]
    return partitioned.select(
        (offset + F.col("_position")).alias(output_column), *df.columns
    )


@dataclass(frozen=True)
class Analytic:
    """A window function that can be computed over a group split into ordered slices."""

    over_rows: Callable[[WindowSpec], Column]
    """Evaluates the function over the ordered rows of one slice or a whole group."""
    summary: Callable[[Column], Column]
    """Builds the partial aggregate of a slice, given its sort key."""
    over_slices: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry value from the partial aggregates of the group's slices."""
    combine: Callable[[Column, Column], Column]
    """Merges the slice-local value and the carry value into the final result."""


WindowSteps = Sequence[dict[str, Analytic]]


def _running_aggregate(
    aggregate: Callable[[Column], Column], column: Column, combine: Callable
) -> Analytic:
    return Analytic(
        lambda window: aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        lambda sort_key: aggregate(column),
        lambda summary, window: aggregate(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine,
    )


def _offset_analytic(
    offset_fn: Callable[[Column], Column], boundary_fn: Callable, column: Column | str
) -> Analytic:
    # Wrap in a struct to distinguish an adjacent null value from having no adjacent row in this slice.
    wrapped = F.struct(as_column(column).alias("value"))
    return Analytic(
        lambda window: offset_fn(wrapped).over(window),
        lambda sort_key: boundary_fn(wrapped, sort_key),
        lambda summary, window: offset_fn(summary).over(window),
        lambda local, carry: F.coalesce(local, carry)["value"],
    )


def running_sum(column: Column | str) -> Analytic:
    """Compute the group's cumulative sum of a non-null integer or boolean column, including the current row."""
    column = as_column(column).cast("bigint")
    return _running_aggregate(
        F.sum, column, lambda local, carry: local + F.coalesce(carry, F.lit(0))
    )


def row_no() -> Analytic:
    """Compute the 1-based row number within the group."""
    return running_sum(F.lit(1))


def running_min(column: Column | str) -> Analytic:
    """Compute the group's cumulative minimum, including the current row and ignoring nulls."""
    return _running_aggregate(F.min, as_column(column), F.least)


def running_max(column: Column | str) -> Analytic:
    """Compute the group's cumulative maximum, including the current row and ignoring nulls."""
    return _running_aggregate(F.max, as_column(column), F.greatest)


def group_sum(column: Column | str) -> Analytic:
    """Sum a non-null integer or boolean column over the entire group."""
    total = F.sum(as_column(column).cast("bigint"))
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Analytic(
        lambda window: total.over(window.rowsBetween(*unbounded_frame)),
        lambda sort_key: total,
        lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*unbounded_frame)
        ),
        lambda local, carry: F.coalesce(carry, local),
    )


def lag_value(column: Column | str) -> Analytic:
    """Get the value from the previous row in the group, or null for the first row."""
    return _offset_analytic(F.lag, F.max_by, column)


def lead_value(column: Column | str) -> Analytic:
    """Get the value from the next row in the group, or null for the last row."""
    return _offset_analytic(F.lead, F.min_by, column)


def with_window_columns(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *steps: dict[str, Analytic],
) -> DataFrame:
    """Add window columns over each group in ascending ``order_by`` order, which must have no ties.

    Each step maps new column names to analytics and may reference columns from earlier steps. Non-skewed
    groups use a regular window. Skewed groups, or the whole table if ``group_by`` is empty, are split
    into sorted slices that are windowed independently and then adjusted using per-slice partial aggregates.
    """
    if not group_by:
        return _apply_sliced_windows(df, group_by, order_by, steps)
    df = materialize(df)
    if not (hot := hot_keys(df, group_by)):
        return _apply_group_windows(df, group_by, order_by, steps)
    is_hot = F.xxhash64(*group_by).isin(list(hot))
    non_skewed = _apply_group_windows(df.filter(~is_hot), group_by, order_by, steps)
    return non_skewed.unionByName(
        _apply_sliced_windows(df.filter(is_hot), group_by, order_by, steps)
    )


def _apply_group_windows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], steps: WindowSteps
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    for step in steps:
        df = df.withColumns(
            {
                name: fn.combine(fn.over_rows(window), F.lit(None))
                for name, fn in step.items()
            }
        )
    return df


def _apply_sliced_windows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], steps: WindowSteps
) -> DataFrame:
    num_partitions = settings.shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionByRange(
        _SLICES_PER_TASK * num_partitions, *group_by, *order_by
    )
    df = materialize(
        partitioned.withColumn(
            "_slice", F.struct(F.spark_partition_id().alias("_no"), *group_by)
        )
    )
    sort_key = F.struct(*order_by)
    local_window = Window.partitionBy("_slice").orderBy(*order_by)
    # This window has one row per slice of a group, so its size is bounded by the number of range partitions.
    summary_window = Window.partitionBy(
        *[F.col("_slice")[name] for name in group_by]
    ).orderBy("_slice._no")
    for step in steps:
        summaries = df.groupBy("_slice").agg(
            *[fn.summary(sort_key).alias(name) for name, fn in step.items()]
        )
        carry_df = summaries.withColumns(
            {
                name: fn.over_slices(F.col(name), summary_window)
                for name, fn in step.items()
            }
        )
        df = df.repartition(num_partitions, "_slice").join(carry_df, "_slice")
        df = df.withColumns(
            {
                name: fn.combine(fn.over_rows(local_window), F.col(name))
                for name, fn in step.items()
            }
        )
    return df.drop("_slice")
