"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.ordered import group_sum, with_window_columns, running_sum


def exact_quantiles(
    df: DataFrame, group_by: Sequence[str], value: str, **quantiles: float
) -> DataFrame:
    """Compute ``count`` and each named quantile of ``value`` per group, using linear interpolation.

    Spark's ``percentile`` holds all of a group's values in one task's memory. This function instead counts
    each distinct value and looks up each quantile by its position in the cumulative counts.
    """
    counts = (
        df.dropna(subset=value)
        .groupBy(*group_by, value)
        .agg(F.count("*").alias("_times"))
    )
    cumulative = with_window_columns(
        counts,
        group_by,
        [value],
        {"_up_to": running_sum("_times"), "_size": group_sum("_times")},
    )

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("_size") - 1) * probability
        lower, upper = (
            F.min(F.when(F.col("_up_to") > round_fn(position), F.col(value)))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    quantile_columns = [
        interpolate_quantile(probability).alias(name)
        for name, probability in quantiles.items()
    ]
    return cumulative.groupBy(*group_by).agg(
        F.max("_size").alias("count"), *quantile_columns
    )
