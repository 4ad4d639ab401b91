"""Range predicates for skipping data in a sorted Parquet table that cannot match a batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_RANGES = 64


def prefilter_by_ranges(df: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to a superset of the rows whose ``column`` value, including null, appears in ``batch``."""
    return df.filter(build_range_predicate(batch, column))


def build_range_predicate(batch: DataFrame, column: str) -> Column:
    """Build a predicate that matches every value of ``column`` in ``batch``, including null.

    The batch's distinct values are covered by a bounded number of ranges, which reduce to single values at
    low cardinality. Predicate pushdown then skips Parquet files, row groups and pages outside all ranges.
    """
    partitioned = (
        batch.select(column).distinct().repartitionByRange(_NUM_RANGES, column)
    )
    bounds = partitioned.groupBy(F.spark_partition_id()).agg(
        F.min(column), F.max(column), F.bool_or(F.isnull(column))
    )
    value, predicates = F.col(column), []
    for _, low, high, has_null in bounds.collect():
        if low is not None:
            predicates.append(value == low if low == high else value.between(low, high))
        if has_null:
            predicates.append(value.isNull())
    return _any_of(predicates)


def _any_of(predicates: list[Column]) -> Column:
    mid = len(predicates) // 2
    return (
        _any_of(predicates[:mid]) | _any_of(predicates[mid:])
        if mid
        else next(iter(predicates), F.lit(False))
    )
