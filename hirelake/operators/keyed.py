"""Null-safe deduplication and joins by key.

Deduplication uses aggregation instead of a window, so each task reduces its rows to one per key
before the shuffle, regardless of key skew.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, optimized for string or struct aggregates.

    Spark uses sort-based aggregation for these types. Grouping by a hash first lets the sort compare
    one number instead of long strings with common prefixes.
    """
    grouped = df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
    return grouped.agg(*[expr.alias(name) for name, expr in aggregates.items()]).drop(
        "_hash"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, nulls first. The remaining columns break ties."""
    tiebreakers = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    deduplicated = aggregate_by_key(
        df, keys, _first=F.min(F.struct(*order_by, *tiebreakers))
    )
    return deduplicated.select(
        [name if name in keys else f"_first.{name}" for name in df.columns]
    )


def first_per_new_key(
    df: DataFrame, existing: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply :func:`first_per_key`, keeping only keys that are not in ``existing``.

    Existing keys are unioned in as rows that sort first, so the deduplication and the anti-join
    share a single shuffle.
    """
    combined = union_all(
        df.withColumn("_new", F.lit(True)),
        existing.select(*keys, F.lit(False).alias("_new")),
    )
    return (
        first_per_key(combined, keys, ["_new", *order_by]).filter("_new").drop("_new")
    )


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. Each join key appears once in the output."""
    right_keys = {name: f"_other_{name}" for name in keys}
    key_conditions = [F.col(name).eqNullSafe(F.col(right_keys[name])) for name in keys]
    condition = reduce(
        operator.and_,
        key_conditions,
        F.xxhash64(*keys) == F.xxhash64(*right_keys.values()),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
