"""Tiled pairwise comparison for groups too large for a single task. Each tile is a pair of blocks."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.skew import skew_join
from hirelake.sources.scratch import materialize


def in_tiles(members: DataFrame, group_key: str) -> DataFrame:
    """Replicate each member (``set_no``, ``load``, ``settled``) to every ``tile`` it belongs to.

    Each group is hash-partitioned into blocks with a total load of about 1. A tile pairs two blocks, or
    a block with itself. Each pair of members appears in exactly one tile with opposite ``side`` values
    (-1 and 1, or both 0). Members marked ``settled`` are already known to be connected and are never
    paired with each other, so the cost of a near-duplicate group scales with its unsettled members.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.least("load", F.lit(1.0))).otherwise(0.0))
        )

    settled = F.col("settled")
    counts = members.groupBy(group_key).agg(
        count_blocks(~settled).alias("open_blocks"),
        count_blocks(settled).alias("settled_blocks"),
    )
    df = skew_join(members, materialize(counts.filter("open_blocks > 0")), [group_key])
    set_hash = F.xxhash64("set_no")
    open_blocks = F.col("open_blocks")
    block = F.when(settled, open_blocks + F.pmod(set_hash, "settled_blocks")).otherwise(
        F.pmod(set_hash, open_blocks)
    )
    n_paired_blocks = F.when(settled, open_blocks).otherwise(
        open_blocks + F.col("settled_blocks")
    )
    df = df.withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
    tile = F.xxhash64(group_key, F.least(block, "other"), F.greatest(block, "other"))
    return df.select(
        *members.columns,
        tile.alias("tile"),
        F.signum(block - F.col("other")).cast("int").alias("side"),
    )


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest id in its connected component, reducing a task's edges to star graphs."""
    labels = np.arange(n_nodes)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels
