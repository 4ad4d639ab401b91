"""Data skew mitigation: hot key detection, salted joins and repartitioning."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake import settings
from hirelake.operators.keyed import join_on
from hirelake.sources.files import input_bytes

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 100
# Use more salts than tasks to reduce the imbalance from hash partitioning collisions.
_SALTS_PER_TASK = 16
# Spark's minimum file split is 4 MiB, but 256 KiB of compressed text is enough work for one task.
_SCAN_TASK_BYTES = 4 << 20
_TEXT_TASK_BYTES = 256 << 10


def hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Return a mapping from the ``xxhash64`` of each hot key to its fraction of all rows.

    A key is hot if it would fill half of an average shuffle partition, so there are at most twice as
    many hot keys as partitions, and only their hashes are collected. Hot keys are estimated from a
    sample; estimation errors affect load balancing but never correctness.
    """
    min_rows = settings.hot_key_rows(df.sparkSession)
    max_keys = 2 * settings.shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    hashes = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .select(F.xxhash64(*keys).alias("hash"))
    )
    key_counts = (
        hashes.rollup("hash").count().filter(F.col("count") >= min_rows * fraction)
    )
    top_counts = dict(
        key_counts.orderBy(F.desc("count"), "hash").limit(max_keys + 1).collect()
    )
    total = top_counts.pop(None, 0)
    return {
        key_hash: count / total
        for key_hash, count in top_counts.items()
        if count * max_keys >= total
    }


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    hot: dict[int, float] | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` with few rows per key.

    Hot keys are salted across tasks and their lookup rows are replicated for each salt. ``how`` is
    inner, left, left_semi or left_anti. Unless its :func:`hot_keys` are passed as ``hot``, ``df`` is
    read twice, so it should be a plain scan or materialized.
    """
    join = join_on if nulls_match else DataFrame.join
    hot = hot_keys(df, keys) if hot is None else hot
    if not hot:
        return join(df, lookup, list(keys), how)
    num_salts = _salt_count(
        keys, hot, _SALTS_PER_TASK * settings.shuffle_partitions(df.sparkSession)
    )
    # Unlike a random salt, a hash is deterministic across task retries. The partition ID spreads duplicate rows.
    salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_salts)
    salted = df.withColumn("_salt", F.when(num_salts > 1, salt).otherwise(0))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Broadcasting the skewed side would put all matches for a hot key in the one task that holds its lookup row.
    return join(
        disable_broadcast(salted), replicated_lookup, [*keys, "_salt"], how
    ).drop("_salt")


def _salt_count(keys: Sequence[str], hot: dict[int, float], total_salts: int) -> Column:
    """Return the number of salts for a row's key. Scaling it by key frequency bounds lookup replication."""
    hashes_by_salt_count = defaultdict(list)
    for key_hash, fraction in hot.items():
        hashes_by_salt_count[1 << int(fraction * total_salts).bit_length()].append(
            key_hash
        )
    salt_counts = [
        F.when(F.xxhash64(*keys).isin(hashes), count)
        for count, hashes in hashes_by_salt_count.items()
    ]
    return F.coalesce(*salt_counts, F.lit(1))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, because the optimizer estimates exploded data at its pre-explode size."""
    return df.hint("merge")


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side step, so it would shuffle every duplicate of a row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def repeat_rows(
    df: DataFrame, count_column: str, chunk_rows: int = 10_000
) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, in chunks distributed across tasks."""
    columns = [name for name in df.columns if name != count_column]
    chunk_starts = F.sequence(F.lit(0), F.col(count_column) - 1, F.lit(chunk_rows))
    chunks = df.filter(F.col(count_column) > 0).withColumn(
        "_start", F.explode(chunk_starts)
    )
    chunk_size = F.least(F.col(count_column) - F.col("_start"), F.lit(chunk_rows))
    # Chunks are tiny until exploded, so without an explicit partition count Spark would coalesce them into one task.
    repartitioned = chunks.repartition(
        settings.shuffle_partitions(df.sparkSession), *columns, "_start"
    )
    return repartitioned.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), chunk_size))
    ).select(columns)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition text that is expensive to process but too small on disk for its scan to use all cores.

    Larger inputs keep their scan partitioning to avoid shuffling text at scale.
    """
    size_bytes = input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _TEXT_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * max(1, size_bytes // _SCAN_TASK_BYTES)
        else df
    )
