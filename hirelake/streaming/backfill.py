"""Backfill streaming state by replaying stored tables through a stream."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.plans.workspace import Workspace
from hirelake.sources import files
from hirelake.streaming.runtime import read_inbox_stream


def backfill(
    workspace: Workspace,
    tables: DataFrame | Sequence[DataFrame],
    start_stream: Callable[..., StreamingQuery],
    *,
    batches: int = 3,
    ascending_by: str | None = None,
) -> list[str]:
    """Replay each table into its inbox in the given number of ``batches``, running the stream after each one.

    Batches are unordered unless ``ascending_by`` names a numeric column of the table, in which case they
    arrive in ascending order with equal values in the same batch. Return the inbox paths, from which the
    stream can resume with live data.
    """
    spark, tables = workspace.spark, (
        [tables] if isinstance(tables, DataFrame) else tables
    )
    staging_dirs, inboxes = (
        [
            files.join_uri(workspace.root, subdir, f"{start_stream.__name__}-{index}")
            for index in range(len(tables))
        ]
        for subdir in ("backfill", "inbox")
    )
    for table, folder in zip(tables, staging_dirs):
        table.withColumn(
            "part", _batch_index(table, batches, ascending_by)
        ).write.partitionBy("part").parquet(folder)
    for batch_index in range(batches):
        streams = [
            read_inbox_stream(spark, inbox, table.schema)
            for table, inbox in zip(tables, inboxes)
        ]
        for folder, inbox in zip(staging_dirs, inboxes):
            for partition_dir in files.glob(
                spark, files.join_uri(folder, f"part={batch_index}")
            ):
                files.move(
                    spark,
                    partition_dir,
                    files.join_uri(inbox, f"backfill-{batch_index}"),
                )
        start_stream(workspace, *streams).awaitTermination()
    return inboxes


def _batch_index(table: DataFrame, batches: int, ascending_by: str | None) -> Column:
    if ascending_by not in table.columns:
        return F.pmod(F.xxhash64(*table.columns), F.lit(batches))
    bounds = table.approxQuantile(
        ascending_by, [index / batches for index in range(1, batches)], 0.01
    )
    return sum(
        (F.when(F.col(ascending_by) > bound, 1).otherwise(0) for bound in bounds),
        F.lit(0),
    )
