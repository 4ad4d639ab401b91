"""Read inbox folders as streams and start streaming queries that checkpoint to a workspace."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hirelake import settings
from hirelake.plans.workspace import Workspace
from hirelake.sources import files
from hirelake.sources.scratch import intermediate_tables

# The default state store keeps all state on the executor heap. A query copies its configuration at startup.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox_stream(
    spark: SparkSession, inbox: str, schema: StructType, max_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under ``inbox``, in micro-batches of at most ``max_bytes``."""
    files.make_folder(spark, inbox)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default, Spark ignores files modified more than a week before the newest file.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader if max_bytes is None else reader.option("maxBytesPerTrigger", max_bytes)
    ).parquet(inbox)


def start(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``write_batch``, which must be idempotent.

    With an ``interval`` such as ``"1 minute"``, the query keeps running; without one, it processes the
    available data and stops. In both cases, a restart resumes from the checkpoint.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", files.join_uri(workspace.root, "progress", name))
        .foreachBatch(intermediate_tables()(write_batch))
        .trigger(**trigger)
    )
    spark = stream.sparkSession
    default_conf = dict(_ROCKSDB_STATE_CONF)
    if settings.is_local(spark):
        # Each shuffle partition has its own state store, and the default of 200 overloads a single machine.
        default_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with settings.defaults(spark, default_conf):
        return writer.start()
