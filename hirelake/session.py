"""SparkSession builder with the recommended configuration. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings allow compiled code to be reused across stages and streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The default batch of 4,096 rows can hold a gigabyte of pages per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("hirelake").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
