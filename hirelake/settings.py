"""Tuning settings, read from the Spark session so that they can be set with ``--conf``."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.hirelake.hotKeyRows"
BROADCAST_BYTES = "spark.hirelake.broadcastBytes"
PYTHON_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def hot_key_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which a hot key may be split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "20000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast filter or dictionary."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def limit_python_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MiB (Spark's default is 64 MiB), unless already configured.

    Spark reads this setting only at execution time, so it remains set for the rest of the session.
    """
    if spark.conf.get(PYTHON_BATCH_BYTES, None) is None:
        spark.conf.set(PYTHON_BATCH_BYTES, str(4 << 20))


@contextmanager
def defaults(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``values`` for config keys that are not already set on the session."""
    missing = {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)
