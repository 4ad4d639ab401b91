"""Scratch folders and intermediate tables on storage shared by all executors."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from hirelake import settings
from hirelake.sources.files import TemporaryFolder

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _temporary_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not settings.is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = f"file://{tempfile.gettempdir()}"
    return TemporaryFolder(spark, checkpoint_dir, f"hirelake-{label}")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application.

    Only a local session, whose tasks all see one disk, may leave that setting out.
    """
    return _temporary_folder(spark, label).uri


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a table under ``spark.checkpoint.dir`` and read them from there.

    This cuts the lineage, survives the loss of executors and tells the optimizer the true size. The
    table lasts until the enclosing :func:`intermediate_tables` block ends, or else the application.
    """
    return _write_table(df, _cleanup.get())[0]


def _write_table(
    df: DataFrame, cleanup: ExitStack | None
) -> tuple[DataFrame, TemporaryFolder]:
    spark = df.sparkSession
    folder = _temporary_folder(spark, "step")
    if cleanup is not None:
        cleanup.callback(folder.remove)
    df.write.mode("append").parquet(folder.uri)
    return spark.read.schema(df.schema).parquet(folder.uri), folder


class RollingTable:
    """A checkpoint table for iterative jobs that retains only its latest version.

    That version is deleted with the cleanup scope that was active when this object was created.
    """

    def __init__(self) -> None:
        self._cleanup = _cleanup.get()
        self._folder: TemporaryFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, which may be derived from the previous version, and then delete that version."""
        table, folder = _write_table(df, self._cleanup)
        if self._folder is not None:
            self._folder.remove()
        self._folder = folder
        return table


@contextmanager
def intermediate_tables() -> Iterator[None]:
    """Delete the tables materialized inside the block or decorated job when it exits."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Materialize the decorated function's result and delete its intermediate tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        result = RollingTable()
        with intermediate_tables():
            return result.advance(job(*args, **kwargs))

    return wrapper
