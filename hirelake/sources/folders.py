"""Read crawler output folders as DataFrames with one whole file per row."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import settings
from hirelake.functions.names import base_name
from hirelake.operators.skew import skew_join
from hirelake.schemas import TEXT, TIME, schema
from hirelake.sources.files import join_uri

_CAPTURE_NAME_PATTERN = r"\Arun(-?[0-9]+)_page(-?[0-9]+)\.html\z"
_SMALL_FILES_CONF = {
    # The default open cost of 4 MiB limits each task to 32 files, however small they are.
    "spark.sql.files.openCostInBytes": str(64 << 10),
    # Block location lookups slow down file listing, and a task's files are spread across nodes anyway.
    "spark.sql.sources.ignoreDataLocality": "true",
}


def small_files_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context that allows about 2,000 files per scan task. It must wrap both the read and the action."""
    return settings.defaults(spark, _SMALL_FILES_CONF)


def read_text_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively read UTF-8 files matching ``pattern``, returning ``file_path`` and the unmodified ``content``."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(folder).select(
        F.col("path").alias("file_path"), F.col("content").cast("string")
    )


def read_page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read result pages saved as ``run<run_id>_page<page_no>.html``, ignoring all other files."""
    file_name = base_name("file_path")
    pages = read_text_files(spark, folder, "run*_page*.html").select(
        file_name.alias("file_name"),
        F.regexp_extract(file_name, _CAPTURE_NAME_PATTERN, 1)
        .try_cast("bigint")
        .alias("run_id"),
        F.regexp_extract(file_name, _CAPTURE_NAME_PATTERN, 2)
        .try_cast("int")
        .alias("page_no"),
        F.col("content").alias("html"),
    )
    return pages.dropna(subset=["run_id", "page_no"])


def read_detail_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read detail pages saved as ``.html`` files and join them to the capture index.

    The folder's ``index.parquet`` lists each capture's ``url``, ``captured_at`` and ``file_name``.
    Multiple captures may share a file. ``html`` is null if the file is missing.
    """
    index_schema = schema(url=TEXT, captured_at=TIME, file_name=TEXT)
    index = spark.read.schema(index_schema).parquet(join_uri(folder, "index.parquet"))
    pages = (
        read_text_files(spark, folder, "*.html")
        .select(base_name("file_path"), "content")
        .toDF("file_name", "html")
    )
    return skew_join(index, pages, ["file_name"], "left")
