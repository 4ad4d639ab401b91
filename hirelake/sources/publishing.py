"""Publish datasets for downstream consumers under fixed names at any Hadoop file system URI.

Credentials come only from the Spark or Hadoop configuration.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake import schemas
from hirelake.functions.text import empty_to_null
from hirelake.operators.keyed import union_all
from hirelake.sources import files
from hirelake.sources.listing_csv import read_listings_csv, write_listings_csv


@dataclass(frozen=True)
class Dataset:
    """A published table. The file extension in ``name`` determines its format."""

    name: str
    schema: StructType

    @property
    def file_format(self) -> str:
        return self.name.rpartition(".")[2]


# Downstream consumers depend on these dataset names.
LISTINGS = Dataset("postings_list.csv", schemas.LISTING_CSV)
POSTINGS = Dataset("postings.parquet", schemas.RAW_POSTINGS)
PARSED_POSTINGS = Dataset("parsed_postings.parquet", schemas.PARSED_POSTINGS)
BULLET_LISTS = Dataset("posting_bullet_lists.parquet", schemas.BULLET_LISTS)
DATASETS = (LISTINGS, POSTINGS, PARSED_POSTINGS, BULLET_LISTS)


def publish(df: DataFrame, destination: str, dataset: Dataset) -> None:
    """Replace the contents of ``<destination>/<dataset.name>`` with ``df``.

    The new version is written to a staging path and then renamed, so :func:`load_published` finds a
    complete version even if publishing is interrupted. The previous version moves to ``_retired``,
    where a retention policy can expire it. Sort order is preserved across output files.
    """
    staging_path = files.join_uri(
        destination,
        "_incoming",
        f"{files.timestamp()}-{uuid.uuid4().hex}-{dataset.name}",
    )
    if dataset.file_format == "csv":
        write_listings_csv(df, staging_path)
    else:
        df.select(dataset.schema.names).write.options(**files.WRITE_OPTIONS).parquet(
            staging_path, compression="zstd"
        )
    files.move_into_place(df.sparkSession, staging_path, destination, dataset.name)


def load_published(spark: SparkSession, source: str, dataset: Dataset) -> DataFrame:
    """Read a published dataset with its declared schema. Raise ``FileNotFoundError`` if it is missing."""
    path = files.join_uri(source, dataset.name)
    if not files.exists(spark, path):
        # Publishing may have been interrupted between archiving the old version and renaming the staged one.
        if not (
            markers := files.glob(
                spark,
                files.join_uri(source, "_incoming", f"*-{dataset.name}", "_SUCCESS"),
            )
        ):
            raise FileNotFoundError(f"{dataset.name} is not published at {source}")
        path = markers[-1].removesuffix("/_SUCCESS")
    if dataset.file_format == "csv":
        return read_listings_csv(spark, path)
    return spark.read.schema(dataset.schema).parquet(path)


def describe_published(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count and distinct link count of each dataset, computed from the published files."""
    summaries = [
        load_published(spark, source, dataset).agg(
            F.lit(dataset.name).alias("dataset"),
            F.lit(dataset.file_format).alias("file_format"),
            F.count("*").alias("row_count"),
            F.count_distinct(empty_to_null("link")).alias("link_count"),
        )
        for dataset in DATASETS
    ]
    return union_all(*summaries)
