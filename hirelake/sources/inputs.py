"""Read input tables with their declared schemas."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hirelake.schemas import INPUT_TABLES
from hirelake.sources.files import join_uri

_input_overrides: ContextVar[Mapping[str, DataFrame]] = ContextVar(
    "substitutes", default={}
)


@contextmanager
def substituted(tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Temporarily override input tables by name with the DataFrames in ``tables``."""
    token = _input_overrides.set(tables)
    try:
        yield
    finally:
        _input_overrides.reset(token)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the Parquet file or folder ``<data_dir>/<name>.parquet``, unless overridden."""
    if name in _input_overrides.get():
        return conform_to_schema(_input_overrides.get()[name], INPUT_TABLES[name])
    return spark.read.schema(INPUT_TABLES[name]).parquet(
        join_uri(data_dir, f"{name}.parquet")
    )


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order of ``names``."""
    return [read_input(spark, data_dir, name) for name in names]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with nulls and dropping extra columns."""
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column | str:
        if source_types.get(field.name) == field.dataType:
            return field.name
        return (
            (F.col(field.name) if field.name in source_types else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
        )

    return df.select([conform_column(field) for field in schema])


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return conform_to_schema(spark.range(0).drop("id"), schema).limit(0)
