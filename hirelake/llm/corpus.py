"""Corpus table schemas and column expressions shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from hirelake import settings
from hirelake.functions.text import as_column
from hirelake.operators.skew import repeat_rows
from hirelake.schemas import INT, LONG, TEXT, WEB_PAGES, schema
from hirelake.sources.files import join_uri
from hirelake.sources.inputs import conform_to_schema
from hirelake.sources.scratch import materialize

DOCUMENT_SCHEMA = schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": schema(doc_id=LONG, quality=INT, toxic=INT),
    "pages": WEB_PAGES,
    "embeddings": schema(vec_id=LONG, embedding=ArrayType(DoubleType())),
    "conversations": schema(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT),
}

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_COPIES_PER_TASK = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and conform it to its schema in :data:`TABLE_SCHEMAS`."""
    return conform_to_schema(
        spark.read.parquet(join_uri(data_dir, f"{name}.parquet")), TABLE_SCHEMAS[name]
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words, in order and without normalization. Null gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def digest(text: Column | str) -> Column:
    """Return the text's SHA-256 hash truncated to 16 bytes. An 8-byte hash would collide across billions of texts."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Conform to :data:`DOCUMENT_SCHEMA` and add a ``row_key`` that only identical rows share, even if IDs repeat."""
    metadata_json = F.to_json(
        F.struct(
            *[name for name in DOCUMENT_SCHEMA.names if name != "text"],
            F.isnull("text"),
        )
    )
    return conform_to_schema(docs, DOCUMENT_SCHEMA).withColumn(
        "row_key", digest(F.concat(metadata_json, null_to_empty("text")))
    )


def replicate_rows(
    df: DataFrame, count_col: str, index_col: str, chunk_size: int = 10_000
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 0 in ``index_col``. Large counts are split across tasks."""
    chunk_starts = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(chunk_size))
    chunks = df.filter(F.col(count_col) > 0).withColumn(
        "_first", F.explode(chunk_starts)
    )
    indices = F.sequence("_first", F.least(F.col("_first") + chunk_size, count_col) - 1)
    # Repartition explicitly, or Spark would put all the small chunk rows in one task regardless of their exploded size.
    repartitioned = chunks.repartition(
        settings.shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn(index_col, F.explode(indices)).drop("_first")


def select_rows_by_key(docs: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and repeat each row by the sum of ``times`` for its ``row_key`` in ``key_counts``."""
    key_counts = materialize(
        key_counts.groupBy("row_key")
        .agg(F.sum("times").alias("times"))
        .filter("times > 0")
    )
    selected = (
        with_row_key(docs)
        .dropDuplicates(["row_key"])
        .join(key_counts, "row_key")
        .drop("row_key")
    )
    if not key_counts.filter(F.col("times") > _COPIES_PER_TASK).isEmpty():
        return repeat_rows(selected, "times", _COPIES_PER_TASK)
    return selected.withColumn("times", F.explode(F.sequence(F.lit(1), "times"))).drop(
        "times"
    )
