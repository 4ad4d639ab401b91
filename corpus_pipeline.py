"""Build training batches from raw documents: toxicity and quality filtering, deduplication, mixing and packing.

Every stage takes the session, the output of the previous stage, and the input table directory.
Stages identify rows by their full content, so null and duplicate ids are handled safely.
Columns outside the document schema are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.corpus import (
    DOCUMENT_SCHEMA,
    read_table,
    select_rows_by_key,
    with_row_key,
)
from hirelake.llm.jaccard_join import drop_near_duplicates
from hirelake.llm.quality import assess_quality
from hirelake.llm.queries import (
    build_production_batches,
    build_production_mix,
    train_toxicity_model,
)
from hirelake.llm.toxicity import score_toxicity
from hirelake.sources.inputs import conform_to_schema
from hirelake.sources.scratch import RollingTable, intermediate_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier predicts as toxic. Null and empty texts are kept."""
    docs = conform_to_schema(docs, DOCUMENT_SCHEMA)
    return (
        score_toxicity(docs, train_toxicity_model(docs, sf_dir))
        .filter("predicted = 0")
        .select(DOCUMENT_SCHEMA.names)
    )


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, repetitive or unlike natural language."""
    return (
        assess_quality(
            conform_to_schema(docs, DOCUMENT_SCHEMA), keep=DOCUMENT_SCHEMA.names
        )
        .filter("kept")
        .select(DOCUMENT_SCHEMA.names)
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group. Texts without words are kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Texts without words are dropped.

    Texts are never truncated: each source's one partially sampled document is included if at least half is sampled.
    """
    repeat_count = F.round(F.try_divide("taken", "size")).cast("long")
    return select_rows_by_key(
        docs,
        build_production_mix(with_row_key(docs), "row_key").documents.withColumn(
            "times", repeat_count
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into batches, one row per sequence. A null or empty text yields only its end token."""
    return build_production_batches(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_poor),
    ("jaccard_join", remove_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, replacing the previous checkpoint.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingTable()
    for _, stage in STAGES:
        with intermediate_tables():
            docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs
