"""Archive the cards of each crawl run in numbered CSV files, without deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.names import (
    POSTING_FILE_NAME,
    RUN_FILE_NAME,
    folder_name,
    sequence_from_name,
    format_file_name,
)
from hirelake.operators.cards import listing_cards
from hirelake.operators.keyed import union_all
from hirelake.operators.ordered import number_rows
from hirelake.operators.skew import skew_join
from hirelake.plans.quarantine import quarantine_rejected
from hirelake.plans.workspace import RunFolder, Workspace
from hirelake.sources.folders import read_text_files
from hirelake.sources.listing_csv import parse_run_files, write_run_files
from hirelake.sources.scratch import intermediate_tables, materialize

_PAGE_KEY = ["run_id", "page_no"]


def save_runs(workspace: Workspace, cards: DataFrame) -> None:
    """Save cards in files numbered by their ``run_id``."""
    _save_new_pages(workspace.runs, cards.withColumn("file_number", F.col("run_id")))


@intermediate_tables()
def append_runs(
    workspace: Workspace,
    result_pages: DataFrame,
    earlier_files: DataFrame,
    *,
    strict: bool = False
) -> None:
    """Save the runs in ``result_pages``, continuing the file number sequence of ``earlier_files``.

    A run's file number is persisted before its file is written, so a retry reuses the same number.
    A run with no valid cards still gets a number and a header-only file.
    """
    cards = quarantine_rejected(
        listing_cards(result_pages), workspace.rejected_cards, strict
    )
    runs = result_pages.select("run_id").distinct()
    existing_runs = workspace.run_numbers.read()
    used_numbers = union_all(
        earlier_files.select(sequence_from_name("file_path").alias("file_number")),
        existing_runs,
    )
    start = used_numbers.agg(_next_number(F.max("file_number"))).first()[0]
    workspace.run_numbers.append(
        number_rows(
            runs.join(existing_runs, "run_id", "left_anti"),
            ["run_id"],
            "file_number",
            start,
        )
    )

    empty_runs = runs.join(cards.select("run_id").distinct(), "run_id", "left_anti")
    file_rows = materialize(
        skew_join(
            union_all(cards, empty_runs), workspace.run_numbers.read(), ["run_id"]
        )
    )
    _save_new_pages(workspace.appended_runs, file_rows)


def _save_new_pages(folder: RunFolder, cards: DataFrame) -> None:
    """Write the cards of unsaved pages, then mark those pages as saved.

    Late-arriving pages of a saved run go to additional part files under the same name, so completed
    files are never modified. After a failure between the two writes, a retry just repeats the first.
    """
    if folder.saved_pages.live_commits():
        page_counts = (
            folder.saved_pages.read()
            .groupBy("run_id")
            .agg(F.count("*").alias("delivery"))
        )
        cards = skew_join(
            materialize(folder.saved_pages.missing(cards, _PAGE_KEY)),
            page_counts,
            ["run_id"],
            "left",
        )
        cards = cards.fillna(0, "delivery").filter("delivery = 0 or pos is not null")
    else:
        cards = cards.withColumn("delivery", F.lit(0))
    write_run_files(
        cards.withColumn("file_name", format_file_name(RUN_FILE_NAME, "file_number")),
        folder.path,
    )
    folder.saved_pages.append(cards.select(_PAGE_KEY).distinct())


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the run files under ``folder``, including duplicates."""
    return parse_run_files(read_text_files(spark, folder))


def describe_appended_runs(workspace: Workspace) -> DataFrame:
    """Return each appended run's file number, file name and the number of records read back from the file."""
    records = read_runs(workspace.spark, workspace.appended_runs.path)
    counts = records.groupBy(F.col("run_id").alias("file_number")).count()
    return (
        workspace.run_numbers.read()
        .join(counts, "file_number", "left")
        .select(
            "run_id",
            "file_number",
            format_file_name(RUN_FILE_NAME, "file_number").alias("file_name"),
            F.coalesce("count", F.lit(0)).alias("card_count"),
        )
    )


def next_file_numbers(run_files: DataFrame, store: DataFrame) -> DataFrame:
    """Return the next file number and name for each run folder and for the posting store."""

    def build_agg_exprs(number: Column, pattern: str) -> list[Column]:
        return [
            F.count("*").alias("file_count"),
            F.max(number).alias("highest_number"),
            _next_number(F.max(number)).alias("next_number"),
            format_file_name(pattern, _next_number(F.max(number))).alias("next_name"),
        ]

    by_folder = run_files.groupBy(
        F.lit("listing_files").alias("store"), folder_name("file_path").alias("folder")
    )
    posting_aggs = build_agg_exprs(F.col("posting_id"), POSTING_FILE_NAME)
    return union_all(
        by_folder.agg(*build_agg_exprs(sequence_from_name("file_path"), RUN_FILE_NAME)),
        store.agg(
            F.lit("raw_postings").alias("store"),
            F.lit("").alias("folder"),
            *posting_aggs
        ),
    )


def _next_number(max_number: Column) -> Column:
    return F.coalesce(max_number, F.lit(0)) + 1
