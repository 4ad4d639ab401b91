"""Data quality report of acceptance rates and rejection reasons for each input."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.cards import listing_cards
from hirelake.operators.keyed import union_all
from hirelake.operators.listings import check_listings
from hirelake.operators.postings import parse_stored_pages
from hirelake.sources.listing_csv import parse_run_files


def outcomes_per_input(
    sightings: DataFrame,
    run_files: DataFrame,
    result_pages: DataFrame,
    raw_postings: DataFrame,
) -> DataFrame:
    """Return the row count and share per input and ``outcome`` (``accepted`` or the rejection reason).

    Nothing is written, so this can validate an input batch before a strict run.
    """
    validated = {
        "sightings": check_listings(sightings),
        "run_file_records": parse_run_files(run_files),
        "cards": listing_cards(result_pages),
        "postings": parse_stored_pages(raw_postings),
    }
    outcome = F.coalesce("error", F.lit("accepted")).alias("outcome")
    outcomes = union_all(
        *[
            df.select(F.lit(name).alias("input"), outcome)
            for name, df in validated.items()
        ]
    )
    counts = outcomes.groupBy("input", "outcome").agg(F.count("*").alias("row_count"))
    return counts.withColumn(
        "share",
        F.col("row_count") / F.sum("row_count").over(Window.partitionBy("input")),
    )
