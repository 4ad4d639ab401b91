"""Reports on duplicate records and candidate key uniqueness."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import sha256
from hirelake.operators.extraction import extract
from hirelake.operators.keyed import union_all
from hirelake.operators.listings import blanks_to_null, get_first_sightings
from hirelake.operators.ordered import number_rows
from hirelake.operators.postings import (
    APPLICANT_NOTE,
    parse_applicant_note,
    content_text,
)
from hirelake.operators.skew import skew_join, repeat_rows
from hirelake.schemas import LISTING_KEY, LISTING_COLUMNS, SIGHTING_ORDER
from hirelake.sources.scratch import materialize

CANDIDATE_KEYS = {
    "listing_key": LISTING_KEY,
    "listing_key_and_link": LISTING_COLUMNS,
    "link": ("link",),
}


def dropped_sightings(sightings: DataFrame) -> DataFrame:
    """Return all but the first sighting per key, with the retained link, numbered in sort order.

    A row that was loaded multiple times appears once per dropped copy.
    """
    sightings = blanks_to_null(sightings).select(*LISTING_COLUMNS, *SIGHTING_ORDER)
    sort_key = F.struct(*SIGHTING_ORDER)
    retained = materialize(get_first_sightings(sightings)).withColumns(
        {"kept_link": F.col("link"), "kept_at": sort_key}
    )

    joined = skew_join(
        sightings,
        retained.select(*LISTING_KEY, "kept_link", "kept_at"),
        LISTING_KEY,
        nulls_match=True,
    )
    duplicate_counts = (
        sightings.groupBy(*SIGHTING_ORDER)
        .agg((F.count("*") - 1).alias("surplus"))
        .filter("surplus > 0")
    )
    duplicates_of_retained = repeat_rows(
        retained.join(duplicate_counts, list(SIGHTING_ORDER)), "surplus"
    )
    dropped = union_all(
        joined.filter(sort_key != F.col("kept_at")), duplicates_of_retained
    ).select(
        *sightings.columns, "kept_link", F.col("kept_at.run_id").alias("kept_run_id")
    )
    return number_rows(
        dropped, [F.asc_nulls_last(name) for name in sightings.columns], "sort_pos"
    )


def postings_with_duplicate_keys(
    postings: DataFrame, keys: Sequence[str] = LISTING_KEY
) -> DataFrame:
    """Return postings with duplicate ``keys`` (compared without normalisation), numbered by title and company."""
    postings = postings.select("posting_id", *LISTING_COLUMNS)
    duplicates = skew_join(
        postings, _duplicate_keys(postings, keys, "group_size"), keys, nulls_match=True
    )
    order_by = [
        F.asc_nulls_last("job_title"),
        F.asc_nulls_last("company_name"),
        "posting_id",
    ]
    return number_rows(duplicates, order_by, "sort_pos")


def audit_keys(
    df: DataFrame, candidate_keys: Mapping[str, Sequence[str]] = CANDIDATE_KEYS
) -> DataFrame:
    """Return one row of uniqueness metrics for each candidate key."""

    def audit_key(name: str, columns: Sequence[str]) -> DataFrame:
        group_size = F.col("count")
        return (
            df.groupBy(*columns)
            .count()
            .agg(
                F.lit(name).alias("key_set"),
                F.coalesce(F.sum(group_size), F.lit(0)).alias("row_count"),
                F.count("*").alias("distinct_values"),
                F.count_if(group_size > 1).alias("duplicated_values"),
                F.coalesce(F.sum(F.when(group_size > 1, group_size)), F.lit(0)).alias(
                    "duplicated_rows"
                ),
                (F.count_if(group_size > 1) > 0).alias("has_duplicates"),
            )
        )

    return union_all(
        *[audit_key(name, columns) for name, columns in candidate_keys.items()]
    )


def compare_duplicate_postings(postings: DataFrame) -> DataFrame:
    """Check whether postings that share a listing key have the same description.

    Only pages with duplicate keys are parsed, and descriptions are compared by SHA-256 hash.
    """
    postings = blanks_to_null(postings)
    duplicate_keys = materialize(
        _duplicate_keys(postings, LISTING_KEY, "posting_count")
    )
    pages = skew_join(
        postings.select(*LISTING_KEY, "posting_html"),
        duplicate_keys,
        LISTING_KEY,
        nulls_match=True,
    )
    parsed = extract(
        pages, "posting_html", raw_text=content_text(), note=APPLICANT_NOTE
    )
    parsed = parsed.withColumns(
        parse_applicant_note("note") | {"digest": sha256("raw_text")}
    )
    counts = parsed.groupBy(duplicate_keys.columns).agg(
        F.count("digest").alias("readable_count"),
        F.count_distinct("digest").alias("text_count"),
        F.count_distinct("applicants", "applicants_bound").alias("applicant_values"),
    )
    verdict = F.when(F.col("readable_count") < 2, "unknown").when(
        F.col("text_count") == 1, "same_text"
    )
    return counts.withColumn("verdict", verdict.otherwise("different_text"))


def _duplicate_keys(
    postings: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    key_counts = postings.groupBy(*keys).agg(
        F.count("*").alias(count_column), F.count_distinct("link").alias("link_count")
    )
    return key_counts.filter(F.col(count_column) > 1)
