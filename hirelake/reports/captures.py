"""Reports on repeated detail page captures: layout drift, description revisions and applicant growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import seconds_between
from hirelake.functions.text import sha256, split_lines
from hirelake.operators.captures import filter_usable_captures
from hirelake.operators.extraction import extract
from hirelake.operators.keyed import aggregate_by_key
from hirelake.operators.ordered import with_window_columns, lag_value, running_sum
from hirelake.operators.postings import (
    APPLICANT_NOTE,
    DESCRIPTION_PATH,
    parse_applicant_note,
    content_tag,
    content_text,
)

_SECONDS_PER_DAY = 86_400


def unmatched_per_day(
    captures: DataFrame,
    path: str = DESCRIPTION_PATH,
    *,
    baseline_days: int = 7,
    alert_factor: int = 3,
    alert_min_pages: int = 3,
) -> DataFrame:
    """Compute the daily rate of distinct non-empty captures with no match for ``path``, and flag spikes.

    An alert requires at least ``alert_min_pages`` unmatched captures and a rate above ``alert_factor``
    times the pooled rate of the preceding ``baseline_days`` days.
    """
    pages = captures.select(
        "url", "captured_at", "html", sha256("html").alias("digest")
    )
    match_results = extract(
        pages.withColumn("filled", F.col("html") != ""), "html", found=content_tag(path)
    ).distinct()
    daily_counts = match_results.groupBy(
        F.to_date("captured_at").alias("capture_day")
    ).agg(
        (F.count("*") - F.count_if("filled")).alias("blank"),
        F.count("found").alias("readable"),
        (F.count_if("filled") - F.count("found")).alias("unmatched"),
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    baseline_window = Window.orderBy(F.unix_date("capture_day")).rangeBetween(
        -baseline_days, -1
    )
    unmatched = F.col("unmatched")
    non_empty = F.col("readable") + F.col("unmatched")
    base_unmatched = F.sum(unmatched).over(baseline_window)
    base_non_empty = F.sum(non_empty).over(baseline_window)
    is_spike = (
        unmatched.cast("decimal(19)") * base_non_empty
        > base_unmatched.cast("decimal(19)") * non_empty * alert_factor
    )
    return daily_counts.withColumns(
        {
            "unmatched_share": F.try_divide(unmatched, non_empty),
            "baseline_share": F.try_divide(base_unmatched, base_non_empty),
            "alert": F.coalesce(
                (unmatched >= alert_min_pages) & is_spike, F.lit(False)
            ),
        }
    )


def revisions(captures: DataFrame, path: str = DESCRIPTION_PATH) -> DataFrame:
    """Return each URL's description revisions with counts of lines added and removed."""
    descriptions = extract(
        filter_usable_captures(captures), "html", raw_text=content_text(path)
    ).dropna(subset="raw_text")
    has_changed = ~F.col("raw_text").eqNullSafe(F.col("text_before"))
    numbered = with_window_columns(
        aggregate_by_key(
            descriptions, ["url", "captured_at"], raw_text=F.max("raw_text")
        ),
        ["url"],
        ["captured_at"],
        {"text_before": lag_value("raw_text")},
        {"revision_no": running_sum(has_changed)},
    )
    new_lines, old_lines = (
        F.array_remove(split_lines(name), "") for name in ("raw_text", "text_before")
    )
    diff = F.struct(
        "raw_text",
        F.array_size(F.array_except(new_lines, old_lines)).alias("lines_added"),
        F.array_size(F.array_except(old_lines, new_lines)).alias("lines_removed"),
    )
    summaries = numbered.groupBy("url", "revision_no").agg(
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
        F.count("*").alias("capture_count"),
        F.max(F.when(has_changed, diff)).alias("edit"),
    )
    return (
        summaries.withColumn("revision_no", F.col("revision_no").cast("int"))
        .select("*", "edit.*")
        .drop("edit")
    )


def applicant_rates(captures: DataFrame) -> DataFrame:
    """Compute applicants gained per day between the first and last exact counts, for URLs with at least two."""
    counts = extract(
        filter_usable_captures(captures), "html", note=APPLICANT_NOTE
    ).withColumns(parse_applicant_note("note"))
    exact_counts = counts.filter(F.col("applicants_bound") == "exact")
    readings = exact_counts.groupBy("url", "captured_at").agg(
        F.max("applicants").alias("applicants")
    )
    url_stats = readings.groupBy("url").agg(
        F.count("*").alias("reading_count"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
        F.min_by("applicants", "captured_at").alias("first_applicants"),
        F.max_by("applicants", "captured_at").alias("last_applicants"),
    )
    elapsed_days = (
        seconds_between("first_captured_at", "last_captured_at") / _SECONDS_PER_DAY
    )
    applicant_delta = F.col("last_applicants") - F.col("first_applicants")
    return url_stats.filter("reading_count > 1").withColumn(
        "applicants_per_day", F.try_divide(applicant_delta, elapsed_days)
    )
