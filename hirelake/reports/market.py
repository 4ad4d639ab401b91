"""Job market reports on locations, companies and common phrases in postings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import listing_day, month_start, week_start
from hirelake.functions.text import empty_to_null, split_lines, strip_text, tidy_text
from hirelake.operators.listings import select_listing_keys
from hirelake.sources.scratch import materialize

_PLACE_LEVELS = ("country", "region", "city")


def _dated_listings(sightings: DataFrame) -> DataFrame:
    return (
        select_listing_keys(sightings)
        .distinct()
        .withColumn("day", listing_day("listing_date"))
        .dropna(subset="day")
    )


def weekly_place_counts(sightings: DataFrame) -> DataFrame:
    """Count listings and hiring companies per week, rolled up by city, region, country and ``all``.

    Locations are parsed from right to left, so ``Remote`` on its own is treated as a country.
    """
    location_parts = F.split("location", ",")
    location_exprs = {
        level: empty_to_null(F.trim(F.try_element_at(location_parts, F.lit(-depth))))
        for depth, level in enumerate(_PLACE_LEVELS, 1)
    }
    listings = _dated_listings(sightings).withColumns(
        location_exprs | {"week_start": week_start("day")}
    )
    group_cols = ["week_start", *_PLACE_LEVELS]
    company_counts = listings.groupBy(*group_cols, "company_name").count()
    rollup_depth = sum(F.grouping(level).cast("int") for level in _PLACE_LEVELS)
    return (
        company_counts.groupingSets(
            [group_cols[:size] for size in range(1, len(group_cols) + 1)], *group_cols
        )
        .agg(
            F.lit([*reversed(_PLACE_LEVELS), "all"])[rollup_depth].alias("level"),
            F.sum("count").alias("listing_count"),
            F.count_distinct("company_name").alias("company_count"),
        )
        .select("week_start", "level", *_PLACE_LEVELS, "listing_count", "company_count")
    )


def top_companies(sightings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top companies by listing count, with their share and previous month's count."""
    listings = _dated_listings(sightings).dropna(subset="company_name")
    by_company = listings.groupBy(
        month_start("day").alias("month_start"), "company_name"
    )
    counts = materialize(by_company.agg(F.count("*").alias("listing_count")))
    # Spark applies the rank limit in each task before the shuffle, so no task has to hold a whole month.
    rank = F.row_number().over(
        Window.partitionBy("month_start").orderBy(
            F.desc("listing_count"), "company_name"
        )
    )
    top_ranked = counts.withColumn("rank_no", rank).filter(F.col("rank_no") <= top_n)
    totals = counts.groupBy("month_start").agg(F.sum("listing_count").alias("total"))
    previous_counts = counts.select(
        F.add_months("month_start", 1).alias("month_start"),
        "company_name",
        F.col("listing_count").alias("earlier"),
    )
    return (
        top_ranked.join(totals, "month_start")
        .join(previous_counts, ["month_start", "company_name"], "left")
        .select(
            "month_start",
            "rank_no",
            "company_name",
            "listing_count",
            (F.col("listing_count") / F.col("total")).alias("share"),
            F.coalesce("earlier", F.lit(0)).alias("previous_count"),
        )
    )


def bullet_lines(bullet_lists: DataFrame) -> DataFrame:
    """Explode bullet lists into ``(posting_id, line)`` rows of cleaned, lowercase, non-empty lines."""
    raw_lines = bullet_lists.select(
        "posting_id", F.explode(split_lines("parsed_lists")).alias("piece")
    )
    return raw_lines.filter(strip_text("piece") != "").select(
        "posting_id", F.lower(tidy_text("piece")).alias("line")
    )


def most_common_lines(bullet_lists: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top bullet lines by posting count, with their share of all postings in ``bullet_lists``."""
    counts = (
        bullet_lines(bullet_lists)
        .groupBy("line")
        .agg(F.count_distinct("posting_id").alias("posting_count"))
    )
    order_cols = [F.desc("posting_count"), "line"]
    total_postings = bullet_lists.agg(F.count_distinct("posting_id")).scalar()
    return (
        counts.orderBy(*order_cols)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*order_cols)).alias("rank_no"),
            "line",
            "posting_count",
            (F.col("posting_count") / total_postings).alias("share"),
        )
    )
