"""Reports on how listings are added, changed and removed across crawl runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.keyed import first_per_key
from hirelake.operators.listings import blanks_to_null
from hirelake.operators.ordered import (
    lead_value,
    with_window_columns,
    lag_value,
    running_max,
    running_sum,
)
from hirelake.operators.skew import skew_join
from hirelake.reports.identity import with_address
from hirelake.schemas import LISTING_KEY, SIGHTING_ORDER


def _run_keys(sightings: DataFrame) -> DataFrame:
    return blanks_to_null(sightings.select("run_id", *LISTING_KEY), LISTING_KEY)


def _runs_with_sightings(runs: DataFrame, sightings: DataFrame) -> DataFrame:
    return runs.join(sightings.select("run_id").distinct(), "run_id", "left_semi")


def yield_per_run(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Count cards, distinct keys, new keys and cumulative distinct keys per run, in ``run_id`` order."""
    keys = _run_keys(sightings)
    new_keys = keys.groupBy(*LISTING_KEY).agg(F.min("run_id").alias("run_id"))

    def count_per_run(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("run_id").agg(F.count("*").alias(count_col))

    counts = (
        count_per_run(sightings.select(*SIGHTING_ORDER).distinct(), "card_count")
        .join(count_per_run(keys.distinct(), "key_count"), "run_id")
        .join(count_per_run(new_keys, "new_count"), "run_id", "left")
        .fillna(0, "new_count")
    )
    cumulative = with_window_columns(
        counts, [], ["run_id"], {"history_size": running_sum("new_count")}
    )
    new_share = (F.col("new_count") / F.col("key_count")).alias("new_share")
    return cumulative.join(runs, "run_id", "left").select(
        "run_id",
        "search_name",
        "started_at",
        "card_count",
        "key_count",
        "new_count",
        new_share,
        "history_size",
    )


def change_feed(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the keys that ``appeared``, ``returned`` or are ``gone`` since the previous run of the same search.

    Avoids a self-join between runs: a change occurs when a key's previous or next sighting is not in the adjacent run.
    """
    order_cols = ["started_at", "run_id"]
    runs = with_window_columns(
        _runs_with_sightings(runs, sightings),
        ["search_name"],
        order_cols,
        {"run_before": lag_value("run_id"), "run_after": lead_value("run_id")},
    )
    key_history = with_window_columns(
        skew_join(_run_keys(sightings), runs, ["run_id"]).distinct(),
        ["search_name", *LISTING_KEY],
        order_cols,
        {"seen_before": lag_value("run_id"), "seen_after": lead_value("run_id")},
    )

    def build_event(run_col: str, previous_run_col: str, change: Column) -> Column:
        run_ids = [
            F.col(run_col).alias("run_id"),
            F.col(previous_run_col).alias("previous_run_id"),
        ]
        return F.struct(*run_ids, change.alias("change"))

    addition_type = F.when(F.isnull("seen_before"), "appeared").otherwise("returned")
    addition = F.when(
        ~F.col("seen_before").eqNullSafe(F.col("run_before")), addition_type
    )
    removal = F.when(~F.col("seen_after").eqNullSafe(F.col("run_after")), "gone")
    events = F.array(
        build_event("run_id", "run_before", addition),
        build_event("run_after", "run_id", removal),
    )
    changes = key_history.select("search_name", *LISTING_KEY, F.inline(events)).dropna(
        subset="change"
    )
    return changes.select(
        "search_name", "run_id", "previous_run_id", *LISTING_KEY, "change"
    )


def lifetimes(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each key's first and last seen times, run and search counts, and ``still_listed`` flag.

    A key is still listed if it appears in the latest non-empty run of any search.
    """
    runs_by_search = _runs_with_sightings(runs, sightings).groupBy("search_name")
    latest_runs = runs_by_search.agg(
        F.max(F.struct("started_at", "run_id")).alias("run")
    )
    runs = runs.join(
        latest_runs.select("run.run_id", F.lit(True).alias("is_latest")),
        "run_id",
        "left",
    )
    return (
        skew_join(_run_keys(sightings), runs, ["run_id"])
        .distinct()
        .groupBy(*LISTING_KEY)
        .agg(
            F.min("started_at").alias("first_seen_at"),
            F.max("started_at").alias("last_seen_at"),
            F.datediff(F.max("started_at"), F.min("started_at")).alias("days_listed"),
            F.count("*").alias("run_count"),
            F.count_distinct("search_name").alias("search_count"),
            (F.count("is_latest") > 0).alias("still_listed"),
        )
    )


def survival_curve(listing_lifetimes: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of listings, treating those still listed as censored."""
    duration_counts = listing_lifetimes.groupBy("days_listed").agg(
        F.count_if(~F.col("still_listed")).alias("ended"),
        F.count_if("still_listed").alias("censored"),
    )
    # These unpartitioned windows process one row per duration, regardless of the number of listings.
    at_risk = F.sum(F.col("ended") + F.col("censored")).over(
        Window.orderBy(F.desc("days_listed"))
    )
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        Window.orderBy("days_listed")
    )
    at_risk_table = duration_counts.select(
        "days_listed", at_risk.alias("at_risk"), "ended", "censored"
    )
    return at_risk_table.withColumn("survival", survival)


def open_per_day(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Count open, newly opened and last-seen listing keys per location and day.

    A key is open from its first to its last sighting. Daily counts are aggregated before date gaps are filled.
    """
    run_dates = runs.select("run_id", F.to_date("started_at").alias("day"))
    by_listing = skew_join(_run_keys(sightings), run_dates, ["run_id"]).groupBy(
        *LISTING_KEY
    )
    date_ranges = by_listing.agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    events = (
        date_ranges.unpivot("location", ["first", "last"], "end", "day")
        .groupBy("location", "day")
        .agg(
            F.count_if(F.col("end") == "first").alias("opened"),
            F.count_if(F.col("end") == "last").alias("closed"),
        )
    )
    # Each window partition has at most one row per calendar day, regardless of the number of listings.
    window = Window.partitionBy("location").orderBy("day")
    open_counts = events.withColumn(
        "left_open", F.sum(F.col("opened") - F.col("closed")).over(window)
    )
    end_date = F.when(
        F.col("left_open") > 0, F.date_sub(F.lead("day").over(window), 1)
    ).otherwise(F.col("day"))
    filled = open_counts.withColumn("until", end_date).withColumn(
        "open_day", F.explode(F.sequence("day", "until"))
    )
    opened, closed = (
        F.when(F.col("open_day") == F.col("day"), F.col(c)).otherwise(0)
        for c in ("opened", "closed")
    )
    return filled.select(
        "location",
        "open_day",
        (F.col("left_open") + closed).alias("open_count"),
        opened.alias("opened_count"),
        closed.alias("last_seen_count"),
    )


def address_versions(sightings: DataFrame) -> DataFrame:
    """Build the listing key history of each job address, with each version's first, last and superseding run."""
    sightings = (
        with_address(sightings)
        .dropna(subset="address")
        .select("address", *SIGHTING_ORDER, *LISTING_KEY)
    )
    first_per_run = first_per_key(sightings, ["address", "run_id"], ["page_no", "pos"])
    key = F.col("key")
    key_changed = ~key.eqNullSafe(F.col("key_before"))
    versioned = with_window_columns(
        first_per_run.select("address", "run_id", F.struct(*LISTING_KEY).alias("key")),
        ["address"],
        ["run_id"],
        {"key_before": lag_value(key), "after": lead_value(F.struct(key, "run_id"))},
        {
            "version_no": running_sum(key_changed),
            "first_run_id": running_max(F.when(key_changed, F.col("run_id"))),
        },
    )
    return versioned.filter(~key.eqNullSafe(F.col("after.key"))).select(
        "address",
        F.col("version_no").cast("int"),
        "key.*",
        "first_run_id",
        F.col("run_id").alias("last_run_id"),
        F.col("after.run_id").alias("next_run_id"),
    )
