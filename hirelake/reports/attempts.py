"""Reports on the crawlers' log of fetch attempts.

Rows with the same ``attempt_id`` are duplicates and are counted once. Only ``ok = true`` is a success.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import hour_start, seconds_between
from hirelake.operators.captures import filter_usable_captures
from hirelake.operators.keyed import union_all
from hirelake.operators.listings import get_first_sightings
from hirelake.operators.ordered import (
    group_sum,
    number_rows,
    with_window_columns,
    lag_value,
    row_no,
    running_max,
    running_min,
    running_sum,
)
from hirelake.operators.skew import skew_join, deduplicate_locally
from hirelake.schemas import LISTING_KEY, LISTING_COLUMNS, SIGHTING_ORDER
from hirelake.sources.scratch import materialize

_ATTEMPT_ORDER = ("started_at", "attempt_id")


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limit and delay between attempts for a failed link."""

    retries: int = 10
    wait_seconds: int = 300


def _deduplicate_attempts(df: DataFrame) -> DataFrame:
    # Deduplicate streams by ID to keep state small; in batch, deduplicating on whole rows is faster.
    return (
        deduplicate_locally(df).dropDuplicates(["attempt_id"])
        if df.isStreaming
        else df.distinct()
    )


def _distinct_attempts(attempts: DataFrame, *columns: str) -> DataFrame:
    return _deduplicate_attempts(
        attempts.fillna(False, "ok").select("attempt_id", *columns)
    )


def attempt_stats_per_link(attempts: DataFrame) -> DataFrame:
    """Compute the attempt count, failure count and latest start time per link. Supports batch and streaming."""
    return (
        _distinct_attempts(attempts, "link", "started_at", "ok")
        .groupBy("link")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(~F.col("ok")).alias("failures"),
            F.max("started_at").alias("last_started_at"),
        )
    )


def global_max(df: DataFrame, column: str) -> Column:
    """Return the maximum of ``column`` as a scalar subquery, usable in expressions on any DataFrame."""
    return df.agg(F.max(column)).scalar()


def with_retry_status(
    link_stats: DataFrame, as_of: Column, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Add each link's ``status`` at ``as_of`` (done, exhausted, due, waiting) and its ``next_try_at``."""
    next_try_at = F.col("last_started_at") + F.make_dt_interval(
        secs=F.lit(policy.wait_seconds)
    )
    status = (
        F.when(F.col("failures") < F.col("attempts"), "done")
        .when(F.col("attempts") > policy.retries, "exhausted")
        .when(next_try_at <= as_of, "due")
        .otherwise("waiting")
    )
    is_retryable = F.col("status").isin("due", "waiting")
    return link_stats.withColumn("status", status).withColumn(
        "next_try_at", F.when(is_retryable, next_try_at)
    )


def links_to_fetch(
    pending_listings: DataFrame,
    attempts: DataFrame,
    captures: DataFrame,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Build the queue of distinct links due for fetching, ranked by fewest attempts and then listing order.

    A pending link is excluded if it already has a usable capture, or if it is done, waiting or exhausted.
    """
    first_seen = F.min(F.struct(*SIGHTING_ORDER)).alias("first")
    links = (
        pending_listings.dropna(subset="link")
        .groupBy("link")
        .agg(F.count("*").alias("listing_count"), first_seen)
    )
    links = links.join(
        filter_usable_captures(captures).select(F.col("url").alias("link")).distinct(),
        "link",
        "left_anti",
    )
    retry_states = with_retry_status(
        attempt_stats_per_link(attempts), global_max(attempts, "started_at"), policy
    )
    due_links = (
        links.join(retry_states, "link", "left")
        .fillna({"status": "due", "attempts": 0})
        .filter("status = 'due'")
    )
    due_links = due_links.select(
        "link", "listing_count", "attempts", "last_started_at", "first"
    )
    return number_rows(due_links, ["attempts", "first"], "queue_pos").drop("first")


def hourly_health(attempts: DataFrame) -> DataFrame:
    """Compute outcome counts, failure rate and mean duration per clock hour. Supports batch and streaming."""
    deduplicated = _deduplicate_attempts(
        attempts.select("attempt_id", "started_at", "ok", "duration_ms")
    )
    total, successes = F.count("*"), F.count_if("ok")
    return deduplicated.groupBy(hour_start("started_at").alias("hour_start")).agg(
        total.alias("attempts"),
        successes.alias("successes"),
        F.count_if(~F.col("ok")).alias("failures"),
        F.count_if(F.isnull("ok")).alias("unknowns"),
        ((total - successes) / total).alias("failure_rate"),
        F.avg("duration_ms").alias("mean_ms"),
    )


def run_progress(attempts: DataFrame) -> DataFrame:
    """Compute run progress, mean time per attempt and estimated time remaining as of each attempt."""
    numbered = with_window_columns(
        _distinct_attempts(attempts, "run_id", "started_at"),
        ["run_id"],
        _ATTEMPT_ORDER,
        {
            "place": row_no(),
            "total_count": group_sum(F.lit(1)),
            "run_started_at": running_min("started_at"),
        },
    )
    done_count = F.col("place") - 1
    elapsed_minutes = seconds_between("run_started_at", "started_at") / 60
    mean_minutes = F.try_divide(elapsed_minutes, done_count)
    return numbered.select(
        "attempt_id",
        "run_id",
        done_count.alias("done_count"),
        "total_count",
        elapsed_minutes.alias("elapsed_minutes"),
        mean_minutes.alias("mean_minutes"),
        ((F.col("total_count") - done_count) * mean_minutes).alias("remaining_minutes"),
    )


def success_by_try(attempts: DataFrame) -> DataFrame:
    """Compute the success rate by attempt number. A link's numbering resets on each run and after each success."""
    numbered = with_window_columns(
        _distinct_attempts(
            attempts, "run_id", "link", "started_at", "ok", "duration_ms"
        ),
        ["run_id", "link"],
        _ATTEMPT_ORDER,
        {"place": row_no(), "previous_ok": lag_value("ok")},
        {
            "first_try_place": running_max(
                F.when(F.coalesce("previous_ok", F.lit(True)), F.col("place"))
            )
        },
    )
    totals = numbered.groupBy(
        (F.col("place") - F.col("first_try_place") + 1).cast("int").alias("try_no")
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if("ok").alias("successes"),
        F.coalesce(F.sum("duration_ms"), F.lit(0)).alias("total_ms"),
    )
    cumulative = with_window_columns(
        totals,
        [],
        ["try_no"],
        {"so_far": running_sum("successes"), "all": group_sum("successes")},
    )
    return cumulative.select(
        "try_no",
        "attempts",
        "successes",
        (F.col("successes") / F.col("attempts")).alias("success_rate"),
        F.try_divide("so_far", "all").alias("cumulative_share"),
        "total_ms",
    )


def failure_streaks(attempts: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of consecutive failures per run, with their most frequent error and whether a success followed."""
    with_success_counts = with_window_columns(
        _distinct_attempts(attempts, "run_id", "link", "started_at", "ok", "error"),
        ["run_id"],
        _ATTEMPT_ORDER,
        {"successes_before": running_sum("ok"), "run_successes": group_sum("ok")},
    )
    streak_keys = ["run_id", "successes_before", "run_successes"]
    # Aggregate each streak once by link and once by error; link is null in the per-error rows.
    subtotals = (
        with_success_counts.filter(~F.col("ok"))
        .groupingSets(
            [[*streak_keys, "link"], [*streak_keys, "error"]],
            *streak_keys,
            "link",
            "error",
        )
        .agg(
            F.count("*").alias("size"),
            F.min(F.struct(*_ATTEMPT_ORDER)).alias("first"),
            F.max("started_at").alias("last"),
        )
    )
    streaks = subtotals.groupBy(*streak_keys).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last_started_at"),
        F.sum(F.when(F.isnull("link"), F.col("size"))).alias("failures"),
        F.count("link").alias("link_count"),
        F.min(F.when(F.isnotnull("error"), F.struct(-F.col("size"), "error"))).alias(
            "commonest"
        ),
    )
    return streaks.filter(F.col("failures") >= min_failures).select(
        "run_id",
        F.col("first.attempt_id").alias("first_attempt_id"),
        F.col("first.started_at").alias("first_started_at"),
        "last_started_at",
        "failures",
        "link_count",
        F.col("commonest.error").alias("top_error"),
        (F.col("successes_before") < F.col("run_successes")).alias("recovered"),
    )


def fetch_lag(sightings: DataFrame, runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute the lag from each listing's first sighting to the next successful fetch of its link.

    Joining on link would cause a many-to-many row explosion for hot links. Instead, do a forward as-of join:
    union listings and fetches, then take a running minimum of fetch time per link in reverse time order.
    """
    listings = materialize(
        get_first_sightings(sightings).select(*LISTING_COLUMNS, "run_id")
    )
    listings = skew_join(
        listings, runs.select("run_id", "started_at"), ["run_id"], "left"
    )
    timeline = union_all(
        attempts.filter("ok")
        .select("link", "started_at", F.lit(False).alias("is_listing"))
        .distinct(),
        listings.drop("run_id").withColumn("is_listing", F.lit(True)),
    ).withColumn(
        "countdown", F.lit("1970-01-01").cast("timestamp_ntz") - F.col("started_at")
    )
    fetched_at = running_min(F.when(~F.col("is_listing"), F.col("started_at")))
    # A listing with a null timestamp sorts before every fetch, so it stays unmatched.
    matched = with_window_columns(
        timeline,
        ["link"],
        ["countdown", "is_listing", *LISTING_KEY],
        {"fetched_at": fetched_at},
    )
    return matched.filter("is_listing").select(
        *LISTING_COLUMNS,
        F.col("started_at").alias("first_seen_at"),
        "fetched_at",
        (seconds_between("started_at", "fetched_at") / 60).alias("lag_minutes"),
    )


def fetch_time_quantiles(attempts: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 fetch durations by day and outcome, with a rank error of 1 / ``accuracy``."""
    durations = _distinct_attempts(
        attempts.dropna(subset="duration_ms"), "started_at", "ok", "duration_ms"
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "duration_ms", [percentile / 100 for percentile in percentiles], accuracy
    )
    return durations.groupBy(
        F.to_date("started_at").alias("fetch_day"), F.col("ok").alias("succeeded")
    ).agg(
        F.count("*").alias("attempts"),
        *[
            quantiles[index].alias(f"p{percentile}_ms")
            for index, percentile in enumerate(percentiles)
        ],
    )
