"""Queries on the history of crawls, searches and listings."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.reports import history, market, sketches
from hirelake.sources.inputs import read_input, read_inputs


def _read_sightings_and_runs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "listing_runs", "crawl_runs")


def run_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards seen and the new listings added by each crawl run."""
    return history.yield_per_run(*_read_sightings_and_runs(spark, data_dir))


def listing_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that appeared, reappeared or disappeared between consecutive crawls of a search."""
    return history.change_feed(*_read_sightings_and_runs(spark, data_dir))


def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each listing was first and last seen, how widely it appeared, and whether it is still listed."""
    return history.lifetimes(*_read_sightings_and_runs(spark, data_dir))


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival curve: the fraction of listings that stay open longer than a given number of days."""
    return history.survival_curve(listing_lifetimes(spark, data_dir))


def open_listings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open listings by location and day."""
    return history.open_per_day(*_read_sightings_and_runs(spark, data_dir))


def job_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of a job URL's title, company, location and date, with its validity period."""
    return history.address_versions(read_input(spark, data_dir, "listing_runs"))


def listings_by_place_and_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly listing and hiring company counts by city, region, country and overall."""
    return market.weekly_place_counts(read_input(spark, data_dir, "listing_runs"))


def top_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by listing count for each month."""
    return market.top_companies(read_input(spark, data_dir, "listing_runs"))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing counts per search, per week and overall."""
    return sketches.distinct_listing_estimates(
        *_read_sightings_and_runs(spark, data_dir)
    )


def approx_search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of searches with heavily overlapping listings, so redundant searches can be dropped."""
    return sketches.overlapping_searches(*_read_sightings_and_runs(spark, data_dir))
