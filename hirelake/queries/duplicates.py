"""Deduplication, key audits and entity resolution for jobs and companies."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.listings import get_first_sightings
from hirelake.reports import duplicates, identity
from hirelake.sources.inputs import read_input


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by listing key, keeping the first sighting and its link."""
    return get_first_sightings(read_input(spark, data_dir, "listing_runs"))


def dedup_by_job_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by job URL, ignoring tracking parameters."""
    return identity.first_per_address(read_input(spark, data_dir, "listing_runs"))


def dropped_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sightings dropped by deduplication, in sorted order, each with the retained link."""
    return duplicates.dropped_sightings(read_input(spark, data_dir, "listing_runs"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived postings with duplicate listing keys, sorted for inspection."""
    return duplicates.postings_with_duplicate_keys(
        read_input(spark, data_dir, "archived_postings")
    )


def audit_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the listing key, the key plus link, or the link alone uniquely identifies an archived posting."""
    return duplicates.audit_keys(read_input(spark, data_dir, "archived_postings"))


def duplicate_content_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether pages stored under the same listing key are true duplicates or different jobs."""
    return duplicates.compare_duplicate_postings(
        read_input(spark, data_dir, "raw_postings")
    )


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose keys differ only in case, whitespace or Unicode normalization form."""
    return identity.spelling_variants(read_input(spark, data_dir, "listing_runs"))


def retyped_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listings that are likely the same job with a corrected or mistyped title."""
    return identity.near_duplicate_titles(read_input(spark, data_dir, "listing_runs"))


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that were repeatedly reposted under new dates, at most 30 days apart."""
    return identity.find_reposts(read_input(spark, data_dir, "listing_runs"))


def job_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listing key to a job by clustering keys connected through shared URLs."""
    return identity.identity_clusters(read_input(spark, data_dir, "listing_runs"))


def company_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company name to a canonical name, treating names that share job URLs as aliases."""
    return identity.company_aliases(read_input(spark, data_dir, "listing_runs"))
