"""Queries on posting content: skills, pay, boilerplate and model predictions."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.learning import families, predictions, titles, vocabulary
from hirelake.reports import market, pay, skills
from hirelake.sources.inputs import read_input, read_inputs


def _read_postings_and_terms(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "archived_postings", "skill_terms")


def common_bullet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 bullet lines by number of postings."""
    return market.most_common_lines(read_input(spark, data_dir, "archived_lists"))


def tag_posting_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each archived posting with the skills it mentions and whether they appear in a bullet list."""
    return skills.tag_skills(
        *read_inputs(
            spark, data_dir, "archived_postings", "archived_lists", "skill_terms"
        )
    )


def skill_demand_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of postings that mention each skill."""
    return skills.monthly_demand(*_read_postings_and_terms(spark, data_dir))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four skills that appear in at least 1% of postings."""
    return skills.frequent_itemsets(*_read_postings_and_terms(spark, data_dir))


def extract_pay_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the advertised pay range of each archived posting, normalized to monthly amounts."""
    postings = read_input(spark, data_dir, "archived_postings").select(
        "posting_id", "raw_text"
    )
    return pay.pay_ranges(postings).drop("raw_text")


def pay_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles of advertised monthly pay for each skill."""
    return pay.pay_per_skill(*_read_postings_and_terms(spark, data_dir))


def classify_bullet_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bullet list as duties, requirements, offer or other."""
    return predictions.classify_lists(
        *read_inputs(spark, data_dir, "archived_lists", "list_labels")
    )


def predict_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the seniority of each stored posting, training on those whose page states it."""
    return predictions.infer_seniority(read_input(spark, data_dir, "raw_postings"))


def estimate_missing_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly pay of each archived posting, training on those that advertise a range."""
    return predictions.estimate_pay(read_input(spark, data_dir, "archived_postings"))


def cluster_postings_by_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster archived postings by their skills into at most ten job families."""
    return families.cluster_by_skills(*_read_postings_and_terms(spark, data_dir))


def normalize_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each job title variant to its level and inferred canonical role."""
    return titles.standardize_titles(
        *read_inputs(spark, data_dir, "listing_runs", "archived_postings")
    )


def discover_new_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest skills and spelling variants that may be missing from the skill dictionary."""
    return vocabulary.propose_terms(
        *read_inputs(spark, data_dir, "archived_lists", "skill_terms")
    )
