"""Reports on advertised pay, normalized to monthly amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.pay import parse_pay_range, extract_pay_range
from hirelake.operators.quantiles import exact_quantiles
from hirelake.operators.terms import extract_skills


def pay_ranges(postings: DataFrame) -> DataFrame:
    """Return postings whose ``raw_text`` contains a pay range, with its bounds, period and ``monthly_mid``."""
    # Filter by exploding an array of zero or one matches, so the optimizer does not evaluate the extraction twice.
    phrase = F.explode(
        F.array_remove(
            F.array(extract_pay_range(F.coalesce("raw_text", F.lit("")))), ""
        )
    )
    return (
        postings.withColumn("_phrase", phrase)
        .withColumns(parse_pay_range("_phrase"))
        .drop("_phrase")
    )


def pay_per_skill(
    postings: DataFrame, skill_terms: DataFrame, min_postings: int = 3
) -> DataFrame:
    """Compute exact monthly pay quartiles per skill, and the ratio of each skill's median to the overall median."""
    with_pay = pay_ranges(postings).select("posting_id", "monthly_mid", "raw_text")
    overall_median = (
        exact_quantiles(with_pay, [], "monthly_mid", median=0.5)
        .select("median")
        .scalar()
    )
    quartiles = exact_quantiles(
        extract_skills(with_pay, skill_terms),
        ["skill"],
        "monthly_mid",
        pay_p25=0.25,
        pay_median=0.5,
        pay_p75=0.75,
    )
    return (
        quartiles.filter(F.col("count") >= min_postings)
        .withColumnRenamed("count", "posting_count")
        .withColumn("median_ratio", F.try_divide("pay_median", overall_median))
    )
