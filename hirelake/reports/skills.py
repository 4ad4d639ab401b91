"""Reports on skills in postings: tagging, monthly demand and frequent itemsets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import listing_day, month_start
from hirelake.functions.text import empty_to_null
from hirelake.operators.keyed import union_all
from hirelake.operators.skew import skew_join
from hirelake.operators.terms import (
    find_skill_mentions,
    extract_skill_sets,
    extract_skills,
)
from hirelake.sources.scratch import materialize


def tag_skills(
    postings: DataFrame, bullet_lists: DataFrame, skill_terms: DataFrame
) -> DataFrame:
    """Return each posting's skills, with the number of matched terms and whether the skill is in a bullet list."""
    text_mentions = find_skill_mentions(
        postings.select("posting_id", "raw_text"), "raw_text", skill_terms
    )
    list_mentions = find_skill_mentions(
        bullet_lists.select("posting_id", "parsed_lists"), "parsed_lists", skill_terms
    ).drop("term")
    return (
        union_all(text_mentions, list_mentions)
        .groupBy("posting_id", "skill")
        .agg(
            F.count("term").cast("int").alias("term_count"),
            F.bool_or(F.isnull("term")).alias("in_list"),
        )
        .filter("term_count > 0")
    )


def monthly_demand(postings: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Count postings and companies per month and skill, with the current and previous month's share of postings."""
    month = month_start(listing_day("listing_date")).alias("month_start")
    company = empty_to_null("company_name").alias("company")
    dated_postings = postings.select("posting_id", month, company, "raw_text").dropna(
        subset="month_start"
    )
    totals = dated_postings.groupBy("month_start").agg(F.count("*").alias("total"))
    previous_totals = totals.select(F.add_months("month_start", 1), "total").toDF(
        "month_start", "total_before"
    )
    counts = (
        extract_skills(dated_postings, skill_terms)
        .groupBy("month_start", "skill")
        .agg(
            F.count("*").alias("posting_count"),
            F.count_distinct("company").alias("company_count"),
        )
    )
    # Each skill's window partition has at most one row per month.
    month_index = F.year("month_start") * 12 + F.month("month_start")
    previous_count = F.sum("posting_count").over(
        Window.partitionBy("skill").orderBy(month_index).rangeBetween(-1, -1)
    )
    return (
        counts.join(totals, "month_start")
        .join(previous_totals, "month_start", "left")
        .select(
            *counts.columns,
            (F.col("posting_count") / F.col("total")).alias("share"),
            (F.coalesce(previous_count, F.lit(0)) / F.col("total_before")).alias(
                "previous_share"
            ),
        )
    )


def frequent_itemsets(
    postings: DataFrame,
    skill_terms: DataFrame,
    *,
    min_percent: int = 1,
    min_postings: int = 3,
    max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` skills, with their support and lift.

    Postings with identical skills are first aggregated into weighted baskets. Only frequent itemsets are
    then extended, one skill at a time, as in Apriori. Spark's FP-growth has no itemset size limit, so it
    would enumerate every subset of a long skill list that a staffing company repeats in all its postings.
    """
    total_postings = postings.count()
    min_support_count = max(min_postings, -(-total_postings * min_percent // 100))
    baskets = materialize(
        extract_skill_sets(postings, skill_terms)
        .groupBy("skills")
        .agg(F.count("*").alias("weight"))
    )

    candidates = baskets.select(
        F.slice("skills", 1, 0).alias("chosen"), F.col("skills").alias("rest"), "weight"
    )
    levels = []
    while len(levels) < max_size:
        if levels:
            candidates = skew_join(
                materialize(candidates.filter(F.size("rest") > 0)),
                levels[-1],
                ["chosen"],
                "left_semi",
            )
        candidates = candidates.select(
            "*", F.posexplode("rest").alias("index", "skill")
        ).select(
            F.array_append("chosen", F.col("skill")).alias("chosen"),
            F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
            "weight",
        )
        counts = candidates.groupBy("chosen").agg(
            F.sum("weight").alias("posting_count")
        )
        levels.append(
            materialize(counts.filter(F.col("posting_count") >= min_support_count))
        )

    support = F.col("posting_count") / total_postings
    skill_support = levels[0].select(
        F.col("chosen")[0].alias("skill"), support.alias("alone")
    )
    itemset_skills = (
        union_all(*levels[1:])
        .withColumn("skill", F.explode("chosen"))
        .join(skill_support, "skill")
    )
    return (
        itemset_skills.groupBy("chosen", "posting_count")
        .agg(F.product("alone").alias("by_chance"))
        .select(
            F.array_join("chosen", " | ").alias("skills"),
            F.size("chosen").alias("set_size"),
            "posting_count",
            support.alias("support"),
            (support / F.col("by_chance")).alias("lift"),
        )
    )
