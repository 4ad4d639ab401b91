"""Dictionary-based term matching in free text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake import settings
from hirelake.functions.text import WORD_CHARACTERS, words
from hirelake.operators.skew import (
    skew_join,
    disable_broadcast,
    repartition_small_input,
)
from hirelake.sources.scratch import materialize

_ROW_OVERHEAD_BYTES = 100


def build_skill_dictionary(skill_terms: DataFrame) -> DataFrame:
    """Return distinct ``(term, skill)`` pairs with lowercased terms, dropping pairs with a null or empty value."""
    valid_terms = skill_terms.filter((F.col("term") != "") & (F.col("skill") != ""))
    return valid_terms.select(F.lower("term").alias("term"), "skill").distinct()


def find_skill_mentions(
    df: DataFrame, text_column: str, skill_terms: DataFrame
) -> DataFrame:
    """Replace ``text_column`` with ``term`` and ``skill``, producing one row per matching dictionary entry.

    Matching is case-insensitive and requires no letter or digit directly before or after the term. Texts are
    tokenized and joined to the dictionary by word, so the cost does not grow with the number of terms.
    Terms with multiple words or punctuation are checked only against texts that contain their first word.
    """
    term = F.col("term")
    escaped_term = F.regexp_replace(term, r"\p{Punct}", r"\\$0")
    boundary = f"[^{WORD_CHARACTERS}]"
    entries = build_skill_dictionary(skill_terms).withColumns(
        {
            "_word": F.coalesce(F.get(words(term), 0), F.lit("")),
            "_pattern": F.concat(
                F.lit(rf"(?:\A|{boundary})"), escaped_term, F.lit(rf"(?:{boundary}|\z)")
            ),
        }
    )
    texts = repartition_small_input(df).withColumn(text_column, F.lower(text_column))
    # Add an empty token so that punctuation-only terms join to every text.
    word = F.explode(F.array_union(words(text_column), F.lit([""]))).alias("_word")
    entry_bytes = (
        sum(F.octet_length(name) for name in entries.columns) + _ROW_OVERHEAD_BYTES
    )
    if (entries.agg(F.sum(entry_bytes)).first()[0] or 0) <= settings.broadcast_bytes(
        df.sparkSession
    ):
        candidates = texts.select("*", word).join(F.broadcast(entries), "_word")
    else:
        # Pair each word with a row ID to avoid shuffling a copy of the full text per word.
        texts = materialize(texts.withColumn("_id", F.monotonically_increasing_id()))
        candidates = skew_join(
            disable_broadcast(texts.select("_id", word)), entries, ["_word"]
        ).join(texts, "_id")
    is_mention = (term == F.col("_word")) | (
        F.col(text_column).contains(term)
        & F.regexp_like(text_column, F.col("_pattern"))
    )
    return candidates.filter(is_mention).select(
        *df.drop(text_column).columns, "term", "skill"
    )


def extract_skills(postings: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Return one row per posting and skill mentioned in ``raw_text``, keeping the posting's other columns."""
    return (
        find_skill_mentions(postings, "raw_text", skill_terms).drop("term").distinct()
    )


def extract_skill_sets(postings: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Return ``(posting_id, skills)`` for postings that mention a skill. Set size is bounded by the dictionary."""
    mentions = find_skill_mentions(
        postings.select("posting_id", "raw_text"), "raw_text", skill_terms
    )
    return mentions.groupBy("posting_id").agg(
        F.sort_array(F.collect_set("skill")).alias("skills")
    )
