"""Suggest new skill dictionary terms from bullet-list phrases that appear in the same contexts as known skills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.edit_join import symmetrize_pairs, edit_distance_join
from hirelake.operators.keyed import union_all
from hirelake.operators.skew import skew_join
from hirelake.operators.terms import build_skill_dictionary
from hirelake.reports.market import bullet_lines
from hirelake.sources.scratch import materialize

# Sentence punctuation is tokenized separately; other punctuation stays in its word, as in "c++" or ".net".
_TOKEN_PATTERN = r"[,;:()!?]|[^ ,;:()!?]*[^ ,;:()!?.]"
# Unrelated short terms are often only one or two edits apart, so allow one edit per this many characters.
_CHARACTERS_PER_EDIT = 5


def propose_terms(
    lists: DataFrame,
    skill_terms: DataFrame,
    *,
    min_known: int = 3,
    min_score: float = 0.05,
    likely_score: float = 0.3,
    extra_words: int = 1,
) -> DataFrame:
    """Return phrases missing from the dictionary, with a ``score`` for how likely each is to be a skill.

    A context is the two tokens before a phrase and the one after it. Its weight is the fraction of its
    occurrences filled by known terms, and requires at least ``min_known`` distinct known terms. A phrase's
    score is the mean context weight over its occurrences, so one mostly used in other contexts scores low.
    ``is_likely`` flags phrases that score at least ``likely_score``; the rest need manual review.
    ``spelling_of`` is the known skill of which the phrase appears to be a spelling variant.
    A phrase may be up to ``extra_words`` words longer than the longest dictionary term.
    """
    dictionary = build_skill_dictionary(skill_terms).select(
        F.array_join(_tokenize("term"), " ").alias("phrase"), "skill"
    )
    dictionary = dictionary.groupBy("phrase").agg(F.min("skill").alias("skill"))
    max_term_words = (
        dictionary.agg(F.max(F.size(F.split("phrase", " ")))).first()[0] or 1
    )
    phrase_counts = materialize(
        _count_phrase_contexts(lists, max_term_words + extra_words).join(
            dictionary, "phrase", "left"
        )
    )

    context_weight = F.sum(F.when(F.isnotnull("skill"), F.col("uses"))) / F.sum("uses")
    contexts = phrase_counts.groupBy("context").agg(
        F.count("skill").alias("known"), context_weight.alias("worth")
    )
    unknown_phrases = phrase_counts.filter(F.isnull("skill")).drop("skill")
    scored = (
        skew_join(
            unknown_phrases,
            contexts.filter(F.col("known") >= min_known),
            ["context"],
            "left",
        )
        .groupBy("phrase")
        .agg(
            F.sum("uses").alias("use_count"),
            F.count("worth").alias("context_count"),
            F.round(F.sum(F.col("worth") * F.col("uses")) / F.sum("uses"), 6).alias(
                "score"
            ),
            F.max(F.struct(F.col("worth") * F.col("uses"), "context"))["context"].alias(
                "typical_context"
            ),
        )
    )
    proposals = materialize(
        scored.filter((F.col("score") >= min_score) & (F.col("context_count") > 1))
    )
    flagged = proposals.withColumn("is_likely", F.col("score") >= likely_score)
    return flagged.join(
        _match_spelling_variants(proposals, dictionary), "phrase", "left"
    )


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(text_col, F.lit(_TOKEN_PATTERN), 0)


def _count_phrase_contexts(lists: DataFrame, max_words: int) -> DataFrame:
    """Return ``(phrase, context, uses)`` counts. A line repeated within a posting counts once."""
    lines = (
        bullet_lines(lists)
        .groupBy("line")
        .agg(F.count_distinct("posting_id").alias("uses"))
    )
    padded = lines.select(
        "uses",
        F.concat(F.lit(["^", "^"]), _tokenize("line"), F.lit(["$"])).alias("tokens"),
    )
    spans = padded.withColumn(
        "start", F.explode(F.sequence(F.lit(3), F.size("tokens")))
    )
    spans = spans.withColumn(
        "length",
        F.explode(F.sequence(F.lit(1), F.least(F.lit(max_words), F.size("tokens")))),
    )
    start = F.col("start")
    end = F.col("start") + F.col("length")
    phrase = F.array_join(F.slice("tokens", start, F.col("length")), " ")
    context = F.concat_ws(
        " ", F.slice("tokens", start - 2, 2), F.lit("_"), F.element_at("tokens", end)
    )
    valid_spans = spans.filter(end <= F.size("tokens"))
    return valid_spans.groupBy(phrase.alias("phrase"), context.alias("context")).agg(
        F.sum("uses").alias("uses")
    )


def _match_spelling_variants(proposals: DataFrame, dictionary: DataFrame) -> DataFrame:
    pairs = edit_distance_join(
        union_all(proposals, dictionary), [], "phrase", anchor=F.isnotnull("skill")
    )
    candidates = symmetrize_pairs(pairs, "phrase", "term").join(
        dictionary.toDF("term", "skill"), "term"
    )
    matches = candidates.filter(
        F.col("edits") * _CHARACTERS_PER_EDIT <= F.length("term")
    )
    return matches.groupBy("phrase").agg(
        F.min(F.struct("edits", "skill"))["skill"].alias("spelling_of")
    )
