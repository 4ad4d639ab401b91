"""Normalize job title variants to standard roles learned from the data."""

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import WORD_CHARACTERS, fold_text
from hirelake.operators.edit_join import symmetrize_pairs, edit_distance_join
from hirelake.operators.keyed import union_all
from hirelake.operators.listings import select_listing_keys
from hirelake.operators.skew import skew_join, disable_broadcast
from hirelake.sources.scratch import materialize

ABBREVIATIONS = {
    "dev": "developer",
    "eng": "engineer",
    "jr": "junior",
    "mgr": "manager",
    "snr": "senior",
    "sr": "senior",
}
SENIORITY_LEVELS = {
    "intern": "trainee",
    "trainee": "trainee",
    "summer": "trainee",
    "graduate": "junior",
    "junior": "junior",
    "associate": "junior",
    "experienced": "mid",
    "senior": "senior",
    "lead": "lead",
    "principal": "lead",
    "chief": "lead",
}

_BRACKETED_PATTERN = r"\([^()]*\)|\[[^\[\]]*\]|<[^<>]*>"
_SEPARATOR_PATTERN = r"[,|;]| [-–/&] "
_WORD_PATTERN = rf"[{WORD_CHARACTERS}][{WORD_CHARACTERS}&+#]*"
# A word is a modifier only if removing it yields this many distinct titles that are at least as frequent.
_MIN_MODIFIER_SUPPORT = 3
# A spelling is treated as a typo only if a similar one is at least this many times as frequent.
_TYPO_RATIO = 5
# A segment is a standalone title if it appears alone in at least this fraction of its occurrences.
_STANDALONE_TITLE_RATIO = 0.25


def standardize_titles(
    sightings: DataFrame, postings: DataFrame, min_uses: int = 3
) -> DataFrame:
    """Return each distinct job title with its frequency (``uses``), seniority ``level`` and standard ``role``.

    Bracketed text is removed and each title is split on separators. The segment most like a standalone
    title is the head, regardless of position. Modifiers such as *senior* or *II* are learned as the words
    whose removal yields a more frequent head. The remaining stem is a role if it occurs at least ``min_uses`` times.
    Every segment is then matched, preferring the head: ``matched_by`` indicates whether it is a role (``exact``),
    is a misspelling of one (``typo``) or contains one (``contained``). Unmatched titles get a null role.
    """
    listing_keys = union_all(
        select_listing_keys(sightings).distinct(), select_listing_keys(postings)
    )
    titles = (
        listing_keys.dropna(subset="job_title")
        .groupBy("job_title")
        .agg(F.count("*").alias("uses"))
    )
    # Newlines separate segments like commas do, so replace them before normalization turns them into spaces.
    titles = materialize(
        titles.withColumn("folded", fold_text(F.translate("job_title", "\n", ",")))
    )
    segments = materialize(_with_head_flag(_split_titles(titles)))

    head_uses = F.sum(F.when(F.col("is_head"), F.col("uses")).otherwise(0))
    stems = materialize(
        _strip_modifiers(
            materialize(
                segments.groupBy("core_id", "core").agg(head_uses.alias("uses"))
            )
        )
    )
    roles = _assign_roles(
        materialize(stems.groupBy("stem").agg(F.sum("uses").alias("uses"))), min_uses
    )
    matches = skew_join(stems.drop("uses"), roles, ["stem"])
    level = F.get(
        F.array_compact(
            F.transform("core", lambda word: _look_up(SENIORITY_LEVELS, word))
        ),
        0,
    )
    priority = F.struct(F.isnotnull("role"), "is_head", -F.col("piece_no"))
    best_match = F.max_by(
        F.struct("role", level.alias("level"), "matched_by"), priority
    ).alias("best")
    title_matches = (
        skew_join(segments, matches, ["core_id"], "left")
        .groupBy("job_title")
        .agg(best_match)
    )
    return titles.join(title_matches, "job_title", "left").select(
        "job_title", "uses", "best.*"
    )


def _look_up(mapping: dict[str, str], word: Column) -> Column:
    return F.try_element_at(F.create_map(*map(F.lit, chain(*mapping.items()))), word)


def _split_titles(titles: DataFrame) -> DataFrame:
    """Explode titles into one row per segment, with its tokens in ``core``. ``alone`` flags single-segment titles."""
    parts = F.split(
        F.regexp_replace("folded", _BRACKETED_PATTERN, " "), _SEPARATOR_PATTERN
    )
    titles = titles.withColumn(
        "parts", F.filter(parts, lambda part: part.rlike(_WORD_PATTERN))
    )
    is_only_segment = (F.size("parts") == 1).alias("alone")
    segments = titles.select(
        "job_title",
        "uses",
        is_only_segment,
        F.posexplode("parts").alias("piece_no", "core"),
    )
    tokens = F.regexp_extract_all("core", F.lit(_WORD_PATTERN), 0)
    segments = segments.withColumn(
        "core",
        F.transform(
            tokens, lambda word: F.coalesce(_look_up(ABBREVIATIONS, word), word)
        ),
    )
    return materialize(segments.withColumn("core_id", F.xxhash64("core")))


def _with_head_flag(segments: DataFrame) -> DataFrame:
    """Add ``is_head``, flagging the first segment of each title that is a standalone title.

    If there is none, flag the segment whose words have the highest sum of standalone ratios.
    """
    count_aggs = [F.sum(name).alias(name) for name in ("uses", "alone")]
    weighted = segments.withColumn("alone", F.col("uses") * F.col("alone").cast("int"))
    segment_counts = weighted.groupBy("core_id", "core").agg(*count_aggs)
    segment_words = materialize(
        segment_counts.withColumn("word", F.explode("core")).drop("core")
    )
    standalone_ratios = segment_words.groupBy("word").agg(
        (F.sum("alone") / F.sum("uses")).alias("share")
    )
    scores = skew_join(segment_words, standalone_ratios, ["word"]).groupBy("core_id")
    is_standalone = F.max("alone") >= _STANDALONE_TITLE_RATIO * F.max("uses")
    scores = scores.agg(
        F.when(is_standalone, float("inf"))
        .otherwise(F.round(F.sum("share"), 6))
        .alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("job_title").orderBy(F.desc("score"), "piece_no")
    )
    return (
        skew_join(segments, scores, ["core_id"])
        .withColumn("is_head", rank == 1)
        .drop("score")
    )


def _find_modifiers(segment_counts: DataFrame) -> DataFrame:
    """Return ``(word, leads, trails)`` for prefixes and suffixes whose removal usually yields a more frequent title."""
    remainder_length = F.size("core") - 1

    def split_off_word(at_start: bool) -> Column:
        word = F.element_at("core", 1 if at_start else -1)
        remainder = F.slice("core", 2 if at_start else 1, remainder_length)
        return F.struct(
            F.lit(at_start).alias("at_start"),
            word.alias("word"),
            remainder.alias("rest"),
        )

    def is_modifier(at_position: Column) -> Column:
        has_frequent_remainder = at_position & (F.col("rest_uses") >= F.col("uses"))
        supporting_uses, total_uses = (
            F.sum(F.when(condition, F.col("uses")))
            for condition in (has_frequent_remainder, at_position)
        )
        return (F.count_if(has_frequent_remainder) >= _MIN_MODIFIER_SUPPORT) & (
            2 * supporting_uses >= total_uses
        )

    candidates = segment_counts.filter(remainder_length > 0).select(
        "uses", F.inline(F.array(split_off_word(True), split_off_word(False)))
    )
    return (
        skew_join(
            candidates,
            segment_counts.select("core", "uses").toDF("rest", "rest_uses"),
            ["rest"],
            "left",
        )
        .groupBy("word")
        .agg(
            is_modifier(F.col("at_start")).alias("leads"),
            is_modifier(~F.col("at_start")).alias("trails"),
        )
        .filter("leads or trails")
    )


def _strip_modifiers(segment_counts: DataFrame) -> DataFrame:
    """Strip leading and trailing modifiers from each segment and return ``(core_id, uses, stem)``."""
    segment_words = segment_counts.select(
        "core_id", F.posexplode("core").alias("at", "word")
    )
    flagged_words = skew_join(
        segment_words,
        _find_modifiers(segment_counts.filter("uses > 0")),
        ["word"],
        "left",
    ).fillna(False)
    stem_bounds = flagged_words.groupBy("core_id").agg(
        F.min(F.when(~F.col("leads"), F.col("at"))).alias("first"),
        F.max(F.when(~F.col("trails"), F.col("at"))).alias("last"),
    )
    stem = F.array_join(
        F.slice("core", F.col("first") + 1, F.col("last") - F.col("first") + 1), " "
    )
    return segment_counts.join(stem_bounds.filter("first <= last"), "core_id").select(
        "core_id", "uses", stem.alias("stem")
    )


def _find_contained_stems(stems: DataFrame, min_uses: int) -> DataFrame:
    """Pair each stem with its ``role`` candidates: itself and every frequent stem among its word n-grams."""
    ngram_lengths = (
        stems.filter(F.col("uses") >= min_uses)
        .agg(F.collect_set(F.size(F.split("stem", " "))))
        .first()[0]
    )
    ngrams = stems.select(
        F.xxhash64("stem").alias("stem_id"), F.split("stem", " ").alias("words")
    )
    ngrams = ngrams.withColumn(
        "length", F.explode(F.lit(ngram_lengths).cast("array<int>"))
    ).filter("length < size(words)")
    ngrams = ngrams.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    )
    ngrams = ngrams.select(
        "stem_id", F.array_join(F.slice("words", "start", "length"), " ").alias("role")
    )
    matches = skew_join(
        disable_broadcast(ngrams), stems.toDF("role", "role_uses"), ["role"]
    ).distinct()
    contained_pairs = matches.join(stems, F.col("stem_id") == F.xxhash64("stem")).drop(
        "stem_id"
    )
    return union_all(
        contained_pairs,
        stems.withColumns({"role": F.col("stem"), "role_uses": F.col("uses")}),
    )


def _assign_roles(stems: DataFrame, min_uses: int) -> DataFrame:
    """Return ``(stem, role, matched_by)`` for each stem that matches a role."""
    similar_pairs = symmetrize_pairs(
        edit_distance_join(stems, [], "stem", anchor=F.col("uses") >= min_uses),
        "stem",
        "role",
    )
    typo_pairs = (
        similar_pairs.drop("edits")
        .join(stems, "stem")
        .join(stems.toDF("role", "role_uses"), "role")
    )
    contained_pairs = _find_contained_stems(stems, min_uses)

    candidates = union_all(
        typo_pairs.withColumn("is_typo", F.lit(True)),
        contained_pairs.withColumn("is_typo", F.lit(False)),
    )
    candidates = materialize(candidates.filter(F.col("role_uses") >= min_uses))
    meets_typo_ratio = F.col("role_uses") >= _TYPO_RATIO * F.col("uses")
    misspelled_stems = candidates.filter(F.col("is_typo") & meets_typo_ratio).select(
        F.col("stem").alias("role")
    )
    candidates = candidates.filter(~F.col("is_typo") | meets_typo_ratio).join(
        misspelled_stems, "role", "left_anti"
    )
    matched_by = (
        F.when(F.col("role") == F.col("stem"), "exact")
        .when(F.col("is_typo"), "typo")
        .otherwise("contained")
    )
    best_match = F.max(
        F.struct(
            "is_typo",
            F.size(F.split("role", " ")),
            "role_uses",
            "role",
            matched_by.alias("matched_by"),
        )
    )
    return (
        candidates.groupBy("stem")
        .agg(best_match.alias("best"))
        .select("stem", "best.role", "best.matched_by")
    )
