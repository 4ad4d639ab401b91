"""Quality rules: reject documents whose characters or words are not distributed like those of a language.

Prose has a stable mix of letters, capitals, spaces and punctuation, and a stable share of each of its
commonest words. Keyword lists, shouting, symbol noise and dumps do not. Both histograms of a document
are compared with per-language references by Jensen-Shannon distance. The references are learned from
the corpus itself. Everything here is a built-in expression, and no text is shuffled.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.corpus import WORD_PATTERN, let, null_to_empty, words
from hirelake.operators.skew import repartition_small_input
from hirelake.sources.scratch import materialize

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CHARACTER_CLASSES = (
    "small letters",
    "white space",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
)

_WINDOW_WORDS = 5
_LOWERCASE_AND_SPACE_PATTERN = r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]++"
_CAPITALS, _DIGITS, _PUNCTUATION = r"[\p{Lu}\p{Lt}]", r"\p{N}", r"[\p{P}&&[^#*%&@_/\\]]"
_NOISE_SYMBOL_PATTERN = r"[#*$%&|<>]"
# References become part of the plan, so their number is checked.
_MAX_LANGUAGES = 2000
_REFERENCES_TYPE = "array<struct<lang:string, classes:array<double>, words:array<string>, shares:array<double>>>"


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document has to keep.

    Distances run from 0 to 1. A histogram of fewer than ``min_characters`` or ``min_sample_words``
    items is too noisy to judge; above that, the limit is widened by the noise to be expected at the
    document's length. A language needs ``min_reference_words`` of acceptable text to get a reference.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.2
    max_word_distance: float = 0.25
    min_characters: int = 200
    min_sample_words: int = 50
    common_words: int = 20
    min_reference_words: int = 1000


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """One row per row of ``docs`` (``text``, ``lang``): the columns ``keep``, its measures and the verdict ``kept``.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    * ``n_dup_lines``: lines with a word that equal an earlier line.
    * ``n_repeat_words``: words in five-word windows that occur twice or more, the first time included.
    * ``base_failed``: too few words, or too many of them repeated. Such a document is never kept.
    * ``reference_lang``, ``character_distance`` and ``word_distance``: the nearest reference.

    A null text is empty and fails the base rules. The nearest reference counts, so a wrong or null
    ``lang`` does no harm; equally near ones are told apart by name. Words are not judged in a
    language that has too little text for a reference, and without any reference only the base rules
    apply. Repeated rows are each returned and each count. A kept column gives way to a new one of its name.
    """
    docs = repartition_small_input(
        docs.select(F.struct(*keep).alias("row"), "text", "lang")
    )
    vocabularies = _collect_top_words(docs, rules.common_words)
    vocabulary = sorted({word for found in vocabularies.values() for word in found})
    profiles = materialize(
        docs.select(
            "row",
            "lang",
            F.inline(F.array(_profile_text(null_to_empty("text"), vocabulary))),
        )
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    profiles = profiles.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
    )

    # Junk distorts the first references, so they are learned again from what they accept.
    judged = _apply_quality_rules(
        profiles,
        _build_reference_histograms(
            profiles.filter("not base_failed"), vocabularies, rules
        ),
        rules,
    )
    judged = _apply_quality_rules(
        profiles,
        _build_reference_histograms(judged.filter("kept"), vocabularies, rules),
        rules,
    )
    added = [
        *BASE_COLUMNS,
        "base_failed",
        "kept",
        "reference_lang",
        "character_distance",
        "word_distance",
    ]
    return judged.select(
        *[F.col("row")[name].alias(name) for name in keep if name.lower() not in added],
        *added,
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """The distance, in base 2, between two arrays of shares that each add up to 1."""

    def term(own: Column, other: Column) -> Column:
        return F.when(own > 0, own * F.log2(2 * own / (own + other))).otherwise(0.0)

    divergence = (
        _array_sum(F.zip_with(left, right, lambda p, q: term(p, q) + term(q, p))) / 2
    )
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, number: total + number)


def _collect_top_words(docs: DataFrame, count: int) -> dict[str | None, list[str]]:
    """Each language's ``count`` most frequent words of letters only, counted over all its documents."""
    uses = (
        docs.select("lang", F.explode(words("text")).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    # A filter on the word alone would be pushed below the count, and test every use instead of every word.
    of_letters = F.when(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"), F.col("count"))
    uses = uses.withColumn("count", of_letters).dropna(subset="count")
    place = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    commonest = uses.withColumn("place", place).filter(F.col("place") <= count)
    found = (
        commonest.groupBy("lang")
        .agg(F.sort_array(F.collect_list("word")))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(found) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {_MAX_LANGUAGES} values, so it cannot be a column of language codes"
        )
    return dict(found)


def _profile_text(text: Column, vocabulary: list[str]) -> Column:
    """The base measures and both histograms of a text."""

    def measure(all_words: Column, rare: Column, word_chars: Column) -> Column:
        def occurrences(characters: str) -> Column:
            return F.length(rare) - F.length(
                F.regexp_replace(rare, f"{characters}++", "")
            )

        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        repeated_lines = let(
            lines, lambda found: F.size(found) - F.size(F.array_distinct(found))
        )
        base = [
            F.size(all_words),
            word_chars,
            occurrences(_NOISE_SYMBOL_PATTERN),
            repeated_lines,
            _count_repeated_words(all_words),
        ]
        named = [
            occurrences(characters) for characters in (_CAPITALS, _DIGITS, _PUNCTUATION)
        ]
        classes = let(
            F.array(named),
            lambda n: F.array(
                word_chars - F.length(rare),
                F.length(text) - word_chars,
                n[0],
                n[1],
                n[2],
                F.length(rare) - _array_sum(n),
            ),
        )
        return F.struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(BASE_COLUMNS, base)
            ],
            classes.cast("array<long>").alias("classes"),
            let(
                F.filter(all_words, lambda word: word.isin(vocabulary)), _value_counts
            ).alias("uses"),
        )

    # One pass strips the two classes that make up nearly all of a text; the others are counted in what is left.
    parts = F.struct(
        words(text).alias("words"),
        F.regexp_replace(text, _LOWERCASE_AND_SPACE_PATTERN, "").alias("rare"),
    )
    return let(
        parts,
        lambda p: let(
            F.length(F.concat_ws("", p["words"])),
            lambda n: measure(p["words"], p["rare"], n),
        ),
    )


def _value_counts(items: Column) -> Column:
    def entry(item: Column) -> Column:
        return F.struct(item, F.size(items) - F.size(F.array_remove(items, item)))

    return F.map_from_entries(F.transform(F.array_distinct(items), entry))


def _count_repeated_words(all_words: Column) -> Column:
    """How many words lie in a window that occurs more than once, in time n log n.

    Windows are first sorted as numbers, a hash above the position. Only those that share their hash
    are then sorted by their words, which makes the count exact.
    """

    def packed(_: Column, start: Column) -> Column:
        window = [all_words[start + offset] for offset in range(_WINDOW_WORDS)]
        return F.shiftleft(F.hash(*window).cast("long"), 32) + start

    def spelled_out(number: Column) -> Column:
        start = number.bitwiseAND((1 << 32) - 1).cast("int")
        window = F.concat_ws(
            " ", *[all_words[start + offset] for offset in range(_WINDOW_WORDS)]
        )
        return F.struct(window.alias("window"), start.alias("start"))

    def covered(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, n: F.least(
                    F.get(starts, n + 1) - start, F.lit(_WINDOW_WORDS)
                ),
            )
        )

    windows = F.transform(
        F.array_repeat(F.lit(0), F.size(all_words) - (_WINDOW_WORDS - 1)), packed
    )
    suspects = _items_with_duplicate_keys(
        windows, lambda number: F.shiftright(number, 32)
    )
    repeated = _items_with_duplicate_keys(
        F.transform(suspects, spelled_out), lambda found: found["window"]
    )
    return let(F.sort_array(repeated["start"]), covered)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """The items whose ``key``, by which they also sort, is not theirs alone."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, n: key(item).isin(
                key(F.get(ordered, n - 1)), key(F.get(ordered, n + 1))
            ),
        )

    return let(F.sort_array(items), beside_an_equal)


def _build_reference_histograms(
    profiles: DataFrame, vocabularies: dict[str | None, list[str]], rules: QualityRules
) -> list[dict]:
    """The pooled histograms of each language. The last word share is that of all other words."""
    # Words are made of letters, so the empty text and the numbers are free to name the other counts.
    others = {"": F.col("n_words")} | {
        str(n): F.col("classes")[n] for n in range(len(CHARACTER_CLASSES))
    }
    named = F.map_from_arrays(F.lit(list(others)), F.array(*others.values()))
    listed = json.dumps(
        [{"lang": lang, "words": found} for lang, found in vocabularies.items()]
    )
    own = F.get(
        F.filter(
            F.from_json(F.lit(listed), _REFERENCES_TYPE),
            lambda r: r["lang"].eqNullSafe(F.col("lang")),
        ),
        0,
    )
    uses = let(
        own["words"],
        lambda found: F.map_filter(
            "uses", lambda word, _: F.array_contains(found, word)
        ),
    )
    counts = profiles.select(
        "lang", F.explode(F.map_concat(named, uses.cast("map<string, long>")))
    )
    totals = defaultdict(dict)
    for lang, name, count in counts.groupBy("lang", "key").sum("value").collect():
        totals[lang][name] = count

    def shares(numbers: list[int]) -> list[float]:
        return [number / sum(numbers) for number in numbers]

    references = []
    for lang, total in totals.items():
        # Documents of unknown language are a mixture, which serves only where no language is known.
        if total[""] >= max(rules.min_reference_words, 1) and (
            lang is not None or len(totals) == 1
        ):
            found = vocabularies.get(lang, [])
            uses = [total.get(word, 0) for word in found]
            classes = shares([total[str(n)] for n in range(len(CHARACTER_CLASSES))])
            word_shares = shares([*uses, total[""] - sum(uses)])
            references.append(
                {
                    "lang": lang,
                    "classes": classes,
                    "words": found,
                    "shares": word_shares,
                }
            )
    return references


def _apply_quality_rules(
    profiles: DataFrame, references: list[dict], rules: QualityRules
) -> DataFrame:
    known = F.from_json(F.lit(json.dumps(references)), _REFERENCES_TYPE)
    n_characters = _array_sum(F.col("classes"))
    n_words = F.col("n_words")

    def distance(counts: Column, total: Column, reference: Column) -> Column:
        shares = F.transform(counts, lambda count: count / total)
        return F.when(total > 0, jensen_shannon_distance(shares, reference))

    def compare(reference: Column) -> Column:
        uses = F.transform(
            reference["words"],
            lambda word: F.coalesce(F.try_element_at("uses", word), F.lit(0.0)),
        )
        histogram = let(
            uses, lambda found: F.concat(found, F.array(n_words - _array_sum(found)))
        )
        both = F.array(
            distance(F.col("classes"), n_characters, reference["classes"]),
            distance(histogram, n_words, reference["shares"]),
        )
        return let(
            both,
            lambda d: F.struct(
                (d[0] + d[1]).alias("both_distances"),
                reference["lang"].alias("reference_lang"),
                d[0].alias("character_distance"),
                d[1].alias("word_distance"),
            ),
        )

    def too_far(name: str, limit: float, bins: int, items: Column) -> Column:
        # Chance alone gives a sample of n items a divergence of about (bins - 1) / (8 n ln 2); twice that is allowed.
        noise = F.try_divide(F.lit((bins - 1) / (4 * math.log(2))), items)
        return (F.col(name) > F.sqrt(limit**2 + noise)).eqNullSafe(True)

    classes = len(CHARACTER_CLASSES)
    odd_characters = (n_characters >= rules.min_characters) & too_far(
        "character_distance", rules.max_character_distance, classes, n_characters
    )
    odd_words = (n_words >= rules.min_sample_words) & too_far(
        "word_distance", rules.max_word_distance, rules.common_words + 1, n_words
    )
    has_reference = F.isnull("lang") | F.array_contains(
        known["lang"], F.col("lang")
    ).eqNullSafe(True)
    compared = profiles.select(
        "*", F.inline(F.array(F.array_min(F.transform(known, compare))))
    )
    return compared.withColumn(
        "kept", ~(F.col("base_failed") | odd_characters | odd_words & has_reference)
    )
