"""Infer the element path of the job description after a site layout change."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.text import empty_to_null, words
from hirelake.operators.captures import filter_usable_captures
from hirelake.operators.extraction import (
    attribute,
    all_matches,
    extract,
    record,
    tag_span,
    tag_name,
    text,
    text_after_tags,
)
from hirelake.operators.keyed import union_all
from hirelake.operators.postings import DESCRIPTION_PATH, content_text
from hirelake.operators.skew import skew_join, disable_broadcast
from hirelake.sources.scratch import materialize

# Use integer weights so that an element and a wrapper with no extra text score exactly the same.
_MAX_WEIGHT = 1000
_ELEMENTS = all_matches(
    "*",
    record(
        span=tag_span(), tag=tag_name(), id=attribute("id"), classes=attribute("class")
    ),
)


def propose_description_paths(
    pages: DataFrame, path: str = DESCRIPTION_PATH, min_words: int = 8
) -> DataFrame:
    """Propose description element paths for the ``html`` pages where ``path`` finds nothing.

    Pages that parse successfully are used to weight description words against boilerplate. Each distinct
    unparsed page then votes for its innermost highest-scoring element, provided the score is equivalent
    to at least ``min_words`` description words, which excludes sign-in pages. A proposed path can be
    passed to any job that takes a description path.
    """
    extracted = extract(
        filter_usable_captures(pages).select("html"),
        "html",
        keep_html=True,
        inside=content_text(path),
        whole=text("\n"),
    )
    boilerplate = F.replace(F.col("whole"), F.col("inside")).alias("outside")
    extracted = materialize(
        extracted.select(
            "inside",
            boilerplate,
            F.when(F.isnull("inside"), F.col("html")).alias("html"),
        )
    )

    unparsed_pages = (
        extracted.select("html", F.xxhash64("html").alias("page"))
        .dropna(subset="html")
        .dropDuplicates(["page"])
    )
    page_elements = materialize(
        extract(unparsed_pages, "html", elements=_ELEMENTS, texts=text_after_tags())
    )

    best_elements = _find_best_elements(
        page_elements, _compute_word_weights(extracted)
    ).filter(F.col("score") >= min_words * _MAX_WEIGHT)
    candidates = (
        disable_broadcast(page_elements)
        .join(best_elements, "page")
        .select("score", _ancestor_path(F.col("start")).alias("chain"))
    )
    paths = _merge_candidate_paths(materialize(candidates))
    return paths.withColumn(
        "unreadable_share",
        F.col("page_count") / page_elements.agg(F.count("*")).scalar(),
    )


def _compute_word_weights(extracted: DataFrame) -> DataFrame:
    """Weight each word from ``_MAX_WEIGHT`` (only in descriptions) to ``-_MAX_WEIGHT`` (never in descriptions)."""
    parts = extracted.dropna(subset="inside").unpivot(
        [], ["inside", "outside"], "part", "text"
    )
    signed_weight = F.when(F.col("part") == "inside", _MAX_WEIGHT).otherwise(
        -_MAX_WEIGHT
    )
    occurrences = parts.withColumn("sign", signed_weight).select(
        "sign", F.explode(words("text")).alias("word")
    )
    return occurrences.groupBy("word").agg(F.avg("sign").cast("bigint").alias("weight"))


def _find_best_elements(page_elements: DataFrame, weights: DataFrame) -> DataFrame:
    """Return ``(page, score, start)`` for the highest-scoring element of each page.

    An element's score is the page's cumulative word weight at its end minus that at its start.
    """
    texts = page_elements.select("page", F.posexplode("texts").alias("at", "text"))
    page_words = disable_broadcast(
        texts.select("page", "at", F.explode(words("text")).alias("word"))
    )
    spans = page_elements.select("page", F.inline("elements.span")).withColumn(
        "element", F.col("start")
    )
    events = union_all(
        skew_join(page_words, weights, ["word"])
        .groupBy("page", "at")
        .agg(F.sum("weight").alias("weight")),
        spans.unpivot(["page", "element"], ["start", "stop"], "edge", "at"),
    )
    preceding_window = (
        Window.partitionBy("page")
        .orderBy("at")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    signed_prefix_sum = F.sum("weight").over(preceding_window) * F.when(
        F.col("edge") == "stop", 1
    ).otherwise(-1)
    return (
        events.withColumn("signed", signed_prefix_sum)
        .dropna(subset="edge")
        .groupBy("page", F.col("element").alias("start"))
        .agg(F.sum("signed").alias("score"))
        .groupBy("page")
        .agg(F.max(F.struct("score", "start")).alias("best"))
        .select("page", "best.*")
    )


def _ancestor_path(start: Column) -> Column:
    """Return the elements on the path to the one at ``start``, beginning at the innermost with an id, if any."""
    ancestors = F.filter(
        "elements",
        lambda e: (e["span"]["start"] <= start) & (start < e["span"]["stop"]),
    )
    anchor_index = F.array_max(
        F.transform(
            ancestors,
            lambda element, index: F.when(element["id"] != "", index).otherwise(0),
        )
    )
    return F.slice(ancestors, anchor_index + 1, F.size("elements"))


def _merge_candidate_paths(candidates: DataFrame) -> DataFrame:
    """Build one path per tag sequence, keeping the CSS classes common to all of its pages at each depth."""
    tags = F.transform(
        "chain",
        lambda element: F.concat_ws("#", element["tag"], empty_to_null(element["id"])),
    )
    steps = candidates.select(
        tags.alias("tags"),
        "score",
        F.posexplode("chain.classes").alias("depth", "classes"),
    )
    # Add an empty sentinel class to every step of every page, so its rows hold the totals for the path.
    class_names = F.array_union(
        F.lit([""]), F.split(F.coalesce("classes", F.lit("")), r"\s+")
    )
    class_counts = (
        steps.withColumn("name", F.explode(class_names))
        .groupBy("tags", "depth", "name")
        .agg(
            F.count("*").alias("page_count"),
            (F.avg("score") / _MAX_WEIGHT).alias("mean_score"),
        )
    )
    totals = class_counts.filter("depth = 0 and name = ''").select("tags", "page_count")
    common_classes = class_counts.join(totals, ["tags", "page_count"]).groupBy(
        "tags", "page_count"
    )
    common_classes = common_classes.agg(
        F.sort_array(F.collect_list(F.struct("depth", "name"))).alias("kept"),
        F.max("mean_score").alias("mean_score"),
    )

    def build_selector(tag: Column, depth: Column) -> Column:
        return F.concat(
            tag,
            F.array_join(
                F.filter("kept", lambda css_class: css_class["depth"] == depth)["name"],
                ".",
            ),
        )

    return common_classes.select(
        F.array_join(F.transform("tags", build_selector), " > ").alias("path"),
        "page_count",
        "mean_score",
    )
