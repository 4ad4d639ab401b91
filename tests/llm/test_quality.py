import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirelake.llm import quality, queries
from hirelake.llm.quality import BASE_COLUMNS, assess_quality, jensen_shannon_distance
from tests.llm.support import documents, prose, with_conflicting_columns, split_words
from tests.support import assert_same_rows, explain_plan, read_rows, table, values


def base_measures(doc_id, text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    metrics = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return {"doc_id": doc_id, **dict(zip(BASE_COLUMNS, metrics)), "base_failed": failed}


def test_base_metrics_for_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "a",
        "a b c d",
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e",
        "a b 😀<|>",
    ]
    texts += [
        "x\n\n \n \nx\nx \nx\r\n",
        "a\x0bb\x0cc\x1cd",
        prose(60_000) + " " + prose(30),
        "w " * 50_000,
    ]
    rows = [*enumerate(texts), (None, "a"), (3, "a")]
    docs = with_conflicting_columns(
        documents(spark, rows), "row", "kept", "uses", "n_words", "word", "count"
    )
    actual = assess_quality(docs, keep=["doc_id", "kept"]).select(
        "doc_id", *BASE_COLUMNS, "base_failed"
    )
    assert_same_rows(actual, [base_measures(*row) for row in rows])


def test_rejects_low_quality_text_and_keeps_prose_regardless_of_language_label(spark):
    reference_rows = [
        (seed, prose(300, seed, lang), lang)
        for seed in range(30)
        for lang in ("en", "de")
    ]
    rare_words = [word for word in prose(600, 77).lower().split() if len(word) > 4]
    # The texts below are intentionally corrupted.
    cases = {
        "shouting": (prose(200, 50).upper(), "en", False),
        "symbols": ("$$$ ".join(prose(200, 51).split()), "en", False),
        "keywords": (" ".join(rare_words), "en", False),
        "numbers": (" ".join(map(str, range(1000, 1300))), "de", False),
        "too short to judge": (prose(15, 52).upper(), "en", True),
        "wrong language": (prose(300, 53, "de"), "en", True),
        "no language": (prose(300, 54), None, True),
        "language without a reference": (" ".join(rare_words), "fi", True),
    }
    rows = [(100 + i, text, lang) for i, (text, lang, _) in enumerate(cases.values())]
    scored = (
        assess_quality(documents(spark, reference_rows + rows))
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.kept for row in scored[:60])
    assert {name: row.kept for name, row in zip(cases, scored[60:])} == {
        name: case[2] for name, case in cases.items()
    }
    assert scored[65].reference_lang == "de"


def test_jensen_shannon_distance_matches_definition(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.25, 0.75], [0.0, 1.0]),
    ]
    distance = jensen_shannon_distance(F.col("p"), F.col("q"))
    actual = table(spark, "p array<double>, q array<double>", pairs).select(distance)
    partial_overlap_distance = math.sqrt(
        (0.25 + 0.75 * math.log2(0.75 / 0.875) + math.log2(1 / 0.875)) / 2
    )
    assert [row[0] for row in actual.collect()] == pytest.approx(
        [0, 1, partial_overlap_distance]
    )


def test_only_base_rules_apply_without_reference_profiles(spark):
    assert assess_quality(documents(spark, [])).count() == 0
    scored_df = assess_quality(documents(spark, [prose(100).upper(), "1 2"]))
    assert values(scored_df, "doc_id", "kept") == [(0, True), (1, False)]


def test_text_profiling_uses_no_python_udf_or_shuffle(spark):
    plan = explain_plan(
        spark.range(3).select(
            quality._profile_text(F.col("id").cast("string"), ["the"])
        )
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_sample_corpus_matches_brute_force_and_labels(spark, sample_dir):
    scored_df = queries.document_quality(spark, sample_dir)
    expected = [
        base_measures(row["doc_id"], row["text"])
        for row in read_rows(sample_dir, "documents")
    ]
    assert_same_rows(scored_df.select(*expected[0]), expected)
    predictions = dict(values(scored_df.filter("not base_failed"), "doc_id", "kept"))
    labels = [
        row for row in read_rows(sample_dir, "labels") if row["doc_id"] in predictions
    ]
    confusion = Counter((row["quality"], predictions[row["doc_id"]]) for row in labels)
    assert (
        confusion[1, False] < 0.01 * confusion[1, True]
        and confusion[0, True] < 0.25 * confusion[0, False]
    )
