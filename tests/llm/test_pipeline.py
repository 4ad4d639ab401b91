from collections import Counter

import pytest

import corpus_pipeline
from hirelake.llm.corpus import DOCUMENT_SCHEMA, select_rows_by_key, with_row_key
from hirelake.sources.scratch import materialize
from tests.llm.support import (
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import LABELS_SCHEMA, insulting
from tests.support import table, values


def test_each_stage_processes_previous_stage_output(spark, tmp_path, plain_ids):
    clean = [(n, prose(150, n), "en", "abc"[n % 3]) for n in range(150)]
    clean += [(None, prose(20_000, 999), None, None, None)]
    toxic = [(n, insulting(150, n)) for n in range(200, 240)]
    low_quality = [
        (300, None),
        (301, ""),
        (302, prose(200, 302).upper()),
        (303, "the same five words again " * 20),
    ]
    duplicates = [
        (400, clean[0][1]),
        (401, replace_random_words(clean[1][1], 1, 0)),
        clean[2],
    ]
    labels = [(n, 0) for n in range(100)] + [(n, 1) for n in range(200, 232)]
    table(spark, LABELS_SCHEMA, labels).write.parquet(str(tmp_path / "labels.parquet"))

    docs = documents(spark, clean + toxic + low_quality + duplicates)
    results = [
        with_conflicting_columns(docs, "score", "kept", "row_key", "times", "size")
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(result.columns == DOCUMENT_SCHEMA.names for result in results[1:-1])
    for result, expected in zip(
        results[1:], (clean + low_quality + duplicates, clean + duplicates, clean)
    ):
        assert Counter(values(result, "doc_id", "text")) == Counter(
            row[:2] for row in expected
        )

    mixed = results[4].collect()
    # Source a is sampled for two epochs; the other sources split the remaining budget by weight (2, 1 and 5).
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"a": 100, "b": 81, "c": 41, None: 2}, abs=1
    )
    token_counts = Counter()
    for row in mixed:
        token_counts[row.doc_id] += len(plain_ids(row.text)) + 1
    assert dict(results[5].groupBy("doc_id").sum("n_tokens").collect()) == token_counts


def test_empty_input_returns_no_rows(spark, tmp_path, tokenizer):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, LABELS_SCHEMA, []).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_row_key_distinguishes_rows_differing_only_in_nulls(spark):
    docs = documents(spark, [(1, None), (1, ""), (1, "", None), (1, "", None)])
    selection = with_row_key(docs).selectExpr(
        "row_key", "if(text is null, 0, if(lang is null, 1500, 1)) as times"
    )
    assert Counter(values(select_rows_by_key(docs, selection), "text", "lang")) == {
        ("", "en"): 1,
        ("", None): 3000,
    }
