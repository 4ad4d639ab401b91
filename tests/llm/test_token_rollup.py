import random
from collections import Counter

import pytest

from hirelake.llm.token_rollup import (
    GROUP_COLUMNS,
    TokenRollup,
    count_tokens,
    deleted,
    inserted,
    compute_revision_deltas,
)
from tests.llm.support import documents, prose, with_conflicting_columns
from tests.support import stopped_at, table, values

COUNTS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_tokens long, n_bytes long"
)


def totals(rollup):
    return {row[:3]: row[3:] for row in rollup.totals().collect()}


def expected_rollup(rows):
    sums = [Counter() for _ in range(3)]
    for row in rows:
        for total, value in zip(sums, (1, row[3] or 0, row[4])):
            total[row[:3]] += value
    return {group: tuple(total[group] for total in sums) for group in sums[0]}


def test_totals_track_random_changes_across_replays_and_compaction(spark, tmp_path):
    rng, live_rows, history = random.Random(0), [], []

    def generate_rows(count):
        choices = (
            ["web", "book", None],
            ["en", None],
            ["v1", "v2"],
            [None, 0, 5, 2**40],
            [0, 9],
        )
        return [tuple(map(rng.choice, choices)) for _ in range(count)]

    for batch_no in range(5):
        deletes, before, live_rows = live_rows[:4], live_rows[4:10], live_rows[10:]
        inserts, after = generate_rows(25), generate_rows(len(before))
        live_rows += inserts + after
        inserts, deletes, before, after = (
            table(spark, COUNTS_SCHEMA, rows)
            for rows in (inserts, deletes, before, after)
        )
        history.append(
            inserted(inserts)
            .union(deleted(deletes))
            .union(compute_revision_deltas(before, after))
        )
        rollup = TokenRollup(spark, str(tmp_path), max_commits=2)
        assert rollup.commit(f"b{batch_no}", history[-1])
        assert not rollup.commit("b0", history[0])
        assert totals(rollup) == expected_rollup(live_rows)
        assert len(rollup._ledger.live_commits()) <= 2
    with pytest.raises(ValueError, match="other changes"):
        rollup.commit("b0", history[1])


def test_retried_commit_applies_once_and_commits_are_order_independent(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    df = table(spark, COUNTS_SCHEMA, [("web", "en", "v1", 5, 9)] * 2)
    assert rollup.commit("empty", inserted(df.limit(0))) and totals(rollup) == {}
    with stopped_at(rollup._ledger):
        rollup.commit("late", deleted(df))
    assert totals(rollup) == {}
    assert rollup.commit("late", deleted(df)) and totals(rollup) == {
        ("web", "en", "v1"): (-2, -10, -18)
    }
    assert (
        rollup.commit(
            "early", inserted(with_conflicting_columns(df, "batch_id", "n_documents"))
        )
        and totals(rollup) == {}
    )


def test_count_tokens_does_not_truncate_texts(spark, tokenizer, plain_ids):
    texts = [None, "", "é😀", prose(40_000)]
    counts = count_tokens(
        with_conflicting_columns(documents(spark, texts), "n_tokens", GROUP_COLUMNS[2]),
        tokenizer,
    )
    expected = [
        (n, len(plain_ids(t)), len((t or "").encode()), tokenizer.version)
        for n, t in enumerate(texts)
    ]
    assert (
        values(counts, "doc_id", "n_tokens", "n_bytes", "tokenizer_version") == expected
    )
