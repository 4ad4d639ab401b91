import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hirelake.llm import queries
from hirelake.llm.cascade import build_cascade
from hirelake.llm.url_filter import apply_url_rules
from hirelake.settings import BROADCAST_BYTES
from tests.llm.support import with_conflicting_columns
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    explain_plan,
    read_rows,
    collect_rows,
    session_settings,
    table,
    values,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "HTTP://WWW.Example.ORG/es/x?to=http://com/de/",
    "http://notexample.org/es/",
    "http://example.org/en/17#/es/",
    "http://example.org/EN/1",
    "http://É.example.com:80/de/",
    "http://a..example.com/de/\n",
    "http://com?x=/de/",
    "https://m.adult-x.example.com/fr/1",
    "https://m.adult-x.example.com/en/1",
    "https://m.adult-x.example.com/en/1",
    "https://xadult-x.example.com/",
    "http://" + "a." * 20_000 + "free-bets.example.net/" + "b/" * 20_000,
]


def test_cascade_is_exact_on_universe_despite_per_level_false_positives(spark):
    universe = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 'hot', cast(id as string)) as key"
    )
    blocklist = table(
        spark,
        "key string",
        [(None,), *[(str(number),) for number in range(0, 70_000, 11)] * 2],
    )
    cascade = build_cascade(blocklist, universe, error_rate=1 / 8)
    assert len(cascade.levels) > 3
    assert sum(level.words.value.nbytes for level in cascade.levels) < 2 * 70_000 / 11
    expected = sorted(str(number) for number in range(0, 60_000, 11) if number % 3)
    assert values(cascade.members(universe, "key"), "key") == expected


@pytest.mark.parametrize(("room", "levels"), [(100, 0), (600, 1), (900, 2)])
def test_cascade_is_exact_when_blocklist_exceeds_broadcast_limit(spark, room, levels):
    universe = spark.range(6000).selectExpr("cast(id as string) as key")
    with session_settings(spark, {BROADCAST_BYTES: str(room)}):
        cascade = build_cascade(
            universe.filter("key % 6 = 0"), universe, error_rate=1 / 8
        )
    assert (
        len(cascade.levels) == levels
        and sum(level.words.value.nbytes for level in cascade.levels) <= room
    )
    assert values(cascade.members(universe, "key"), "key") == sorted(
        map(str, range(0, 6000, 6))
    )


def test_verdicts_are_independent_of_broadcast_limit(spark):
    rules = table(spark, "verdict string, host string, path string", queries.URL_RULES)
    domains = table(spark, "host string", [(host,) for host in queries.BLOCKED_DOMAINS])
    pages = table(
        spark,
        "url string",
        [(url,) for url in EDGE_CASE_URLS + ["http://hot.com/de/"] * 30],
    )
    pages = with_conflicting_columns(
        pages, "rule", "row", "keys", "mistaken", "answers"
    )
    with session_settings(spark, LARGE_SCALE_CONF | {BROADCAST_BYTES: "0"}):
        verdicts_df = apply_url_rules(pages, rules, domains)
        assert "Join" in explain_plan(verdicts_df) and "Broadcast" not in explain_plan(
            verdicts_df
        )
        actual = collect_rows(verdicts_df)
    assert_same_rows(actual, apply_url_rules(pages, rules, domains))


@pytest.mark.parametrize(
    "urls", ["sample", EDGE_CASE_URLS, []], ids=["sample", "odd", "empty"]
)
def test_verdicts_match_reference_sql(spark, sample_dir, tmp_path, urls):
    urls = (
        [row["url"] for row in read_rows(sample_dir, "pages")]
        if urls == "sample"
        else urls
    )
    ids = pa.array([n or None for n in range(len(urls))], pa.int64())
    pages = pa.table({"page_id": ids, "url": pa.array(urls, pa.string())})
    pq.write_table(pages, tmp_path / "pages.parquet")
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert_same_rows(
        verdicts_df, pa.table(duckdb.sql(queries.URL_VERDICTS_SQL)).to_pylist()
    )
    assert not re.search("Join|Exchange", explain_plan(verdicts_df))


def test_rule_precedence_and_edge_cases(spark):
    rules = [("allow", "b.com", "/x"), ("block", "B.com", "/x")]
    rules += [("allow", "a.com", None), ("block", "com", "/y"), ("block", None, "")]
    rules = table(spark, "verdict string, host string, path string", rules)
    no_domains = table(spark, "host string", [])
    pages = table(
        spark, "url string", [("ftp://a.com/y",), ("ftp://b.com/x",), ("ftp://c.com/",)]
    )
    verdicts_df = apply_url_rules(
        with_conflicting_columns(pages, "host", "rule", "verdict", "row", "key"),
        rules,
        no_domains,
    )
    assert values(verdicts_df, "host", "rule", "verdict", "key") == [
        ("a.com", "a.com", "allow", "clash"),
        ("b.com", "b.com/x", "block", "clash"),
        ("c.com", None, "allow", "clash"),
    ]
    assert (
        values(apply_url_rules(pages, rules.limit(0), no_domains), "verdict")
        == ["allow"] * 3
    )
    with pytest.raises(ValueError, match="allow or block"):
        apply_url_rules(pages, rules.replace("allow", "maybe"), no_domains)
