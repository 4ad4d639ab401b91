"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from hirelake.queries.catalog import find_queries
from tests.support import explain_plan


@pytest.fixture
def plan(spark, as_if_large, awkward_dir):
    return lambda name: explain_plan(find_queries()[name](spark, awkward_dir))


def find_plan_nodes(plan_text, operator):
    return re.findall(
        rf"^\(\d+\) {operator}\b.*?\n\n", plan_text, re.MULTILINE | re.DOTALL
    )


@pytest.mark.parametrize(
    "name",
    ["pending_listings", "mark_collected", "reconcile_store", "next_sequence_numbers"],
)
def test_key_only_queries_prune_html_column(plan, name):
    assert "posting_html" not in plan(name)


@pytest.mark.parametrize(
    "name", ["dedup_listings", "pending_listings", "pending_from_pages"]
)
def test_deduplication_uses_one_shuffle_with_partial_aggregation(plan, name):
    plan_text = plan(name)
    assert (
        len(find_plan_nodes(plan_text, "Exchange")) == 1 and "partial_min" in plan_text
    )


@pytest.mark.parametrize(
    "name",
    [
        "extract_listing_cards",
        "extract_posting_facts",
        "bullets_with_headings",
        "layout_drift",
        "applicant_growth",
    ],
)
def test_html_is_parsed_once_and_not_shuffled(plan, name):
    plan_text = plan(name)
    assert len(find_plan_nodes(plan_text, "MapInArrow")) == 1
    assert not any(
        "html" in exchange for exchange in find_plan_nodes(plan_text, "Exchange")
    )


def test_mark_collected_uses_one_join_without_key_skew(spark, awkward_dir):
    assert (
        len(
            find_plan_nodes(
                explain_plan(find_queries()["mark_collected"](spark, awkward_dir)),
                r"\w+Join",
            )
        )
        == 1
    )


def test_attach_page_html_shuffles_pages_once(spark, sample_data):
    plan_text = explain_plan(
        find_queries()["attach_page_html"](spark, str(sample_data / "sf0.1"))
    )
    assert (
        sum("url" in exchange for exchange in find_plan_nodes(plan_text, "Exchange"))
        == 1
    )


@pytest.mark.parametrize(
    "name", ["scan_listing_files", "extract_pay_ranges", "tag_posting_skills"]
)
def test_text_processing_avoids_python_udfs(plan, name):
    assert not re.search("Python|Arrow|Pandas", plan(name))


@pytest.mark.parametrize(
    "name", ["retry_status", "collection_lag", "retyped_title_pairs", "pay_by_skill"]
)
def test_queries_avoid_cartesian_and_nested_loop_joins(plan, name):
    assert not re.search("CartesianProduct|NestedLoop", plan(name))


def test_ranking_applies_group_limit_before_shuffle(plan):
    assert any(
        "Partial" in node
        for node in find_plan_nodes(plan("top_hiring_companies"), "WindowGroupLimit")
    )


@pytest.mark.parametrize("name", ["run_yield", "pay_by_skill"])
def test_unpartitioned_windows_read_only_slice_aggregates(spark, sample_data, name):
    windows = find_plan_nodes(
        explain_plan(find_queries()[name](spark, str(sample_data / "sf0.01"))), "Window"
    )
    unpartitioned = [
        window
        for window in windows
        if re.search(r"windowspecdefinition\(\S+ ASC", window)
    ]
    assert all("_slice" in window for window in unpartitioned)
