"""Tests for stream restarts, micro-batch replays and late or duplicate rows."""

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from hirelake import settings
from hirelake.plans.workspace import Workspace
from hirelake.queries import collection, streams
from hirelake.schemas import (
    INPUT_TABLES,
    LISTING_KEY,
    LISTING_COLUMNS,
    LONG,
    SIGHTING_ORDER,
    schema,
)
from hirelake.streaming import monitors, stages
from hirelake.streaming.runtime import read_inbox_stream
from tests import site
from tests.brute_force import (
    BruteForce,
    accepted_postings,
    cleaned,
    key_of,
    select_columns,
    sha256,
)
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    stopped_at,
    table,
    values,
)


def minute(n):
    return datetime(2024, 1, 1) + timedelta(minutes=n)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "state"))


def deliver_and_run(workspace, start_stream, table_name, rows):
    """Append rows to the inbox, restart the stream and wait for it to process all available data."""
    spark = workspace.spark
    inbox = f"{workspace.root}/inbox"
    if rows:
        table(spark, table_name, rows).write.mode("append").parquet(inbox)
    start_stream(
        workspace, read_inbox_stream(spark, inbox, INPUT_TABLES[table_name])
    ).awaitTermination()


def drop_last_batch_commit(workspace):
    """Simulate a crash after the last batch is written but before it is committed to the checkpoint."""
    commits_dir = next(Path(workspace.root, "progress").iterdir()) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def workspace_without_checkpoint(workspace, root):
    shutil.copytree(workspace.root, root, ignore=shutil.ignore_patterns("progress"))
    return Workspace(workspace.spark, str(root))


def test_listing_is_emitted_exactly_once(workspace, either_size):
    def ingest_sightings(*sightings):
        rows = [
            {"run_id": run, "page_no": 0, "pos": pos, "job_title": key}
            for pos, (run, key) in enumerate(sightings)
        ]
        deliver_and_run(
            workspace, stages.merge_arriving_sightings, "listing_runs", rows
        )

    ingest_sightings((10, "a"), (2, "a"), (2, None))
    drop_last_batch_commit(workspace)
    ingest_sightings((11, "a"), (11, ""), (11, "b"))
    assert values(workspace.listings.read(), "job_title", "run_id") == [
        ("a", 2),
        ("b", 11),
        (None, 2),
    ]


def test_late_or_duplicate_pages_do_not_change_existing_listings(workspace):
    pages = [(5, 0, site.results_page(site.card("first", "a"))), (5, 1, None)]
    deliver_and_run(workspace, stages.ingest_arriving_pages, "result_pages", pages)
    late_page = (1, 0, site.results_page(site.card("late", "a"), site.card("new", "b")))
    deliver_and_run(
        workspace, stages.ingest_arriving_pages, "result_pages", [*pages, late_page]
    )
    assert values(workspace.listings.read(), "link") == ["first", "new"]
    assert values(workspace.rejected_cards.read(), "page_no", "error") == [
        (1, "no_list")
    ]


def test_posting_is_stored_and_assigned_an_id_exactly_once(spark, tmp_path):
    history = [
        {"link": link, "job_title": f"job {pos}", "pos": pos}
        for pos, link in enumerate("abbc")
    ]
    workspace = Workspace(
        spark, str(tmp_path), history=table(spark, "listing_runs", history)
    )
    captures = [("b", minute(1), "one"), ("a", minute(1), "")]
    deliver_and_run(
        workspace, stages.collect_arriving_captures, "detail_pages", captures
    )
    drop_last_batch_commit(workspace)
    deliver_and_run(
        workspace,
        stages.collect_arriving_captures,
        "detail_pages",
        [(url, minute(2), "two") for url in "ab"],
    )
    stored = values(workspace.store.read(), "posting_id", "link", "posting_html")
    assert stored == [(1, "b", "one"), (2, "b", "one"), (3, "a", "two")]


def test_batch_failure_between_table_writes_creates_no_duplicates(workspace):
    pages = [site.detail_page("<ul>a</ul>"), site.SIGN_IN_PAGE, site.detail_page("b")]
    rows = [{"posting_id": n, "posting_html": page} for n, page in enumerate(pages)]
    with stopped_at(workspace.parsed):
        deliver_and_run(
            workspace, stages.parse_arriving_postings, "raw_postings", rows[:2]
        )
    deliver_and_run(workspace, stages.parse_arriving_postings, "raw_postings", rows[2:])
    assert values(workspace.parsed.read(), "posting_id") == [0, 2]
    assert values(workspace.bullet_lists.read(), "posting_id") == [0, 2]
    assert values(workspace.rejected_postings.read(), "posting_id") == [1]


def test_parse_stream_writes_postings_exactly_once_after_checkpoint_loss(
    spark, workspace, tmp_path
):
    pages = [site.detail_page("<ul>a</ul>"), site.SIGN_IN_PAGE] * 2
    rows = [{"posting_id": n, "posting_html": page} for n, page in enumerate(pages)]
    deliver_and_run(workspace, stages.parse_arriving_postings, "raw_postings", rows[:2])
    restored = workspace_without_checkpoint(workspace, tmp_path / "moved")
    deliver_and_run(
        restored, stages.parse_arriving_postings, "raw_postings", rows[2:] * 2
    )
    assert (
        values(restored.parsed.read(), "posting_id")
        == values(restored.bullet_lists.read(), "posting_id")
        == [0, 2]
    )
    assert values(restored.rejected_postings.read(), "posting_id") == [1, 3]


def test_cards_join_captures_in_any_arrival_order_after_failure_and_checkpoint_loss(
    spark, workspace, tmp_path
):
    def ingest_batch(workspace, run_id, links, urls):
        cards = [
            (run_id, 0, site.results_page(*[site.card(link, link) for link in links]))
        ]
        captures = [(url, minute(run_id), site.detail_page(url)) for url in urls]
        input_streams = []
        for name, rows in (("result_pages", cards), ("detail_pages", captures)):
            table(spark, name, rows).write.mode("append").parquet(
                f"{workspace.root}/{name}"
            )
            input_streams.append(
                read_inbox_stream(spark, f"{workspace.root}/{name}", INPUT_TABLES[name])
            )
        stages.run_arriving_pages(workspace, *input_streams).awaitTermination()

    with stopped_at(workspace.parsed):
        ingest_batch(
            workspace,
            1,
            ["card first", "together", "never"],
            ["page first", "together"],
        )
    restored = workspace_without_checkpoint(workspace, tmp_path / "moved")
    ingest_batch(restored, 2, ["page first"], ["card first", "together"])
    parsed = values(restored.parsed.read(), "posting_id", "raw_text")
    assert parsed == [(1, "together"), (2, "card first"), (3, "page first")]
    assert (
        values(restored.bullet_lists.read(), "posting_id") == [1, 2, 3]
        and restored.listings.read().count() == 4
    )


def rows_scanned(df):
    """Execute ``df`` and return the total number of rows output by its Parquet scans."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def test_rows_scanned_per_batch_stay_bounded_as_history_grows(spark, tmp_path):
    columns = ["sha1(string(id)) as link", "string(id) as job_title"]
    columns += ["string(date_add('1990-01-01', int(id / 500))) as listing_date"]
    batch = spark.range(70_000, 70_003).selectExpr(*columns)
    scanned_row_counts = []
    for size in (200_000, 1_600_000):
        workspace = Workspace(
            spark,
            str(tmp_path / str(size)),
            history=spark.range(size).selectExpr(*columns),
        )
        for lookup_table in (workspace.listed_keys, workspace.listings_by_link):
            candidates = lookup_table.near(batch)
            assert candidates.filter("job_title = '70001'").count() == 1
            scanned_row_counts.append(rows_scanned(candidates))
    # A Parquet page holds up to 20,000 rows.
    assert 0 < max(scanned_row_counts) <= 3 * 20_000


def test_lookup_on_new_table_writes_nothing_and_sees_later_appends(spark, workspace):
    batch = table(
        spark,
        "job_title string, listing_date string",
        [("a", "2024-01-01"), ("b", None)],
    )
    assert (
        workspace.listed_keys.near(batch).collect() == []
        and workspace.listed_keys.copy.is_new()
    )
    workspace.listings.append(batch)
    assert values(workspace.listed_keys.near(batch), "job_title") == ["a", "b"]


def test_older_capture_does_not_overwrite_newer_capture(workspace):
    for rows in (
        [("u", minute(5), "b")],
        [("u", minute(1), "z"), ("u", minute(9), None)],
        [("u", minute(5), "a")],
    ):
        deliver_and_run(workspace, monitors.track_latest_captures, "detail_pages", rows)
    latest = monitors.latest_captures(workspace).read()
    assert values(latest, *latest.columns) == [("u", minute(1), minute(5), "b")]


def test_retry_state_deduplicates_attempts_and_advances_with_event_time(workspace):
    failures = [(n, 1, "dead", minute(0), False) for n in range(11)] + [
        (20, 1, "slow", minute(0), None)
    ]
    deliver_and_run(workspace, monitors.track_retries, "fetch_attempts", failures[1:])
    states = monitors.retry_states(workspace)
    assert values(states, "link", "attempts", "status") == [
        ("dead", 10, "waiting"),
        ("slow", 1, "waiting"),
    ]
    drop_last_batch_commit(workspace)
    deliver_and_run(
        workspace,
        monitors.track_retries,
        "fetch_attempts",
        [*failures, (21, 1, "fine", minute(5), True)],
    )
    states = values(monitors.retry_states(workspace), "link", "attempts", "status")
    assert states == [
        ("dead", 11, "exhausted"),
        ("fine", 1, "done"),
        ("slow", 1, "due"),
    ]


def test_very_late_attempt_is_counted_in_its_event_time_window(workspace):
    first = (1, 1, "a", minute(59), True, 10)
    deliver_and_run(
        workspace,
        monitors.track_fetch_health,
        "fetch_attempts",
        [first, (2, 1, "a", minute(60_000), None)],
    )
    deliver_and_run(
        workspace,
        monitors.track_fetch_health,
        "fetch_attempts",
        [first, (3, 1, "a", minute(0), False, 30)],
    )
    health = values(
        monitors.fetch_health(workspace).read(),
        "hour_start",
        "attempts",
        "failure_rate",
        "mean_ms",
    )
    assert health == [(minute(0), 2, 0.5, 20.0), (minute(60_000), 1, 1.0, None)]


def test_stream_defaults_respect_and_restore_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.streaming.stateStore.providerClass"
    with settings.defaults(spark, {configured_key: "3", unset_key: "other"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "other",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_upserts_are_compacted_when_max_commits_is_exceeded(spark, workspace):
    changes = workspace.table(
        "counts",
        schema(id=LONG),
        merge=lambda df: df.dropDuplicates(["id"]),
        max_commits=2,
    )
    upsert_table = monitors.UpsertTable(changes)
    for count in (1, 3, 2):
        upsert_table.upsert(spark.range(count))
    assert len(changes.live_commits()) == 1 and values(upsert_table.read(), "id") == [
        0,
        1,
        2,
    ]


def test_streaming_ingest_produces_same_keys_as_batch(spark, data_dir):
    reference = BruteForce(data_dir)
    actual = collect_rows(streams.stream_ingest_pages(spark, data_dir))
    expected = reference.ingest_listings()
    assert_same_rows(
        *(
            [select_columns(row, *LISTING_KEY, "is_new") for row in rows]
            for rows in (actual, expected)
        )
    )
    assert_same_rows(
        *([row for row in rows if not row["is_new"]] for rows in (actual, expected))
    )
    cards = [
        select_columns(cleaned(card), *LISTING_COLUMNS, *SIGHTING_ORDER)
        for card in reference.extract_listing_cards()
    ]
    assert all(
        select_columns(row, *LISTING_COLUMNS, *SIGHTING_ORDER) in cards
        for row in actual
        if row["is_new"]
    )


def test_streaming_collection_stores_all_pending_listings_with_captures(
    spark, data_dir
):
    inserted = collect_rows(streams.stream_collect_postings(spark, data_dir))
    valid_captures = [row for row in read_rows(data_dir, "detail_pages") if row["html"]]
    urls = {row["url"] for row in valid_captures}
    pending = collect_rows(collection.pending_listings(spark, data_dir))
    expected = [
        select_columns(row, *LISTING_COLUMNS) for row in pending if row["link"] in urls
    ]
    assert_same_rows(
        [select_columns(row, *LISTING_COLUMNS) for row in inserted], expected
    )
    capture_keys = {
        (row["url"], row["captured_at"], sha256(row["html"])) for row in valid_captures
    }
    assert {
        (row["link"], row["captured_at"], row["html_sha256"]) for row in inserted
    } <= capture_keys
    start_id = (
        max(
            (row["posting_id"] for row in read_rows(data_dir, "raw_postings")),
            default=0,
        )
        + 1
    )
    assert sorted(row["posting_id"] for row in inserted) == list(
        range(start_id, start_id + len(inserted))
    )


def test_end_to_end_stream_matches_batch_output(spark, data_dir):
    reference = BruteForce(data_dir)
    rows = collect_rows(streams.stream_all_stages(spark, data_dir))
    stored_keys = {key_of(row) for row in read_rows(data_dir, "raw_postings")}
    valid_captures = [row for row in read_rows(data_dir, "detail_pages") if row["html"]]
    pages = {(row["url"], sha256(row["html"])): row["html"] for row in valid_captures}
    urls = {url for url, _ in pages}

    def get_expected_state(row):
        return (
            "known"
            if key_of(row) in stored_keys
            else "collected" if row["link"] in urls else "pending"
        )

    expected = [
        select_columns(row, *LISTING_COLUMNS) | {"state": get_expected_state(row)}
        for row in reference.ingest_listings()
    ]
    assert_same_rows(
        [select_columns(row, *LISTING_COLUMNS, "state") for row in rows], expected
    )
    inserted = [row for row in rows if row["state"] == "collected"]
    assert len({row["posting_id"] for row in rows} - {None}) == len(inserted)
    expected_parsed = accepted_postings(
        [
            row | {"posting_html": pages[row["link"], row["html_sha256"]]}
            for row in inserted
        ]
    )
    actual_by_id = {
        row["posting_id"]: (row["raw_text"], row["list_count"])
        for row in rows
        if row["raw_text"] is not None
    }
    assert actual_by_id == {
        row["posting_id"]: (row["raw_text"], row["list_count"])
        for row in expected_parsed
    }
