"""Tests for batch job idempotency, failure recovery and handling of invalid rows."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from hirelake.plans import collect, ingest, parse, run_files, upserts
from hirelake.plans.quarantine import RejectedRowError
from hirelake.plans.restore import restore_workspace
from hirelake.plans.stages import run_stages
from hirelake.plans.workspace import Workspace
from hirelake.queries import stages as queries
from hirelake.schemas import LISTING_COLUMNS, RAW_POSTINGS, SIGHTING_ORDER
from hirelake.sources import publishing
from hirelake.sources.inputs import read_input, read_inputs
from hirelake.sources.listing_csv import HEADER
from tests import site
from tests.brute_force import BruteForce, select_columns
from tests.support import (
    assert_same_rows,
    collect_rows,
    session_settings,
    stopped_at,
    table,
    values,
)


def create_workspace(spark, data_dir, root):
    history, store = read_inputs(spark, data_dir, "listing_runs", "raw_postings")
    return Workspace(spark, str(root / "state"), history=history, store=store)


def snapshot_outputs(workspace, destination):
    names = [
        "listings",
        "store",
        "parsed",
        "bullet_lists",
        "rejected_cards",
        "rejected_postings",
    ]
    tables = {name: getattr(workspace, name).read().drop("merge_no") for name in names}
    tables |= {
        d.name: publishing.load_published(workspace.spark, destination, d)
        for d in publishing.DATASETS
    }
    files = [
        {"name": name, "content": content}
        for name, content in read_file_contents(workspace.runs).items()
    ]
    return {name: collect_rows(df) for name, df in tables.items()} | {
        "run files": files
    }


def read_file_contents(folder):
    return {
        f"{path.parent.name}/{path.name}": path.read_bytes().decode()
        for path in Path(folder.path).glob("*/*")
    }


def page(run_id, page_no, *titles):
    return (
        run_id,
        page_no,
        site.results_page(
            *[site.card(f"{title}?run={run_id}", title) for title in titles]
        ),
    )


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "state"))


@pytest.fixture(scope="module")
def undisturbed(spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("undisturbed")
    workspace = create_workspace(spark, awkward_dir, root)
    run_stages(workspace, awkward_dir, str(root / "public"))
    return snapshot_outputs(workspace, str(root / "public"))


def test_invalid_rows_are_quarantined_without_data_loss(undisturbed, awkward_dir):
    cards = list(BruteForce(awkward_dir).extract_listing_cards())
    assert_same_rows(
        undisturbed["rejected_cards"],
        [select_columns(c, *SIGHTING_ORDER, "error") for c in cards if c["error"]],
    )
    ids = {
        name: [row.get("posting_id") for row in rows]
        for name, rows in undisturbed.items()
    }
    assert (
        sorted(ids["parsed"] + ids["rejected_postings"])
        == sorted(ids["store"])
        == sorted(ids["postings.parquet"])
    )
    assert (
        set(ids["posting_bullet_lists.parquet"])
        == set(ids["parsed_postings.parquet"])
        == set(ids["parsed"])
    )
    assert {row["error"] for row in undisturbed["rejected_postings"]} == {
        "no_description",
        "bad_date",
    }
    assert_same_rows(
        undisturbed["postings_list.csv"],
        [
            select_columns(row, "pos", *LISTING_COLUMNS)
            for row in undisturbed["listings"]
        ],
    )


def test_interrupted_and_repeated_runs_produce_same_output(
    spark, awkward_dir, tmp_path, undisturbed
):
    workspace = create_workspace(spark, awkward_dir, tmp_path)
    destination = str(tmp_path / "public")
    for failing_table in (
        workspace.runs.saved_pages,
        workspace.store,
        workspace.bullet_lists,
        workspace.parsed,
    ):
        with stopped_at(failing_table):
            run_stages(workspace, awkward_dir, destination)
    for _ in range(2):
        run_stages(
            create_workspace(spark, awkward_dir, tmp_path), awkward_dir, destination
        )
        for name, rows in snapshot_outputs(workspace, destination).items():
            assert_same_rows(rows, undisturbed[name])


def losing_every_task_once(rows):
    """Return the same rows, making each task's first attempt fail after it emits its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def test_task_retries_do_not_change_output(spark, awkward_dir, tmp_path, undisturbed):
    tables = read_inputs(
        spark,
        awkward_dir,
        "listing_runs",
        "raw_postings",
        "result_pages",
        "detail_pages",
    )
    history, store, pages, captures = map(losing_every_task_once, tables)
    workspace = Workspace(spark, str(tmp_path), history=history, store=store)
    destination = str(tmp_path / "public")
    ingest.ingest_pages(workspace, pages, destination)
    collect.collect_pages(workspace, captures, destination)
    parse.parse_store(workspace, destination, workspace.collected_postings())
    for name, rows in snapshot_outputs(workspace, destination).items():
        assert_same_rows(rows, undisturbed[name])


def test_rejects_unknown_stage(workspace, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="unknown stages"):
        run_stages(workspace, awkward_dir, str(tmp_path), ["crawl"])


def test_strict_jobs_fail_before_writing_anything(spark, awkward_dir, tmp_path):
    workspace = create_workspace(spark, awkward_dir, tmp_path)
    destination = str(tmp_path / "public")
    pages, files, history = read_inputs(
        spark, awkward_dir, "result_pages", "listing_files", "listing_runs"
    )
    for job, args in [
        (ingest.ingest_pages, (pages, destination)),
        (ingest.merge_run_files, (files,)),
        (ingest.validate_sightings, (history,)),
        (parse.parse_store, (destination,)),
    ]:
        with pytest.raises(RejectedRowError, match="error="):
            job(workspace, *args, strict=True)
    assert not list(tmp_path.iterdir())


def test_late_pages_append_to_their_run_without_overwriting_listings(
    spark, workspace, tmp_path
):
    batches = [
        [page(5, 0, "a", "b", "a")],
        [page(5, 0, "a", "b", "a"), page(5, 1, "c"), page(1, 0, "a")],
    ]
    for pages in batches:
        ingest.ingest_pages(
            workspace,
            table(spark, "result_pages", pages),
            str(tmp_path / "public"),
            strict=True,
        )
    assert values(workspace.listings.read(), "link") == [
        "a?run=5",
        "b?run=5",
        "c?run=5",
    ]
    saved_runs = run_files.read_runs(spark, workspace.runs.path)
    assert values(saved_runs, "run_id", "job_title") == [
        (1, "a"),
        *zip([5] * 4, "aabc"),
    ]
    records = [
        f"{pos},{title}?run=5,{title},Acme,Oulu,2024-01-05"
        for pos, title in enumerate("aba")
    ]
    assert read_file_contents(workspace.runs)[
        "postings_list5.csv/part-000000-000000.csv"
    ].splitlines() == [HEADER, *records]


def test_replayed_run_keeps_its_file_number(spark, workspace):
    existing_files = table(
        spark,
        "listing_files",
        [("node99/postings_list2.csv", ""), ("postings_list10.csv", "")],
    )
    pages = [page(70, 1, "b"), page(70, 0, "a"), (8, 0, None)]
    with stopped_at(workspace.appended_runs.saved_pages):
        run_files.append_runs(
            workspace, table(spark, "result_pages", pages), existing_files
        )
    run_files.append_runs(
        workspace, table(spark, "result_pages", pages), existing_files
    )
    before = read_file_contents(workspace.appended_runs)
    late_pages = [(70, 2, None), page(3, 0, "c"), page(8, 1, "d")]
    run_files.append_runs(
        workspace, table(spark, "result_pages", late_pages), existing_files
    )
    runs = run_files.describe_appended_runs(workspace)
    assert values(runs, "run_id", "file_number", "card_count") == [
        (3, 13, 1),
        (8, 11, 1),
        (70, 12, 2),
    ]
    assert before.items() < read_file_contents(workspace.appended_runs).items()
    assert before["postings_list11.csv/part-000000-000000.csv"] == HEADER + "\n"


def test_merge_run_files_is_idempotent(spark, workspace, awkward_dir):
    snapshots = []
    for _ in range(2):
        ingest.merge_run_files(
            workspace, read_input(spark, awkward_dir, "listing_files")
        )
        snapshots.append((workspace.listings.read(), workspace.rejected_records.read()))
    for before, after in zip(*snapshots):
        assert not before.isEmpty()
        assert_same_rows(after, before)


def test_resumed_collection_matches_uninterrupted_run(spark, data_dir):
    resumed = queries.resume_collection(spark, data_dir)
    uninterrupted = queries.collect_postings(spark, data_dir).filter("is_new")
    assert_same_rows(resumed.drop("session_no"), uninterrupted.drop("is_new"))
    sessions = [session for _, session in values(resumed, "posting_id", "session_no")]
    assert sessions == sorted(sessions) and (
        len(sessions) < 2 or set(sessions) == {1, 2}
    )


def test_repair_store_updates_only_repairable_pages(spark, awkward_dir, tmp_path):
    workspace = create_workspace(spark, awkward_dir, tmp_path)
    captures = read_input(spark, awkward_dir, "detail_pages")
    before = workspace.store.read()
    repaired_ids = values(
        collect.repair_store(workspace, captures).filter("repaired"), "posting_id"
    )
    after = workspace.store.read()
    assert (
        repaired_ids and values(after.exceptAll(before), "posting_id") == repaired_ids
    )
    assert_same_rows(
        after.select("posting_id", *LISTING_COLUMNS),
        before.select("posting_id", *LISTING_COLUMNS),
    )
    assert collect.repair_store(workspace, captures).filter("repaired").isEmpty()
    assert_same_rows(workspace.store.read(), after)


def test_compacts_small_files_into_evenly_sized_files(spark, workspace, tmp_path):
    html_expr = "concat_ws('', transform(sequence(1, 20), n -> sha2(concat(id, n), 256))) as posting_html"
    workspace.store.append(
        spark.range(0, 6000, 1, 60).selectExpr("id as posting_id", html_expr)
    )
    partition_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with session_settings(spark, partition_conf):
        collect.compact_store(workspace)
        collect.collect_pages(
            workspace, table(spark, "detail_pages", []), str(tmp_path / "public")
        )
    published = publishing.load_published(
        spark, str(tmp_path / "public"), publishing.POSTINGS
    )
    for df in (workspace.compacted.read(), published):
        sizes = [
            Path(path.removeprefix("file://")).stat().st_size
            for path in df.inputFiles()
        ]
        assert (
            df.count() == 6000
            and 2 <= len(sizes) <= 6
            and max(sizes) < 2.5 * min(sizes)
        )


def test_extra_description_path_applies_to_all_jobs_without_data_loss(spark, tmp_path):
    pages = [
        site.detail_page("old"),
        site.detail_page("new", wrapper="<article><div>{}</div></article>"),
        site.SIGN_IN_PAGE,
    ]
    rows = [
        {"posting_id": n, "link": str(n), "posting_html": html}
        for n, html in enumerate(pages)
    ]
    store = table(spark, "raw_postings", rows)
    root = str(tmp_path / "state")
    destination = str(tmp_path / "public")
    Workspace.open(spark, root).store.append(store)
    parse.parse_store(Workspace.open(spark, root), destination)
    Workspace.open(spark, root, more_paths=[queries.ARTICLE_PATH])
    workspace = Workspace.open(spark, root)
    with stopped_at(workspace.parsed):
        parse.recover_rejected(workspace, destination, workspace.description_paths)

    def recover():
        parse.recover_rejected(workspace, destination, workspace.description_paths)

    for job in (recover, recover, lambda: parse.parse_store(workspace, destination)):
        job()
        published = publishing.load_published(
            spark, destination, publishing.PARSED_POSTINGS
        )
        assert values(published, "raw_text") == ["new", "old"]
        assert values(workspace.bullet_lists.read(), "posting_id") == [0, 1]
        assert values(workspace.rejected_postings.read(), "posting_id") == [2]
    upserts.upsert_postings_by_link(workspace, store)
    assert values(workspace.postings_by_link.read(), "raw_text") == ["new", "old"]
    assert values(
        collect.repair_store(workspace, table(spark, "detail_pages", [])), "posting_id"
    ) == [2]
    stream_workspace = Workspace(
        spark, str(tmp_path / "streamed"), description_paths=workspace.description_paths
    )
    parse.parse_new(stream_workspace, store)
    assert values(stream_workspace.parsed.read(), "raw_text") == ["new", "old"]


def test_listing_state_ignores_stale_and_replayed_pages(spark, workspace):
    def upsert_pages(*pages):
        upserts.update_listing_state(workspace, table(spark, "result_pages", pages))
        return values(workspace.listing_state.read(), "link", "last_link", "change")

    assert upsert_pages(page(5, 0, "a")) == [("a?run=5", "a?run=5", "inserted")]
    assert upsert_pages(page(9, 0, "a")) == [("a?run=5", "a?run=9", "updated")]
    assert upsert_pages(page(9, 0, "a"), page(1, 0, "a")) == [
        ("a?run=5", "a?run=9", "unchanged")
    ]


def test_upsert_retry_restores_consistency_after_failure_between_writes(
    spark, workspace
):
    archive = table(
        spark, "archived_postings", [(1, "kept"), (2, "replaced"), (3, "rejected")]
    )
    lists = [
        (1, "moved", 0, "k"),
        (2, "replaced", 0, "x"),
        (2, "replaced", 1, "y"),
        (9, "kept", 1, "orphan"),
    ]
    upserts.start_postings_by_link(
        workspace, archive, table(spark, "archived_lists", lists)
    )
    pages = {
        "replaced": site.detail_page("<ul>new</ul>"),
        "rejected": site.SIGN_IN_PAGE,
    }
    rows = [
        {"posting_id": n, "link": link, "posting_html": pages[link]}
        for n, link in enumerate(pages, 1)
    ]
    batch = table(spark, "raw_postings", rows)
    with stopped_at(workspace.postings_by_link):
        upserts.upsert_postings_by_link(workspace, batch)
    for _ in range(2):
        upserts.upsert_postings_by_link(workspace, batch)
        changes = values(workspace.postings_by_link.read(), "link", "change")
        assert changes == [
            ("kept", "kept"),
            ("rejected", "kept"),
            ("replaced", "updated"),
        ]
        assert values(workspace.lists_by_link.read(), "link", "parsed_lists") == [
            ("kept", "k"),
            ("replaced", "new"),
        ]
        assert values(workspace.rejected_postings.read(), "link", "error") == [
            ("rejected", "no_description")
        ]


def test_restore_requires_both_datasets_and_assigns_missing_posting_ids(
    spark, workspace, tmp_path
):
    source = tmp_path / "public"
    source.mkdir()
    (source / "postings_list.csv").write_text(f"{HEADER}\n0,a,Analyst,,,\n")
    with pytest.raises(FileNotFoundError, match="postings.parquet"):
        restore_workspace(workspace, str(source))
    assert not workspace.listings.live_commits()

    workspace.store.append(table(spark, "raw_postings", [(7, "stale")]))
    postings = table(spark, "raw_postings", [{"link": "b"}, {"link": "a"}]).select(
        RAW_POSTINGS.names[1:]
    )
    postings.write.parquet(str(source / "postings.parquet"))
    restore_workspace(workspace, str(source))
    assert values(workspace.store.read(), "posting_id", "link") == [(1, "a"), (2, "b")]
    assert values(workspace.listings.read(), "link", "job_title", "location") == [
        ("a", "Analyst", None)
    ]
