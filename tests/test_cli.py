from datetime import datetime

import pytest

from hirelake.cli import MAINTENANCE_JOBS, main
from hirelake.plans.workspace import Workspace
from hirelake.sources.listing_csv import HEADER
from tests import site
from tests.brute_force import BruteForce
from tests.support import assert_same_rows, table, values


def test_running_stages_separately_matches_full_run(spark, awkward_dir, tmp_path):
    options = [
        "--input",
        awkward_dir,
        "--state",
        str(tmp_path / "state"),
        "--destination",
        str(tmp_path / "public"),
    ]
    seed_args = [
        "--history",
        f"{awkward_dir}/listing_runs.parquet",
        "--store",
        f"{awkward_dir}/raw_postings.parquet",
    ]
    with pytest.raises(SystemExit, match="rejected row"):
        main(["run", "--strict", *options, *seed_args])
    for stage in ("ingest", "collect", "parse"):
        main(["run", "--stage", stage, *options])
    published_df = spark.read.parquet(
        str(tmp_path / "public" / "parsed_postings.parquet")
    )
    expected = sorted(
        (row["posting_id"], row["raw_text"])
        for row in BruteForce(awkward_dir).run_all_stages()
    )
    assert values(published_df, "posting_id", "raw_text") == expected

    main(
        [
            "restore",
            "--source",
            str(tmp_path / "public"),
            "--state",
            str(tmp_path / "elsewhere"),
        ]
    )
    assert Workspace(spark, str(tmp_path / "elsewhere")).store.read().count() >= len(
        expected
    )


def test_saved_pages_are_published_and_audited_end_to_end(spark, tmp_path):
    results, details, state, public = (
        str(tmp_path / name) for name in ("results", "details", "state", "public")
    )
    saved_pages = {
        "results/run1_page0.html": site.results_page(
            *map(site.card, "aab", ["One", "Two", "Three"])
        ),
        "details/x.html": site.detail_page("<ul>first</ul>"),
        "details/y.html": site.detail_page("second", wrapper="<article>{}</article>"),
    }
    for name, html in saved_pages.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(html)
    index = [
        (url, datetime(2024, 1, 5), name)
        for url, name in zip("abc", ["x.html", "y.html", "missing.html"])
    ]
    index = table(
        spark, "url string, captured_at timestamp_ntz, file_name string", index
    )
    index.write.parquet(f"{details}/index.parquet")

    def run_report(*args):
        main(
            [
                *args,
                "--output",
                output := str(tmp_path / f"report{len(list(tmp_path.iterdir()))}"),
            ]
        )
        return spark.read.parquet(output)

    for command in (
        ["audit", "--published", public],
        ["publish", "--state", state, "--destination", public],
    ):
        with pytest.raises(SystemExit, match="not published|no workspace"):
            main(command)
    for _ in range(2):
        main(
            [
                "run-saved",
                "--results",
                results,
                "--details",
                details,
                "--state",
                state,
                "--destination",
                public,
            ]
        )
    audit_df = run_report("audit", "--published", public)
    assert values(
        audit_df.filter("has_duplicates"), "dataset", "key_set", "row_count"
    ) == [
        ("parsed_postings.parquet", "link", 2),
        ("postings.parquet", "link", 3),
        ("postings_list.csv", "link", 3),
    ]
    assert_same_rows(run_report("audit", "--state", state), audit_df)

    main(
        [
            "recover",
            "--description-path",
            "article",
            "--state",
            state,
            "--destination",
            public,
        ]
    )
    main(["publish", "--state", state, "--destination", str(tmp_path / "mirror")])
    for location in (
        ["--state", state],
        ["--published", public],
        ["--published", str(tmp_path / "mirror")],
    ):
        assert (
            values(run_report("query", "audit_candidate_keys", *location), "row_count")
            == [3] * 3
        )


def test_merge_reads_a_folder_of_run_files(spark, tmp_path):
    (tmp_path / "runs").mkdir()
    for run_id in (10, 2):
        (tmp_path / "runs" / f"postings list{run_id}.csv").write_text(
            f"{HEADER}\n0,link{run_id},Analyst,,,\n"
        )
    main(
        [
            "merge",
            "--folder",
            str(tmp_path / "runs"),
            "--state",
            str(tmp_path / "state"),
        ]
    )
    assert values(
        Workspace(spark, str(tmp_path / "state")).listings.read(), "run_id", "link"
    ) == [(2, "link2")]


def test_maintenance_jobs_share_one_workspace(spark, awkward_dir, tmp_path):
    options = [
        "--input",
        awkward_dir,
        "--state",
        str(tmp_path),
        "--store",
        f"{awkward_dir}/raw_postings.parquet",
    ]
    for name in MAINTENANCE_JOBS:
        main(["upkeep", name, *options])
    workspace = Workspace(spark, str(tmp_path))
    table_names = [
        "valid_listings",
        "listings",
        "run_numbers",
        "compacted",
        "store",
        "key_filter",
        "listing_state",
    ]
    assert not any(
        getattr(workspace, name).read().isEmpty()
        for name in [*table_names, "postings_by_link"]
    )


def test_stream_processes_backlog_in_multiple_batches(spark, awkward_dir, tmp_path):
    inbox = f"{awkward_dir}/raw_postings.parquet"
    main(
        [
            "stream",
            "parse",
            "--inbox",
            inbox,
            "--state",
            str(tmp_path),
            "--max-bytes",
            "1",
        ]
    )
    bullet_lists = Workspace(spark, str(tmp_path)).bullet_lists
    assert len(bullet_lists.live_commits()) == 3
    assert_same_rows(
        bullet_lists.read(), list(BruteForce(awkward_dir).parse_bullet_lists())
    )


def test_query_writes_its_result(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert "pending_from_pages" in capsys.readouterr().out
    main(
        [
            "query",
            "pending_from_pages",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        BruteForce(awkward_dir).pending_from_pages(),
    )
