"""Tests for file and table I/O. All malformed files and edge-case values are synthetic."""

import csv
import random
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from hirelake import schemas
from hirelake.plans.collect import load_detail_captures
from hirelake.plans.ingest import load_captures
from hirelake.plans.workspace import Workspace
from hirelake.schemas import LISTING_COLUMNS, LONG, schema
from hirelake.sources import files, publishing
from hirelake.sources.folders import read_page_captures, read_text_files
from hirelake.sources.inputs import conform_to_schema
from hirelake.sources.listing_csv import (
    HEADER,
    parse_run_files,
    read_listings_csv,
    write_listings_csv,
    write_run_files,
)
from hirelake.sources.named_files import write_named_files
from hirelake.sources.scratch import intermediate_tables, materialize, scratch_folder
from hirelake.sources.state import StateTable
from tests.support import assert_same_rows, stopped_at, table, values

SPECIAL_CHARACTERS = [
    '"',
    ",",
    "\n",
    "\r",
    "\r\n",
    "\\",
    " ",
    "\t",
    "\0",
    "#",
    "﻿",
    "🚀",
    "'",
    "NA",
    "null",
]


@pytest.fixture
def awkward_listings(spark):
    rng = random.Random(0)

    def random_value():
        return "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randrange(5))) or None

    rows = [
        {
            "run_id": 1,
            "page_no": 0,
            "pos": pos,
            **{name: random_value() for name in LISTING_COLUMNS},
        }
        for pos in range(2000)
    ]
    rows[0]["job_title"] = '"long", ' * 100_000
    return table(spark, "listing_runs", rows)


def test_exported_csv_round_trips_with_spark_and_stdlib_readers(
    spark, tmp_path, awkward_listings
):
    expected = awkward_listings.select("pos", *LISTING_COLUMNS)
    write_listings_csv(expected, str(tmp_path / "list"))
    assert_same_rows(read_listings_csv(spark, str(tmp_path / "list")), expected)

    records = []
    for path in (tmp_path / "list").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            assert (
                file.readline()
                == ",link,job_title,company_name,location,listing_date\n"
            )
            csv.field_size_limit(1 << 20)
            records += [
                (int(pos), *[field or None for field in fields])
                for pos, *fields in csv.reader(file)
            ]
    assert sorted(records) == values(expected, *expected.columns)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_merged_csv_from_external_tool(spark, tmp_path, line_end):
    lines = [
        HEADER,
        '0,a,"Lead ""BI""\nAnalyst",,"Espoo, Uusimaa",2023-08-31',
        "0,b,Analyst,NA,Oulu,",
        "",
    ]
    (tmp_path / "merged.csv").write_bytes(line_end.join(lines).encode())
    assert values(
        read_listings_csv(spark, str(tmp_path / "merged.csv")), "pos", *LISTING_COLUMNS
    ) == [
        (0, "a", 'Lead "BI"\nAnalyst', None, "Espoo, Uusimaa", "2023-08-31"),
        (0, "b", "Analyst", "NA", "Oulu", None),
    ]


def test_rejects_merged_csv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "merged.csv").write_text(
        ",job_title,link,company_name,location,listing_date\n0,Analyst,a,,,\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_listings_csv(spark, str(tmp_path / "merged.csv")).collect()


def as_run_12(cards):
    return cards.withColumns(
        {"file_name": F.lit("postings_list12.csv"), "delivery": F.lit(0)}
    )


def test_large_run_round_trips_through_part_files(
    spark, tmp_path, either_size, awkward_listings
):
    output_dir = tmp_path / "node 7"
    write_run_files(as_run_12(awkward_listings), str(output_dir), 800)
    assert sorted(
        str(path.relative_to(output_dir)) for path in output_dir.rglob("*")
    ) == [
        "postings_list12.csv",
        *[f"postings_list12.csv/part-000000-00000{part}.csv" for part in range(3)],
    ]
    records = parse_run_files(read_text_files(spark, str(output_dir)))
    expected = awkward_listings.select(
        F.lit(12).alias("run_id"), "pos", *LISTING_COLUMNS
    )
    assert_same_rows(records.select(expected.columns), expected)


@pytest.mark.parametrize("size", [1, 101_000])
def test_run_of_any_size_is_fully_readable_by_file_name(spark, tmp_path, size):
    write_run_files(
        as_run_12(conform_to_schema(spark.range(size).toDF("pos"), schemas.SIGHTINGS)),
        str(tmp_path),
    )
    assert values(
        read_listings_csv(spark, str(tmp_path / "postings_list12.csv")), "pos"
    ) == list(range(size))


def test_named_files_have_exact_names_and_bytes(spark, tmp_path):
    contents = {
        "list1.csv": "a\r\nb\n",
        "list 2 (100%).csv": "\n",
        "pages/page.html": "<p>ä🚀",
    }
    for rows in ([("list1.csv", "left by a stopped job")], contents.items()):
        write_named_files(
            table(spark, "file_name string, content string", rows), str(tmp_path)
        )
    assert {
        name: (tmp_path / name).read_bytes().decode() for name in contents
    } == contents
    assert read_text_files(spark, str(tmp_path)).count() == len(contents)


def test_csv_records_are_validated_independently(spark):
    content = (
        '"",note,"link"\r\n\r\n0,x,a\\\r\n1,x\r\n 2,x,b\r\n3,x,c"d\r\n4,x,"cut\r\n5,x,e'
    )
    records = parse_run_files(
        table(spark, "listing_files", [("n1/list7.csv", content), ("n1/notes", "a\nb")])
    )
    assert values(
        records, "run_id", "record_no", "pos", "link", "job_title", "error"
    ) == [
        (7, 0, 0, "a\\", None, None),
        (7, 1, None, None, None, "bad_record"),
        (7, 2, None, None, None, "bad_record"),
        (7, 3, 3, 'c"d', None, None),
        (7, 4, None, None, None, "bad_record"),
        (None, 0, None, None, None, "no_run_number"),
    ]


def test_captures_are_loaded_byte_for_byte(spark, tmp_path):
    html = "﻿<p>ä</p>\r\n\r \n"
    (tmp_path / "run9_page9").mkdir()
    for name in ("run9_page9/run12_page3.html", "notes.txt", "run_page1.html"):
        (tmp_path / name).write_bytes(html.encode())
    assert values(
        read_page_captures(spark, str(tmp_path)), "run_id", "page_no", "html"
    ) == [(12, 3, html)]


@pytest.mark.parametrize(
    ("load", "name"),
    [(load_captures, "result_pages"), (load_detail_captures, "detail_pages")],
)
def test_loading_many_small_files_has_bounded_task_count(spark, tmp_path, load, name):
    pages = {f"run{n}_page0.html": f"<p>{n}</p>" for n in range(4000)}
    for file_name, html in pages.items():
        (tmp_path / file_name).write_text(html)
    table(spark, "url string, file_name string", zip(pages, pages)).write.parquet(
        str(tmp_path / "index.parquet")
    )
    workspace = Workspace.temporary(spark)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", name)
    try:
        load(workspace, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert values(getattr(workspace, name).read(), "file_name", "html") == sorted(
        pages.items()
    )
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(name)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    task_counts = [
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    ]
    assert max(task_counts) <= max(16, 2 * sc.defaultParallelism)
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_conform_to_schema_adds_casts_and_drops_columns(spark):
    df = conform_to_schema(
        table(spark, "extra int, page_no string, run_id int", [(1, "2", 3)]),
        schemas.RESULT_PAGES,
    )
    assert df.schema == schemas.RESULT_PAGES and values(df, *df.columns) == [
        (3, 2, None)
    ]


def test_state_table_keeps_its_seed_until_replaced(spark, tmp_path):
    assert (
        StateTable(spark, str(tmp_path / "none"), schema(id=LONG)).read().collect()
        == []
    )
    state = StateTable(spark, str(tmp_path / "t"), schema(id=LONG), seed=spark.range(1))
    state.append(spark.range(1, 2))
    state.append_missing(spark.range(3), ["id"])
    assert values(state.read_with_commit_no(), "id", "commit_no") == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]
    state.replace(state.read().filter("id = 2"))
    assert values(state.read(), "id") == [2] and len(state.live_commits()) == 1


def test_incremental_reader_misses_no_rows_across_commit_compaction(spark, tmp_path):
    state = StateTable(
        spark, str(tmp_path / "t"), schema(id=LONG), spark.range(1), max_commits=3
    )
    batches = []

    def consume_changes():
        state.follow(
            str(tmp_path / "mark"),
            lambda df, is_snapshot: batches.append((values(df, "id"), is_snapshot)),
        )

    for row_id in range(1, 14):
        state.append(spark.range(row_id, row_id + 1, 1, 1))
        assert len(state.live_commits()) <= 3
        if row_id % 3 == 1:
            consume_changes()
    consume_changes()
    assert (
        values(state.read(), "id")
        == list(range(14))
        == sorted({n for ids, _ in batches for n in ids})
    )
    assert [is_snapshot for _, is_snapshot in batches] == [True] + [False] * 4
    state.replace(spark.range(2))
    consume_changes()
    assert batches[-1] == ([0, 1], True)


@pytest.mark.parametrize("write", [StateTable.append, StateTable.replace])
def test_uncommitted_write_is_not_visible(spark, tmp_path, write):
    state = StateTable(spark, str(tmp_path), schema(id=LONG))
    state.replace(spark.range(1))
    with stopped_at(state):
        write(state, spark.range(5, 6))
    assert values(state.read(), "id") == [0]
    state.append(spark.range(1, 2))
    assert values(state.read(), "id") == [0, 1]


def test_publish_replaces_previous_version_only_after_successful_write(spark, tmp_path):
    destination = (tmp_path / "public").as_uri()
    dataset = publishing.BULLET_LISTS
    with pytest.raises(FileNotFoundError):
        publishing.load_published(spark, destination, dataset)
    for ids in (spark.range(3), spark.range(7, 8)):
        publishing.publish(
            conform_to_schema(ids.toDF("posting_id"), dataset.schema),
            destination,
            dataset,
        )
    failing_df = conform_to_schema(
        spark.range(1).withColumn("link", F.raise_error(F.lit("lost"))), dataset.schema
    )
    with pytest.raises(Exception, match="lost"):
        publishing.publish(failing_df, destination, dataset)
    assert values(
        publishing.load_published(spark, destination, dataset), "posting_id"
    ) == [7]


def test_dataset_is_readable_after_failure_between_renames(spark, tmp_path):
    destination = str(tmp_path)
    dataset = publishing.BULLET_LISTS
    original_move = files.move

    def publish(posting_id):
        df = spark.range(posting_id, posting_id + 1).toDF("posting_id")
        publishing.publish(conform_to_schema(df, dataset.schema), destination, dataset)

    def move_or_fail(spark, source, target):
        if "_incoming" in source:
            raise OSError("stopped on purpose")
        original_move(spark, source, target)

    publish(1)
    with patch.object(files, "move", move_or_fail), pytest.raises(OSError):
        publish(2)
    assert not (tmp_path / dataset.name).exists()
    assert values(
        publishing.load_published(spark, destination, dataset), "posting_id"
    ) == [2]
    publish(3)
    assert values(
        publishing.load_published(spark, destination, dataset), "posting_id"
    ) == [3]


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_context_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with intermediate_tables():
        path = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists() and unscoped_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "any")
