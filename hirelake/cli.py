"""Command-line interface to run pipeline stages, stream from an inbox, maintain a workspace or run a named query."""

import argparse
import inspect
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hirelake import schemas
from hirelake.plans import collect, ingest, parse, run_files, upserts
from hirelake.plans.publish import dataset_rows, publish_workspace
from hirelake.plans.quarantine import RejectedRowError
from hirelake.plans.restore import restore_workspace
from hirelake.plans.stages import STAGES, run_saved_pages, run_stages
from hirelake.plans.workspace import Workspace
from hirelake.queries.catalog import find_queries
from hirelake.reports.published import Loader, audit_datasets
from hirelake.session import build_session
from hirelake.sources import files, publishing
from hirelake.sources.folders import read_text_files
from hirelake.sources.inputs import read_inputs, substituted
from hirelake.streaming import monitors, stages
from hirelake.streaming.runtime import read_inbox_stream

# Maps each job name to its function and the input tables passed after the workspace argument.
MAINTENANCE_JOBS = {
    "validate": (ingest.validate_sightings, ["listing_runs"]),
    "rebuild": (
        ingest.rebuild_listings,
        ["listing_runs", "listing_files", "result_pages"],
    ),
    "append-runs": (run_files.append_runs, ["result_pages", "listing_files"]),
    "compact": (collect.compact_store, []),
    "repair": (collect.repair_store, ["detail_pages"]),
    "key-filter": (collect.summarize_store, []),
    "start-listing-state": (upserts.start_listing_state, ["listing_runs"]),
    "update-listing-state": (upserts.update_listing_state, ["result_pages"]),
    "start-postings-by-link": (
        upserts.start_postings_by_link,
        ["archived_postings", "archived_lists"],
    ),
    "upsert-postings-by-link": (upserts.upsert_postings_by_link, ["raw_postings"]),
}
# Maps each stream name to its function and the schema of each of its inboxes.
STREAMS = {
    "all": (stages.run_arriving_pages, schemas.RESULT_PAGES, schemas.DETAIL_PAGES),
    "sightings": (stages.merge_arriving_sightings, schemas.SIGHTINGS),
    "ingest": (stages.ingest_arriving_pages, schemas.RESULT_PAGES),
    "collect": (stages.collect_arriving_captures, schemas.DETAIL_PAGES),
    "parse": (stages.parse_arriving_postings, schemas.RAW_POSTINGS),
    "latest-captures": (monitors.track_latest_captures, schemas.DETAIL_PAGES),
    "retries": (monitors.track_retries, schemas.FETCH_ATTEMPTS),
    "fetch-health": (monitors.track_fetch_health, schemas.FETCH_ATTEMPTS),
}
# Maps query input tables to the pipeline outputs that can replace them.
PUBLISHED_DATASETS = {
    "raw_postings": publishing.POSTINGS,
    "archived_postings": publishing.PARSED_POSTINGS,
    "archived_lists": publishing.BULLET_LISTS,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "".join(
                f"{name:29}{inspect.getdoc(query)}\n"
                for name, query in find_queries().items()
            ),
            end="",
        )
        return
    try:
        args.action(build_session(args.master), args)
    except (RejectedRowError, FileNotFoundError) as error:
        raise SystemExit(f"hirelake: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hirelake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, when not started by spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    workspace_options = argparse.ArgumentParser(add_help=False)
    workspace_options.add_argument(
        "--state", required=True, help="URI of the workspace"
    )
    workspace_options.add_argument(
        "--history", help="Parquet sightings from before the workspace; remembered"
    )
    workspace_options.add_argument(
        "--store", help="Parquet raw postings from before the workspace; remembered"
    )
    workspace_options.add_argument(
        "--description-path",
        action="append",
        default=[],
        help="a further element path of the description, tried after the known ones; may be repeated; remembered",
    )
    publish_options = argparse.ArgumentParser(
        add_help=False, parents=[workspace_options]
    )
    publish_options.add_argument(
        "--destination", required=True, help="URI to publish at"
    )

    run = commands.add_parser(
        "run",
        parents=[publish_options],
        help="run the stages once and publish their tables",
    )
    run.add_argument(
        "--input",
        required=True,
        help="folder with result_pages.parquet and detail_pages.parquet",
    )
    run.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; may be repeated",
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad row instead of quarantining it",
    )
    run.set_defaults(action=_run_pipeline)

    run_saved = commands.add_parser(
        "run-saved",
        parents=[publish_options],
        help="run the stages on folders of saved HTML files",
    )
    run_saved.add_argument(
        "--results", required=True, help="folder with run<run>_page<page>.html files"
    )
    run_saved.add_argument(
        "--details",
        required=True,
        help="folder with detail pages and their index.parquet",
    )
    run_saved.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad row instead of quarantining it",
    )
    run_saved.set_defaults(action=_run_saved)

    recover = commands.add_parser(
        "recover",
        parents=[publish_options],
        help="parse the quarantined postings again and publish",
    )
    recover.set_defaults(action=_recover)

    publish = commands.add_parser(
        "publish",
        parents=[publish_options],
        help="publish the workspace's tables as they are",
    )
    publish.set_defaults(action=_publish)

    merge = commands.add_parser(
        "merge",
        parents=[workspace_options],
        help="merge a folder of run files into the listings",
    )
    merge.add_argument(
        "--folder", required=True, help="folder with the crawlers' CSV files"
    )
    merge.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad record instead of quarantining it",
    )
    merge.set_defaults(action=_merge)

    maintenance = commands.add_parser(
        "upkeep",
        parents=[workspace_options],
        help="run one of the jobs that keep a workspace in order",
    )
    maintenance.add_argument("name", choices=MAINTENANCE_JOBS)
    maintenance.add_argument(
        "--input", default=".", help="folder with the input tables that the job needs"
    )
    maintenance.set_defaults(action=_run_maintenance)

    restore = commands.add_parser(
        "restore",
        parents=[workspace_options],
        help="fill the workspace from published datasets",
    )
    restore.add_argument(
        "--source", required=True, help="URI at which they are published"
    )
    restore.set_defaults(action=_restore)

    stream = commands.add_parser(
        "stream",
        parents=[workspace_options],
        help="process the Parquet files that land in a folder",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        nargs="+",
        help="folder to watch; for 'all', results, then details",
    )
    stream.add_argument(
        "--destination", help="URI to publish at when the stream has caught up"
    )
    stream.add_argument(
        "--interval", help='keep running, with a batch this often ("1 minute")'
    )
    stream.add_argument("--max-bytes", type=int, help="the most input per batch")
    stream.set_defaults(action=_stream)

    query = commands.add_parser("query", help="run a named query over the input tables")
    query.add_argument(
        "name",
        choices=find_queries(),
        metavar="name",
        help="one of those that 'list' prints",
    )
    query.add_argument("--input", default=".", help="folder with the input tables")
    query.set_defaults(action=_query)

    audit = commands.add_parser(
        "audit",
        help="look for repeated keys in the list, the store and the parsed postings",
    )
    audit.set_defaults(action=_audit)

    for report in (query, audit):
        source_group = report.add_mutually_exclusive_group(required=report is audit)
        source_group.add_argument(
            "--state",
            help="read stored and parsed postings and their lists from this workspace",
        )
        source_group.add_argument(
            "--published", help="read them from the datasets published at this URI"
        )
        report.add_argument(
            "--output",
            help="new Parquet folder for the result; without it, the first rows are shown",
        )

    commands.add_parser("list", help="list the named queries")
    return parser


def _open_workspace(spark: SparkSession, args: argparse.Namespace) -> Workspace:
    return Workspace.open(
        spark, args.state, args.history, args.store, args.description_path
    )


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    run_stages(
        _open_workspace(spark, args),
        args.input,
        args.destination,
        args.stage or STAGES,
        strict=args.strict,
    )


def _run_saved(spark: SparkSession, args: argparse.Namespace) -> None:
    run_saved_pages(
        _open_workspace(spark, args),
        args.results,
        args.details,
        args.destination,
        strict=args.strict,
    )


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    _require_workspace(spark, args.state)
    workspace = _open_workspace(spark, args)
    parse.recover_rejected(workspace, args.destination, workspace.description_paths)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    _require_workspace(spark, args.state)
    publish_workspace(_open_workspace(spark, args), args.destination)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest.merge_run_files(
        _open_workspace(spark, args),
        read_text_files(spark, args.folder),
        strict=args.strict,
    )


def _run_maintenance(spark: SparkSession, args: argparse.Namespace) -> None:
    job, tables = MAINTENANCE_JOBS[args.name]
    job(_open_workspace(spark, args), *read_inputs(spark, args.input, *tables))


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    restore_workspace(_open_workspace(spark, args), args.source)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    start_stream, *inbox_schemas = STREAMS[args.name]
    if len(args.inbox) != len(inbox_schemas):
        raise SystemExit(
            f"hirelake: the stream {args.name} watches {len(inbox_schemas)} folder(s)"
        )
    streams = [
        read_inbox_stream(spark, inbox, schema, args.max_bytes)
        for inbox, schema in zip(args.inbox, inbox_schemas)
    ]
    start_stream(
        _open_workspace(spark, args), *streams, args.interval
    ).awaitTermination()
    if args.destination:
        _publish(spark, args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    load = _get_published_loader(spark, args)
    with substituted(
        {name: load(dataset) for name, dataset in PUBLISHED_DATASETS.items()}
        if load
        else {}
    ):
        _write_or_show(find_queries()[args.name](spark, args.input), args.output)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(audit_datasets(_get_published_loader(spark, args)), args.output)


def _get_published_loader(
    spark: SparkSession, args: argparse.Namespace
) -> Loader | None:
    if args.state:
        _require_workspace(spark, args.state)
        return partial(dataset_rows, Workspace.open(spark, args.state))
    return (
        partial(publishing.load_published, spark, args.published)
        if args.published
        else None
    )


def _require_workspace(spark: SparkSession, root: str) -> None:
    """Raise if the workspace is missing: a mistyped path would read as empty and could wipe published datasets."""
    if not files.exists(spark, root):
        raise FileNotFoundError(f"there is no workspace at {root}")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)
