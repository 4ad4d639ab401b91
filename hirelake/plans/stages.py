"""Run the ingest, collect and parse stages as a single pipeline."""

from collections.abc import Collection

from hirelake.concurrency import run_concurrently
from hirelake.plans.collect import collect_pages, load_detail_captures
from hirelake.plans.ingest import ingest_pages, load_captures
from hirelake.plans.parse import parse_store
from hirelake.plans.workspace import Workspace
from hirelake.sources.folders import small_files_conf
from hirelake.sources.inputs import read_input

STAGES = ("ingest", "collect", "parse")


def run_stages(
    workspace: Workspace,
    data_dir: str,
    destination: str,
    stages: Collection[str] = STAGES,
    *,
    strict: bool = False,
) -> None:
    """Run the selected stages in order on the ``result_pages`` and ``detail_pages`` in ``data_dir``.

    Stages are idempotent and share state only through the workspace, so a run interrupted at any
    point can be completed by rerunning it.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")
    spark = workspace.spark
    if "ingest" in stages:
        ingest_pages(
            workspace,
            read_input(spark, data_dir, "result_pages"),
            destination,
            strict=strict,
        )
    if "collect" in stages:
        collect_pages(
            workspace, read_input(spark, data_dir, "detail_pages"), destination
        )
    if "parse" in stages:
        parse_store(
            workspace, destination, workspace.collected_postings(), strict=strict
        )


def run_saved_pages(
    workspace: Workspace,
    results_folder: str,
    details_folder: str,
    destination: str,
    *,
    strict: bool = False,
) -> None:
    """Load folders of saved results and detail pages into the page tables, and run all stages on them.

    Ingestion does not depend on detail pages, so it runs on otherwise idle cores while their folder is listed.
    """

    def load_and_ingest() -> None:
        load_captures(workspace, results_folder)
        ingest_pages(
            workspace,
            workspace.result_pages.read().drop("file_name"),
            destination,
            strict=strict,
        )

    # Wrap both loads in one context so the first to finish does not reset the Spark config for the other.
    with small_files_conf(workspace.spark):
        run_concurrently(
            workspace.spark,
            load_and_ingest,
            lambda: load_detail_captures(workspace, details_folder),
        )
    collect_pages(
        workspace, workspace.detail_pages.read().drop("file_name"), destination
    )
    parse_store(workspace, destination, workspace.collected_postings(), strict=strict)
