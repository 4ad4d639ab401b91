"""Stage 3: parse stored pages into a table of descriptions and a table of their bullet lists."""

from pyspark.sql import DataFrame

from hirelake.concurrency import run_concurrently
from hirelake.operators.bloom import prefilter_by_keys
from hirelake.operators.keyed import union_all
from hirelake.operators.postings import Paths, parse_stored_pages, split_parent_child
from hirelake.plans.publish import publish_workspace
from hirelake.plans.quarantine import split_rejected
from hirelake.plans.workspace import Workspace
from hirelake.schemas import RAW_POSTINGS
from hirelake.sources import publishing
from hirelake.sources.scratch import intermediate_tables, materialize


def parse_tables(
    postings: DataFrame, paths: Paths, *, strict: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse raw postings in a single pass and return the parent, child and rejected rows."""
    valid, rejected = split_rejected(_parse(postings, paths), strict)
    return *split_parent_child(valid), rejected


@intermediate_tables()
def parse_store(
    workspace: Workspace,
    destination: str,
    postings: DataFrame | None = None,
    *,
    strict: bool = False,
) -> None:
    """Parse ``postings`` or the whole store, overwrite the parent, child and quarantine tables, and publish."""
    postings = workspace.store.read() if postings is None else postings
    parents, children, rejected = parse_tables(
        postings, workspace.description_paths, strict=strict
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.parsed.replace(parents),
        lambda: workspace.bullet_lists.replace(children),
        lambda: workspace.rejected_postings.replace(rejected),
    )
    publish_workspace(
        workspace, destination, publishing.PARSED_POSTINGS, publishing.BULLET_LISTS
    )


@intermediate_tables()
def parse_new(workspace: Workspace, postings: DataFrame) -> None:
    """Parse and append the ``postings`` that have not been parsed or quarantined yet.

    Progress is derived from the output tables alone, so resubmitting a posting is idempotent.
    """
    for output_table in (workspace.parsed, workspace.rejected_postings):
        postings = output_table.missing(postings, ["posting_id"])
    valid, rejected = split_rejected(
        _parse(postings, workspace.description_paths).distinct(), strict=False
    )
    run_concurrently(
        workspace.spark,
        lambda: _append_accepted(workspace, valid),
        lambda: workspace.rejected_postings.append(rejected),
    )


def recover_rejected(workspace: Workspace, destination: str, paths: Paths) -> DataFrame:
    """Reparse quarantined postings with ``paths``, append those that are now valid and publish both tables.

    Previously parsed postings are neither read nor modified. Returns ``posting_id``, ``path_no``
    and ``error`` for each retried posting.
    """
    quarantined = workspace.rejected_postings.read()
    pages = prefilter_by_keys(workspace.store.read(), quarantined, ["posting_id"]).join(
        quarantined, "posting_id", "left_semi"
    )
    retried = _parse(pages, paths)
    valid, rejected = split_rejected(retried, strict=False)
    _append_accepted(workspace, valid)
    workspace.rejected_postings.replace(
        union_all(quarantined.join(retried, "posting_id", "left_anti"), rejected)
    )
    publish_workspace(
        workspace, destination, publishing.PARSED_POSTINGS, publishing.BULLET_LISTS
    )
    return retried.select("posting_id", "path_no", "error")


def _parse(postings: DataFrame, paths: Paths) -> DataFrame:
    return materialize(parse_stored_pages(postings.select(RAW_POSTINGS.names), paths))


def _append_accepted(workspace: Workspace, valid: DataFrame) -> None:
    """Append child rows before parent rows, so that any posting with a parent row is fully written."""
    parents, children = split_parent_child(valid)
    workspace.bullet_lists.append_missing(children, ["posting_id"])
    workspace.parsed.append_missing(parents, ["posting_id"])
