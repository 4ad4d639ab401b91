"""Upserts that maintain the current state of each listing and the current version of each posting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.cards import listing_cards
from hirelake.operators.keyed import aggregate_by_key, union_all
from hirelake.operators.listings import blanks_to_null
from hirelake.operators.skew import skew_join
from hirelake.plans.parse import parse_tables
from hirelake.plans.quarantine import quarantine_rejected
from hirelake.plans.workspace import Workspace
from hirelake.schemas import LISTING_KEY, SIGHTING_ORDER
from hirelake.sources.scratch import intermediate_tables

_LAST_ORDER = tuple(f"last_{name}" for name in SIGHTING_ORDER)


def start_listing_state(workspace: Workspace, history: DataFrame) -> None:
    """Overwrite the listing state with the first and last sighting of each key in ``history``."""
    workspace.listing_state.replace(
        _first_and_last_sightings(history).withColumn("change", F.lit("inserted"))
    )


@intermediate_tables()
def update_listing_state(
    workspace: Workspace, result_pages: DataFrame, *, strict: bool = False
) -> None:
    """Upsert cards from ``result_pages`` into the listing state, recording each row's change type in ``change``.

    An existing listing keeps its first sighting. Its last sighting is only replaced by a later one, so
    late-arriving and replayed pages leave it unchanged.
    """
    cards = quarantine_rejected(
        listing_cards(result_pages), workspace.rejected_cards, strict
    )
    combined = union_all(
        workspace.listing_state.read().withColumn("known", F.lit(True)),
        _first_and_last_sightings(cards).withColumn("known", F.lit(False)),
    )
    merged = aggregate_by_key(
        combined,
        LISTING_KEY,
        first=F.max(F.struct("known", "link", "first_run_id")),
        last=F.max(F.struct(*_LAST_ORDER, "known", "last_link")),
    )
    change = (
        F.when(~F.col("first.known"), "inserted")
        .when(~F.col("last.known"), "updated")
        .otherwise("unchanged")
    )
    workspace.listing_state.replace(
        merged.select(*LISTING_KEY, "first.*", "last.*", change.alias("change"))
    )


def _first_and_last_sightings(sightings: DataFrame) -> DataFrame:
    sighting = F.struct(*SIGHTING_ORDER, "link")
    per_key = aggregate_by_key(
        blanks_to_null(sightings),
        LISTING_KEY,
        first=F.min(sighting),
        last=F.max(sighting),
    )
    last_columns = [
        F.col("last")[name].alias(f"last_{name}") for name in (*SIGHTING_ORDER, "link")
    ]
    return per_key.select(
        *LISTING_KEY,
        "first.link",
        F.col("first.run_id").alias("first_run_id"),
        *last_columns,
    )


def start_postings_by_link(
    workspace: Workspace, parents: DataFrame, children: DataFrame
) -> None:
    """Overwrite the tables keyed by link with the latest version of each link in a parsed archive."""
    parents, children = _latest_per_link(parents, children)
    workspace.lists_by_link.replace(children)
    workspace.postings_by_link.replace(parents.withColumn("change", F.lit("inserted")))


@intermediate_tables()
def upsert_postings_by_link(
    workspace: Workspace, raw_postings: DataFrame, *, strict: bool = False
) -> None:
    """Parse ``raw_postings`` and upsert the batch's latest posting for each link, replacing its bullet lists.

    Each table's new rows depend only on its own existing rows and the batch, so a retry after a
    failure between the two writes leaves the tables consistent.
    """
    parents, children, rejected = parse_tables(
        raw_postings, workspace.description_paths, strict=strict
    )
    workspace.rejected_postings.append_missing(rejected, ["posting_id"])
    batch_links = parents.select("link").distinct()
    parents, children = _latest_per_link(parents, children)

    old_children = workspace.lists_by_link.read()
    workspace.lists_by_link.replace(
        union_all(skew_join(old_children, batch_links, ["link"], "left_anti"), children)
    )

    old_parents = workspace.postings_by_link.read()
    unchanged = old_parents.join(batch_links, "link", "left_anti").withColumn(
        "change", F.lit("kept")
    )
    existing_links = old_parents.select("link", F.lit("updated").alias("change"))
    upserts = parents.join(existing_links, "link", "left").fillna("inserted", "change")
    workspace.postings_by_link.replace(union_all(unchanged, upserts))


def _latest_per_link(
    parents: DataFrame, children: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the parent rows with the highest ``posting_id`` per link, and their child rows with the parent's link."""
    latest_ids = parents.groupBy("link").agg(F.max("posting_id").alias("posting_id"))
    return (
        parents.join(latest_ids.select("posting_id"), "posting_id", "left_semi"),
        skew_join(children.drop("link"), latest_ids, ["posting_id"]),
    )
