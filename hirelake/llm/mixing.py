"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size blocks.

Each source's documents are concatenated in seeded order, once per epoch, and split into equal blocks.
Each successive block is allocated to the source with the highest quotient
target / (2 * allocated blocks + 1). Earlier allocations never change as more blocks are added, so
splitting the sequence into shards gives each shard integer quotas and keeps the mix proportional at
every shard boundary. The quotas are then filled with each source's next blocks. Sources, blocks and
quotas are all DataFrames and only totals are collected, so sources can be as granular as a website.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake import settings
from hirelake.llm.corpus import replicate_rows
from hirelake.operators import ordered
from hirelake.operators.keyed import join_on
from hirelake.operators.skew import skew_join, disable_broadcast
from hirelake.sources.scratch import materialize

Weights = Mapping[str | None, float] | Column

_MAX_BLOCK_SIZE = 2048
_BLOCKS_PER_SOURCE = 1000
# Estimated size of a source's row in a broadcast table, excluding its name.
_SOURCE_BYTES = 128
# Unlike doubles, decimals give the same sum regardless of aggregation order.
_WEIGHT_TYPE = "decimal(33, 15)"


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus size that reads each source at most ``max_epochs`` times.

    ``block_size`` defaults to 2,048 tokens, or fewer if the average source would otherwise be
    allocated fewer than 1,000 blocks.
    """

    budget: float = 1.0
    max_epochs: int = 1
    block_size: int | None = None
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        counts = (self.max_epochs, self.block_size, self.shard_blocks)
        if self.budget < 0 or any(count is not None and count < 1 for count in counts):
            raise ValueError(
                "the budget cannot be negative, and epochs, blocks and shards cannot be empty"
            )


class MixResult(NamedTuple):
    """The three DataFrames that describe a source mix."""

    documents: DataFrame
    """Each row's kept columns, ``size``, its source's ``source_size`` and ``target``, and the tokens ``taken``."""
    spans: DataFrame
    """What to read: ``shard``, ``source``, ``block``, the kept columns, ``epoch``, ``start`` in the row, ``length``."""
    quotas: DataFrame
    """``shard``, ``source``, and the ``blocks`` that it gets there from ``first_block`` on."""


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    config: MixConfig = MixConfig(),
    keep: Sequence[str] = ("doc_id",),
) -> MixResult:
    """Mix ``docs`` (``source``, ``size`` in tokens) by source weight. The ``keep`` columns identify and order rows.

    ``weights`` maps sources to weights, or is an expression over ``source``, ``source_size`` and
    ``source_no``, the source's zero-based index in sort order with null last. Weights are rounded to 15
    decimal places. Sources without a weight are excluded. Any shortfall in a source is redistributed to
    the others by weight. Each source's token count is within half a block of its target, and at most
    one of its documents is truncated.

    Null is treated as a regular source. A null size counts as 0, so the row contributes no tokens.
    Duplicate rows count as separate documents. The result depends on the rows and the seed, not on row
    order or partitioning. Output columns replace ``keep`` columns of the same name.
    """
    size = F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size")
    rows = docs.select(
        F.struct(*keep).alias("row"),
        "source",
        size,
        F.monotonically_increasing_id().alias("row_no"),
    )
    rows = materialize(rows)
    sources = _aggregate_sources(rows, weights).withColumn(
        "supply", config.max_epochs * F.col("source_size")
    )
    totals = sources.selectExpr(
        "count(*)",
        "sum(octet_length(source))",
        "sum(source_size)",
        "sum(if(weight > 0, supply, 0))",
        "min(weight)",
    )
    source_count, name_bytes, corpus_size, available_tokens, min_weight = (
        total or 0 for total in totals.first()
    )
    if min_weight < 0:
        raise ValueError("weights cannot be negative")

    token_budget = config.budget * corpus_size
    auto_block_size = int(
        min(token_budget, available_tokens)
        // (_BLOCKS_PER_SOURCE * max(source_count, 1))
    )
    block_size = config.block_size or min(_MAX_BLOCK_SIZE, max(1, auto_block_size))
    # Round up for fully consumed sources to include their final partial block.
    target_blocks = F.col("target") / block_size
    votes = F.when(F.col("target") == F.col("supply"), F.ceil(target_blocks)).otherwise(
        target_blocks
    )
    sources = allocate_capped_targets(sources, token_budget).withColumn("votes", votes)
    allocations = allocate_sainte_lague(sources.select("source", "source_no", "votes"))
    allocations = allocations.withColumn(
        "shard", F.expr(f"seat div {config.shard_blocks}")
    )

    source_taken = F.least(_seat_count("votes") * block_size, "supply").alias(
        "source_taken"
    )
    sources = sources.select(
        "source", "source_no", "source_size", "source_start", "target", source_taken
    )
    if name_bytes + source_count * _SOURCE_BYTES <= settings.broadcast_bytes(
        docs.sparkSession
    ):
        rows = join_on(rows, F.broadcast(sources), ["source"])
    else:
        rows = materialize(
            skew_join(rows, disable_broadcast(sources), ["source"], nulls_match=True)
        )
    spans = _fill_blocks(
        rows, allocations.select("shard", "source_no", "block"), block_size, config
    )

    def select_output_columns(
        df: DataFrame, leading_cols: list[str], trailing_cols: list[str]
    ) -> DataFrame:
        passthrough_cols = [
            F.col("row")[name].alias(name)
            for name in keep
            if name.lower() not in leading_cols + trailing_cols
        ]
        return df.select(*leading_cols, *passthrough_cols, *trailing_cols)

    doc_usage = rows.join(
        spans.groupBy("row_no").agg(F.sum("length").alias("taken")), "row_no", "left"
    ).fillna(0, "taken")
    return MixResult(
        select_output_columns(
            doc_usage, [], ["size", "source_size", "target", "taken", "source"]
        ),
        select_output_columns(
            spans, ["shard", "source", "block"], ["epoch", "start", "length"]
        ),
        allocations.groupBy("shard", "source").agg(
            F.min("block").alias("first_block"), F.count("*").alias("blocks")
        ),
    )


def allocate_capped_targets(sources: DataFrame, total: float) -> DataFrame:
    """Add each source's ``target``: its share of ``total`` by ``weight``, capped at its ``supply``.

    Excess from capped sources is redistributed until no more reach their cap. Each pass runs one aggregation.
    """
    weight, supply = F.col("weight"), F.col("supply")
    share = F.lit(0.0)
    is_capped = F.lit(False)
    prev_capped_count = -1
    while True:
        totals = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, supply)),
            F.sum(F.when(~is_capped, weight)),
        )
        capped_count, capped_supply, uncapped_weight = (
            value or 0 for value in totals.first()
        )
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(share, supply.cast("double")))
        share = (
            float(max(total - capped_supply, 0))
            * weight.cast("double")
            / float(uncapped_weight)
        )
        is_capped = share >= supply
        prev_capped_count = capped_count


def allocate_sainte_lague(sources: DataFrame) -> DataFrame:
    """Allocate blocks by descending quotient ``votes`` / 1, ``votes`` / 3, ...; ties go to the lower ``source_no``.

    Returns one row per block, with its zero-based index within the source (``block``) and overall
    (``seat``). Every prefix of the seats is therefore a valid apportionment. Votes are measured in
    blocks, and allocation stops when quotients fall below 0.5, since another block would move its
    source further from its target.
    """
    blocks = replicate_rows(
        sources.withColumn("seats", _seat_count("votes")), "seats", "block"
    )
    blocks = blocks.withColumn(
        "quotient", F.col("votes") / (2 * F.col("block") + 1)
    ).drop("votes", "seats")
    return ordered.number_rows(
        blocks, [F.desc("quotient"), "source_no"], "seat", start=0
    )


def _seat_count(votes_col: str) -> Column:
    """Return the number of a source's quotients that are at least 0.5."""
    return F.floor(F.col(votes_col) + 0.5)


def _aggregate_sources(rows: DataFrame, weights: Weights) -> DataFrame:
    """Return one row per source with its index, size, weight and the cumulative size of preceding sources."""
    sizes = rows.groupBy(F.isnull("source").alias("unnamed"), "source").agg(
        F.sum("size").alias("source_size")
    )
    window_cols = {"place": ordered.row_no(), "end": ordered.running_sum("source_size")}
    sources = ordered.with_window_columns(sizes, [], ["unnamed", "source"], window_cols)
    sources = sources.selectExpr(
        "source",
        "source_size",
        "place - 1 as source_no",
        "end - source_size as source_start",
    )
    if isinstance(weights, Mapping):
        weight_lookup = pa.table(
            {
                "source": pa.array(list(weights), pa.string()),
                "weight": [*map(float, weights.values())],
            }
        )
        weight_lookup = rows.sparkSession.createDataFrame(
            weight_lookup, "source string, weight double"
        )
        sources = join_on(sources, weight_lookup, ["source"], "left")
        weights = F.col("weight")
    return materialize(
        sources.withColumn("weight", F.coalesce(weights, F.lit(0)).cast(_WEIGHT_TYPE))
    )


def _fill_blocks(
    rows: DataFrame, allocations: DataFrame, block_size: int, config: MixConfig
) -> DataFrame:
    """Split documents at block boundaries and return one row per span in an allocated block."""
    hashed = rows.filter("size > 0").withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "row", "size")
    )
    # A single running sum over all sources partitions evenly, however large any one source is.
    sort_cols = ["source_no", "draw", "row", "size", "row_no"]
    offsets = ordered.with_window_columns(
        hashed, [], sort_cols, {"end": ordered.running_sum("size")}
    )
    offsets = offsets.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
    )
    offsets = offsets.withColumn(
        "first", F.expr("end - size - source_start + epoch * source_size")
    )
    offsets = offsets.filter("first < source_taken").withColumn(
        "stop", F.expr("least(first + size, source_taken)")
    )
    spans = offsets.withColumn(
        "block",
        F.expr(
            f"explode(sequence(first div {block_size}, (stop - 1) div {block_size}))"
        ),
    )
    span_start = F.greatest("first", F.col("block") * block_size)
    span_stop = F.least("stop", (F.col("block") + 1) * block_size)
    spans = spans.withColumns(
        {"start": span_start - F.col("first"), "length": span_stop - span_start}
    )
    return spans.join(disable_broadcast(allocations), ["source_no", "block"])
