"""Connected components: group records that are transitively linked by shared values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.skew import skew_join
from hirelake.sources.scratch import RollingTable, keeps_only_result, materialize


def find_linked_components(pairs: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Return ``(node_col, group)`` for the nodes that share a non-null ``link_col`` value with another node.

    ``pairs`` must be distinct. ``group`` is a representative node of the component, and a node missing
    from the result is its own group. Nodes that share a value are connected to a single hub rather than
    pairwise, so there are never more edges than input pairs.
    """
    pairs = pairs.select(F.col(node_col).alias("a"), link_col).dropna(subset=link_col)
    hubs = (
        pairs.groupBy(link_col)
        .agg(F.min("a").alias("b"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    edges = skew_join(pairs, hubs, [link_col]).select("a", "b")
    return connected_components(edges).withColumnRenamed("node", node_col)


@keeps_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, group)`` for an undirected graph of ``(a, b)`` edges; an omitted node is its own group.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020), repeated until no edges remain.
    Each pass merges every node into its neighbour with the lowest random rank. This removes at least a
    quarter of the nodes on average, regardless of topology, so even long chains need only
    O(log n) passes. The first pass ranks nodes by value, which contracts a star centred on its
    minimum node in one step. Ranks are partially aggregated before the shuffle, and plain joins are used so
    that adaptive query execution can split a hub's edges across several tasks.
    """
    edge_table, mappings = RollingTable(), []
    edges = edge_table.advance(_to_undirected(edges))
    while edges.count():
        mappings.append(materialize(_find_min_neighbours(edges, pass_no=len(mappings))))
        edges = edge_table.advance(
            _to_undirected(
                _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
            )
        )

    groups = mappings.pop() if mappings else edges.toDF("node", "group")
    for mapping in reversed(mappings):
        groups = _relabel(mapping, "group", groups)
    return groups


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, pass_no: int) -> DataFrame:
    def rank_node(node_col: str) -> Column:
        rank = F.xxhash64(F.lit(pass_no), node_col) if pass_no else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("id"))

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_node("a"), rank_node("b")).alias("lower"),
    )
    return endpoints.groupBy("node").agg(F.min("lower")["id"].alias("group"))


def _relabel(df: DataFrame, column: str, groups: DataFrame) -> DataFrame:
    joined = df.join(
        groups.select("node", "group").toDF(column, "_label"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_label", column)).select(df.columns)
