"""Connected components of an undirected graph, by repeated contraction.

Each node's representative is the member of its neighbourhood with the smallest hash, and edges are
relabelled to connect representatives. Hashing shrinks the graph by a constant factor per iteration
regardless of id order, so a chain of n nodes takes about log2(n) progressively smaller iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ordertide.operators.joins import fits_broadcast, lookup
from ordertide.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each node that has a neighbour, given edges between `node` and `other`.

    The component id is the id of one of its nodes, chosen deterministically.
    """
    edges = materialize(_deduplicate_edges(edges))
    steps, small = [], False
    while not edges.isEmpty():
        representatives = materialize(_choose_representatives(edges, seed=len(steps)))
        # The node set only shrinks, so once it fits in a broadcast it always will.
        small = small or fits_broadcast(representatives)
        edges = materialize(
            _deduplicate_edges(
                _relabel_nodes(edges, ["node", "other"], representatives, small)
            )
        )
        steps.append((representatives, small))
    if not steps:
        return edges.withColumnRenamed("other", "component")

    labels, broadcast_labels = steps.pop()
    for representatives, small in reversed(steps):
        labels = _relabel_nodes(representatives, ["leader"], labels, broadcast_labels)
        broadcast_labels = small
    return labels.withColumnRenamed("leader", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    ranked = (
        struct(xxhash64(name, lit(seed)).alias("rank"), col(name).alias("id"))
        for name in ("node", "other")
    )
    candidates = edges.select(
        least(*ranked).alias("offer"), explode(array("node", "other")).alias("member")
    )
    return candidates.groupBy(col("member").alias("node")).agg(
        F.min("offer")["id"].alias("leader")
    )


def _relabel_nodes(
    df: DataFrame, columns: list[str], representatives: DataFrame, small: bool
) -> DataFrame:
    """Replace the nodes in `columns` with their representatives, leaving unmatched nodes unchanged."""
    relabelled = df
    for name in columns:
        joined = lookup(
            relabelled,
            representatives.toDF(name, "_leader"),
            [name],
            typical_rows=df,
            small=small,
        )
        relabelled = joined.withColumn(name, coalesce("_leader", name)).select(
            *df.columns
        )
    return relabelled
