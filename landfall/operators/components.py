"""Connected components of a graph with 64-bit node IDs.

Uses the large-star and small-star operations from Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). Leaf nodes, which make up nearly all nodes, are excluded from the iterations and then assigned to their
neighbour's component. Each iteration is materialized to shared scratch space, so losing an executor only requires
rerunning its active tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    stack,
)

from landfall.operators.groups import with_group_aggregate, with_lookup
from landfall.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, its component's minimum ID. Self-loops are ignored."""
    non_roots = materialize(non_root_components(edges), "components")
    return non_roots.union(non_roots.select("root", "root").distinct())


def non_root_components(edges: DataFrame) -> DataFrame:
    """Return the output of `connected_components`, excluding the root nodes."""
    oriented = materialize(_orient_edges(edges), "links")
    core_nodes = materialize(_non_star_nodes(oriented), "tangled")
    core = materialize(oriented.join(core_nodes, "node", "left_semi"), "links")
    while _non_star_nodes(core).count():
        core = materialize(_orient_edges(_small_star(_large_star(core))), "links")
    leaves = with_lookup(
        oriented.join(core_nodes, "node", "left_anti"),
        core.toDF("parent", "root"),
        ["parent"],
        "node",
    )
    return leaves.select("node", coalesce("root", "parent").alias("root")).union(core)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    return with_lookup(edges, min_parents, ["parent"], "node").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    with_min = with_group_aggregate(
        edges.distinct(), ["node"], F.min, col("parent"), "least", salt_by="parent"
    )
    return with_min.select(explode(array("node", "parent")), "least")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger `node` to the smaller `parent`, dropping self-loops and duplicates."""
    pairs = edges.toDF("a", "b").filter(col("a") != col("b"))
    return pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    ).distinct()


def _non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent and a degree greater than one."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(True), "parent", lit(False)).alias(
            "node", "has_parent"
        )
    )
    is_non_star = (bool_or("has_parent") & (count(lit(1)) > 1)).alias("is_tangled")
    return (
        endpoints.groupBy("node").agg(is_non_star).filter("is_tangled").select("node")
    )
