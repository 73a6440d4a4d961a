"""Entity resolution: grouping the ids that refer to the same entity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trim

from landfall.functions.text import fold_case
from landfall.operators.components import connected_components
from landfall.operators.groups import with_group_aggregate
from landfall.workspace import materialize


def duplicate_groups(
    df: DataFrame, key: str, identity_cols: Sequence[str]
) -> DataFrame:
    """Return the integer keys linked to others, directly or transitively, with their `group_id` and `group_size`.

    Two keys are linked if any of their rows match on all `identity_cols`, ignoring surrounding spaces and ASCII case.
    Rows with a null or empty identity column are skipped. Each key is linked only to the minimum key with the same
    identity, so a placeholder shared by millions of keys adds just one edge per key.
    """
    complete_rows = df.select(key, *identity_cols)
    for name in identity_cols:
        complete_rows = complete_rows.filter(trim(name) != "")
    normalized = struct(*(fold_case(trim(name)).alias(name) for name in identity_cols))
    nodes = complete_rows.distinct().select(
        col(key).cast("bigint").alias("node"), normalized.alias("identity")
    )
    edges = with_group_aggregate(
        materialize(nodes, "identities"),
        ["identity"],
        F.min,
        col("node"),
        "least",
        "node",
    )
    components = connected_components(edges.select("node", "least"))
    with_sizes = with_group_aggregate(
        components, ["root"], F.sum, lit(1), "group_size", salt_by="node"
    )
    return with_sizes.select(
        col("node").alias(key), col("root").alias("group_id"), "group_size"
    )
