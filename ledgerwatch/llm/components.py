"""Distributed connected components using iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import prepare_lookup_table
from ledgerwatch.workspace import materialize

_EDGES_PER_TASK = 500_000


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots get no row.

    Each iteration points a node to its grandparent and moves its other edges to its parent. Path
    lengths halve, so the iteration count is logarithmic in the component's diameter, and no task
    needs all of a node's edges. Each iteration is materialized to the shared directory.

    Args:
        pairs_df: a materialized edge list with columns ``a`` and ``b``.
    """
    n_partitions = pairs_df.count() // _EDGES_PER_TASK + 1
    edges_df = pairs_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        parents_df = prepare_lookup_table(
            edges_df.groupBy("node")
            .agg(F.expr("min(root) parent"))
            .coalesce(n_partitions)
        )
        updated_edges_df = (
            edges_df.join(parents_df, "node")
            .join(parents_df.toDF("parent", "grandparent"), "parent", "left")
            .selectExpr(
                "if(root = parent, node, root) AS node",
                "coalesce(grandparent, parent) AS root",
                "root != parent OR grandparent IS NOT NULL AS changed",
            )
        )
        edges_df = materialize(updated_edges_df.distinct().coalesce(n_partitions))
        if edges_df.filter("changed").isEmpty():
            return edges_df.drop("changed")
