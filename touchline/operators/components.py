"""Distributed connected components.

Edges are ``(node, root)`` rows of any orderable type, with ``root < node``. The algorithm converges
to a star forest: every node except its component's minimum has one edge, pointing to that minimum.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from touchline.operators.groups import GroupSizes, skew_join
from touchline.scratch import materialize


def _merge_roots(links: DataFrame) -> DataFrame:
    """Link each node and its other roots to its minimum root."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = skew_join(links, min_roots, ["node"], "inner")
    relinked = joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return relinked.distinct()


def _check_convergence(links: DataFrame) -> tuple[bool, GroupSizes]:
    """Return whether the edges form a star forest, along with group size statistics by root."""
    endpoints = links.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, roots, followers)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("roots").alias("roots"), F.sum("followers").alias("followers")
    )
    unconverged_count, edge_count, max_in_degree = degrees.selectExpr(
        "count_if(roots > 1 OR roots = 1 AND followers > 0)",
        "sum(followers)",
        "max(followers)",
    ).first()
    return not unconverged_count, GroupSizes.of(
        links.sparkSession, edge_count, max_in_degree
    )


def connected_components(
    links: DataFrame, merge_roots: Callable[[DataFrame], DataFrame] = _merge_roots
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    Each iteration merges roots that share a node and applies pointer jumping, so even long chains
    converge quickly. Skew joins spread a high-degree root's edges across tasks, and each iteration
    is materialized to shared storage. Pass ``merge_roots`` to use a more aggressive merge step.
    """
    links = links.select("node", "root")
    while True:
        links = materialize(merge_roots(links))
        converged, sizes = _check_convergence(links)
        if converged:
            return links
        next_roots = links.groupBy("node").agg(F.min("root")).toDF("root", "next")
        joined = skew_join(links, next_roots, ["root"], sizes=sizes)
        links = joined.select("node", coalesce("next", "root").alias("root"))
