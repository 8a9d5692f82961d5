"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendmart.functions.sql import aliased_exprs
from lendmart.operators.skew import with_group_aggregates
from lendmart.sources.storage import checkpoint


def find_connected_components(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Map each ``node`` to ``parent``, the minimum node in its component. These root nodes get no row of their own.

    ``edges`` holds pairs with ``parent < node`` and the ``group_keys`` columns that scope the node IDs. The number of
    iterations grows with the logarithm of a component's size, not with its diameter.
    """
    edges = edges.distinct()
    while not _is_star_forest(edges, group_keys):
        edges = checkpoint(_small_star(_large_star(edges, group_keys), group_keys))
    return edges


def _large_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    bidirectional = edges.selectExpr(
        *group_keys, "stack(2, node, parent, parent, node) AS (centre, other)"
    )
    with_min = with_group_aggregates(
        bidirectional,
        [*group_keys, "centre"],
        "other",
        *aliased_exprs(lowest="min(other)"),
    )
    new_edges = with_min.filter("other > centre").selectExpr(
        *group_keys, "other AS node", "least(lowest, centre) AS parent"
    )
    return new_edges.distinct()


def _small_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    with_min = with_group_aggregates(
        edges, [*group_keys, "node"], "parent", *aliased_exprs(lowest="min(parent)")
    )
    return with_min.selectExpr(
        *group_keys, "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame, group_keys: Sequence[str]) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        *group_keys, "stack(2, node, true, parent, false) AS (member, has_parent)"
    )
    nodes = endpoints.groupBy(*group_keys, "member").agg(
        *aliased_exprs(unsettled="bool_or(has_parent) AND count(*) > 1")
    )
    return nodes.filter("unsettled").isEmpty()
