"""Earliest-arrival search in a temporal graph, following paths whose edge dates never decrease."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerdock.functions.sql import named_columns
from ledgerdock.operators.dedupe import dedupe_by_key
from ledgerdock.operators.lookup import lookup_join
from ledgerdock.scratch import Materialized, materialize

STEPS_BETWEEN_PRUNINGS = 6
STEPS_BEFORE_SHORTCUTS = 24


def find_earliest_arrivals(edges_df: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the earliest ``day`` on which each ``node`` is reachable, over paths of any length.

    Each iteration expands only the frontier: the nodes whose arrival day just improved. Edges that can no
    longer improve an arrival are pruned periodically, so the many small late iterations scan little data.
    A long-running search adds shortcuts by path doubling, to traverse long chains in few iterations.

    Args:
        edges_df: Edges with ``source``, ``target`` and ``day``. Same-day edges can be traversed in any order.
            They are read in each of the first iterations, so they should be materialized.
        starts: Each seed ``node`` with its initial arrival ``day``.
    """
    routes_df = edges_df.selectExpr(
        "source", "target", "day AS departs", "day AS arrives"
    )
    frontier = materialize(_earliest_per_node(starts))
    reached_df = frontier.rows
    shortcuts = None
    steps = 0
    while frontier.row_count:
        frontier = materialize(_relax_edges(routes_df, frontier, reached_df))
        reached_df = reached_df.unionByName(frontier.rows)
        steps += 1
        if frontier.row_count and steps % STEPS_BETWEEN_PRUNINGS == 0:
            best = materialize(_earliest_per_node(reached_df))
            reached_df = best.rows
            routes_df = materialize(_prune_routes(routes_df, best)).rows
        if frontier.row_count and steps >= STEPS_BEFORE_SHORTCUTS:
            shortcuts = _double_shortcuts(
                shortcuts
                or materialize(dedupe_by_key(routes_df, ["target"], "arrives, source"))
            )
            routes_df = routes_df.unionByName(shortcuts.rows)
    return _earliest_per_node(reached_df)


def _earliest_per_node(arrivals_df: DataFrame) -> DataFrame:
    return arrivals_df.groupBy("node").agg(*named_columns(day="min(day)"))


def _relax_edges(
    routes_df: DataFrame, frontier: Materialized, reached_df: DataFrame
) -> DataFrame:
    traversable_df = lookup_join(
        routes_df, frontier, {"node": "source"}, "left_semi", "departs >= day"
    )
    candidates_df = traversable_df.selectExpr(
        "target AS node", "arrives AS offered", "date(NULL) AS known"
    )
    return (
        candidates_df.union(reached_df.selectExpr("node", "date(NULL)", "day"))
        .groupBy("node")
        .agg(*named_columns(day="min(offered)", known="min(known)"))
        .filter("known IS NULL OR day < known")
        .drop("known")
    )


def _prune_routes(routes_df: DataFrame, best: Materialized) -> DataFrame:
    return lookup_join(
        routes_df, best, {"node": "target"}, "left_anti", "day <= arrives"
    )


def _double_shortcuts(shortcuts: Materialized) -> Materialized:
    """Extend each node's single shortcut backwards through that of its source, so the shortcut count never grows."""
    predecessors = shortcuts.select(
        "source AS origin", "target AS via", "departs AS sets_out", "arrives AS ready"
    )
    joined_df = lookup_join(
        shortcuts.rows,
        predecessors,
        {"via": "source"},
        "inner",
        "ready <= departs AND origin != target",
    )
    return materialize(
        joined_df.selectExpr(
            "origin AS source", "target", "sets_out AS departs", "arrives"
        )
    )
