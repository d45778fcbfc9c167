"""Connected components by randomized contraction.

Each iteration shrinks the graph by a constant fraction regardless of its shape, so even a long chain takes a
logarithmic number of iterations. See Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020. Neighbors are aggregated without adjacency lists, so high-degree nodes add no extra cost.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.functions.sql import named_columns, empty_dataframe
from ledgerdock.operators.lookup import lookup_join
from ledgerdock.scratch import Materialized, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``a``-``b`` with the ``lowest`` node and ``size`` of its component."""
    edges = materialize(input_edges.filter("a != b"))
    contractions = []
    while edges.row_count:
        labels = _choose_labels(edges.rows, seed=len(contractions))
        contractions.append(labels)
        contracted = _relabel(edges.rows, labels, "a", "b").filter("a != b")
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    if not contractions:
        return empty_dataframe(
            input_edges.sparkSession,
            dict.fromkeys(["node", "lowest", "size"], "bigint"),
        )

    # Relabeling preserves the measured size of an iteration's labels, so they need not be materialized again.
    final_labels = contractions.pop()
    for earlier_labels in reversed(contractions):
        final_labels = replace(
            earlier_labels, rows=_relabel(earlier_labels.rows, final_labels, "label")
        )
    node_labels = materialize(final_labels.rows).rows
    components = materialize(
        node_labels.groupBy("label").agg(
            *named_columns(lowest="min(node)", size="count(*)")
        )
    )
    return lookup_join(node_labels, components, ["label"]).select(
        "node", "lowest", "size"
    )


def _choose_labels(edges: DataFrame, seed: int) -> Materialized:
    """Label each node with the lowest-hash node among itself and its neighbors, then follow the labels two hops."""

    def rank(node: str) -> str:
        return f"xxhash64({seed}, {node})"

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"if({rank('a')} < {rank('b')}, a, b) AS label"
    )
    labels = materialize(
        candidates.groupBy("node").agg(
            *named_columns(label=f"min_by(label, {rank('label')})")
        )
    )
    return materialize(
        _relabel(_relabel(labels.rows, labels, "label"), labels, "label")
    )


def _relabel(df: DataFrame, labels: Materialized, *columns: str) -> DataFrame:
    """Replace the nodes in each column with their labels, leaving unlabeled nodes unchanged."""
    relabeled = df
    new_labels = labels.select("node", "label AS _new")
    for column in columns:
        joined = lookup_join(relabeled, new_labels, {"node": column}, skew_of=df)
        relabeled = joined.withColumn(column, F.coalesce("_new", column)).drop("_new")
    return relabeled
