"""Graph analysis of money flows, with accounts as nodes and postings as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerdock.functions.sql import named_columns
from ledgerdock.operators.components import connected_components
from ledgerdock.operators.lookup import lookup_join
from ledgerdock.operators.reachability import find_earliest_arrivals
from ledgerdock.scratch import materialize


def find_connected_components(postings: DataFrame) -> DataFrame:
    """Assign each account to a connected component, where an edge requires postings in both directions."""
    edges = (
        postings.groupBy(
            *named_columns(
                a="least(debet_account_rk, credit_account_rk)",
                b="greatest(debet_account_rk, credit_account_rk)",
            )
        )
        .agg(*named_columns(both_ways="min(debet_account_rk) < max(debet_account_rk)"))
        .filter("both_ways")
        .select("a", "b")
    )
    accounts = postings.selectExpr(
        "explode(array(debet_account_rk, credit_account_rk)) AS node"
    ).distinct()
    return accounts.join(connected_components(edges), "node", "left").selectExpr(
        "node AS account_rk",
        "nvl(lowest, node) AS group_id",
        "nvl(size, 1) AS group_size",
    )


def trace_funds_from_unknown_accounts(
    postings: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return known accounts reachable from unknown ones, with the earliest arrival date and a direct-payment flag.

    A path through another unknown account can be treated as starting there, so only postings
    to known accounts are traversed.
    """
    known_accounts = materialize(accounts.select("account_rk").distinct())
    payments = postings.filter("debet_amount > 0").selectExpr(
        "debet_account_rk AS source", "credit_account_rk AS target", "oper_date AS day"
    )
    payments_to_known = lookup_join(
        payments.distinct(),
        known_accounts,
        {"account_rk": "target"},
        "inner",
        skew_of=payments,
    )
    known_flags = known_accounts.select("account_rk", "true AS from_known")
    edges = materialize(
        lookup_join(
            payments_to_known, known_flags, {"account_rk": "source"}, skew_of=payments
        )
    ).rows
    direct_arrivals = edges.filter("from_known IS NULL").selectExpr(
        "target AS node", "day"
    )
    earliest_arrivals = find_earliest_arrivals(
        edges.filter("from_known"), direct_arrivals
    )
    return earliest_arrivals.join(
        direct_arrivals.selectExpr("node", "true AS direct").distinct(), "node", "left"
    ).selectExpr(
        "node AS account_rk", "day AS first_date", "nvl(direct, false) AS direct"
    )
