"""Data skew tests: joins to lookup tables too large to broadcast must spread a hot key across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerdock.feeds import LINEAGE_COLUMNS
from ledgerdock.functions.sql import named_columns
from ledgerdock.limits import MAX_BROADCAST_ROWS
from ledgerdock.operators.lookup import lookup_join
from ledgerdock.quality.bookings import unbalanced_postings
from ledgerdock.quality.models import fit_amount_models, score_amounts
from ledgerdock.reports.registers import enriched_postings
from ledgerdock.scratch import materialize
from tests.support import to_multiset

# Treat tables with more than ten rows as too large to broadcast, and disable Spark's own skew handling.
LARGE_TABLE_CONF = {
    MAX_BROADCAST_ROWS.name: "10",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}

REPORTS = {
    "enriched": enriched_postings,
    "unbalanced": lambda postings_df, accounts_df, _: unbalanced_postings(
        postings_df, accounts_df
    ),
    "scored": lambda postings_df, *_: score_amounts(
        postings_df, materialize(fit_amount_models(postings_df)).rows
    ),
}


def get_largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def tables(spark):
    """Return synthetic postings, accounts and rates. One hot account per side has a third of the postings."""
    start_date = "DATE '2024-01-01'"
    posting_columns = named_columns(
        id="id",
        oper_date=f"date_add({start_date}, int(id % 5))",
        credit_account_rk="if(id % 3 = 1, 1, id % 199)",
        debet_account_rk="if(id % 3 = 0, 0, id % 200)",
        credit_amount="CAST(0.5 AS decimal(20,2))",
        debet_amount="CAST(1 + id % 997 AS decimal(20,2))",
    )
    shared_exprs = {
        "data_actual_date": start_date,
        "data_actual_end_date": "DATE '2024-12-31'",
        "currency_rk": "34L",
    }
    account_columns = named_columns(
        **shared_exprs, account_rk="id", account_number="'30102' || id"
    )
    rate_columns = named_columns(
        **shared_exprs,
        **dict.fromkeys(LINEAGE_COLUMNS, "id"),
        reduced_cource="CAST(2 AS decimal(16,8))",
    )
    return (
        spark.range(9000, numPartitions=20).select(*posting_columns),
        spark.range(200).select(*account_columns),
        spark.range(1).select(*rate_columns),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_and_distributes_hot_and_null_keys(
    spark, settings, how
):
    facts_df = spark.range(3000, numPartitions=20).selectExpr(
        "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS k"
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr(
        "id AS key", "explode(array(1, 2, 3)) AS v"
    )
    expected = to_multiset(
        facts_df.join(lookup_df, F.expr("k = key AND v < 3"), how).drop("key")
    )

    settings(LARGE_TABLE_CONF)
    joined_df = lookup_join(
        facts_df, materialize(lookup_df), {"key": "k"}, how, "v < 3"
    )
    assert to_multiset(joined_df) == expected
    assert get_largest_partition_fraction(joined_df) < 0.2


@pytest.mark.parametrize("report", REPORTS)
def test_reports_distribute_a_hot_account_without_changing_results(
    tables, settings, report
):
    def collect_non_double_columns(df):
        return to_multiset(
            df.select(*(name for name, sql_type in df.dtypes if sql_type != "double"))
        )

    expected = collect_non_double_columns(REPORTS[report](*tables))
    settings(LARGE_TABLE_CONF)
    result_df = REPORTS[report](*tables)
    assert collect_non_double_columns(result_df) == expected
    assert get_largest_partition_fraction(result_df) < 0.2
