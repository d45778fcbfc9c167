"""Streaming control checks on postings. Results do not depend on arrival order, batch boundaries or duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerdock.feeds import ACCOUNTS, POSTINGS
from ledgerdock.functions.accounting import total
from ledgerdock.functions.sql import Columns, named_columns
from ledgerdock.operators.conform import get_valid_rows
from ledgerdock.operators.lookup import lookup_join
from ledgerdock.operators.merge import batch_wins, filter_new_keys, union_all
from ledgerdock.scratch import Materialized, materialize, measure_parquet
from ledgerdock.storage.tables import DatePartitionedTable, SnapshotTable, Table
from ledgerdock.storage.warehouse import MARTS, STAGING
from ledgerdock.streaming.landing import VERSIONS_KEPT, StreamRunner

_KEY_COLUMNS: Columns = {name: POSTINGS.columns[name] for name in POSTINGS.key}
_LATEST_COLUMNS: Columns = {
    **POSTINGS.columns,
    "first_file_id": "bigint",
    "file_id": "bigint",
}
_TOTAL_COLUMNS: Columns = {
    "oper_date": "date",
    "postings": "bigint",
    "resent_postings": "bigint",
    "credit_total": "decimal(38,2)",
    "debet_total": "decimal(38,2)",
}
_PENDING_COLUMNS: Columns = {
    **_KEY_COLUMNS,
    "unknown_side": "string",
    "first_file_id": "bigint",
}


class DailyTotalsStream:
    """Maintains ``totals`` per business date. A correction replaces the posting's previous amounts."""

    name = "daily_posting_totals"

    def __init__(self, streams: StreamRunner) -> None:
        self._streams = streams
        warehouse = streams.warehouse
        self._latest = warehouse.table(
            DatePartitionedTable,
            MARTS,
            "latest_postings",
            _LATEST_COLUMNS,
            POSTINGS.key,
        )
        self.totals = warehouse.table(
            SnapshotTable,
            MARTS,
            self.name,
            _TOTAL_COLUMNS,
            ["oper_date"],
            versions_kept=VERSIONS_KEPT,
        )

    def start(self, raw_postings: DataFrame) -> list[StreamingQuery]:
        """Start or resume the streaming query over raw postings."""
        return [
            self._streams.for_each_batch(
                self.name, get_valid_rows(raw_postings, POSTINGS), self.apply
            )
        ]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the latest amounts for each key, then recompute the totals for the affected dates."""
        staged_df = self._streams.warehouse.replace(STAGING, self.name, batch_df)
        affected_dates = self._latest.merge(
            staged_df.selectExpr("*", "file_id AS first_file_id"), _get_latest_amounts
        )
        agg_exprs = named_columns(
            postings="count(*)",
            resent_postings="count_if(first_file_id < file_id)",
            credit_total=total("credit_amount"),
            debet_total=total("debet_amount"),
        )
        self.totals.merge(
            self._latest.read_dates(affected_dates)
            .groupBy("oper_date")
            .agg(*agg_exprs),
            batch_wins,
        )


def _get_latest_amounts(rivals: DataFrame, key: Sequence[str]) -> DataFrame:
    amount_exprs = {name: f"max_by({name}, file_id)" for name in POSTINGS.value_names}
    agg_exprs = named_columns(
        **amount_exprs, first_file_id="min(first_file_id)", file_id="max(file_id)"
    )
    return rivals.groupBy(*key).agg(*agg_exprs)


class PendingPostingStream:
    """Keeps postings in ``pending`` until at least one version of both their accounts has arrived.

    The set of known accounts is append-only, so a resolved posting never becomes pending again.
    """

    name = "pending_postings"

    def __init__(self, streams: StreamRunner) -> None:
        self._streams = streams
        warehouse = streams.warehouse
        self._known = warehouse.table(
            Table, MARTS, "known_accounts", {"account_rk": "bigint"}, ["account_rk"]
        )
        self.pending = warehouse.table(
            DatePartitionedTable, MARTS, self.name, _PENDING_COLUMNS, POSTINGS.key
        )

    def add_known_accounts(self, accounts: DataFrame) -> None:
        """Register accounts as known, e.g. those loaded before the stream started."""
        self._known.append_new(accounts.select("account_rk").dropna())

    def start(
        self, raw_postings: DataFrame, raw_accounts: DataFrame
    ) -> list[StreamingQuery]:
        """Start or resume a single query over both streams, so they share one checkpoint."""
        postings = get_valid_rows(raw_postings, POSTINGS).selectExpr(
            *POSTINGS.key, "file_id AS first_file_id"
        )
        combined_df = union_all(
            [postings, get_valid_rows(raw_accounts, ACCOUNTS).select("account_rk")]
        )
        return [self._streams.for_each_batch(self.name, combined_df, self.apply)]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Check the batch's postings against all accounts, and already pending postings against new accounts only.

        Only date partitions with changes are rewritten. New accounts are appended last, so they are still
        treated as new when a failed batch is retried.
        """
        staged_df = self._streams.warehouse.replace(STAGING, self.name, batch_df)
        known_accounts = measure_parquet(self._known.read(), self._known.location)
        batch_accounts = staged_df.select("account_rk").dropna().distinct()
        new_accounts = materialize(
            filter_new_keys(known_accounts.rows, batch_accounts, ["account_rk"])
        )
        postings = (
            staged_df.filter("account_rk IS NULL")
            .drop("account_rk")
            .withColumn("unknown_side", F.lit("both"))
        )
        updates_df = _update_unknown_side(postings, known_accounts).filter(
            "unknown_side IS NOT NULL"
        )
        if new_accounts.row_count:
            pending_df = union_all(
                [
                    updates_df,
                    self.pending.read().selectExpr("*", "unknown_side AS stored_side"),
                ]
            )
            updates_df = (
                _update_unknown_side(pending_df, new_accounts)
                .filter("NOT unknown_side <=> stored_side")
                .drop("stored_side")
            )
        self.pending.merge(materialize(updates_df).rows, _merge_pending_postings)
        if new_accounts.row_count:
            self._known.append(new_accounts.rows)


def _update_unknown_side(postings: DataFrame, accounts: Materialized) -> DataFrame:
    """Remove the sides matched in ``accounts`` from ``unknown_side``, setting it to null once both are resolved."""
    result_df = postings
    for side, other_side in (("debet", "credit"), ("credit", "debet")):
        account_lookup = accounts.select("account_rk", "true AS known")
        remaining_side = f"CASE unknown_side WHEN 'both' THEN '{other_side}' WHEN '{other_side}' THEN '{other_side}' END"
        joined_df = lookup_join(
            result_df,
            account_lookup,
            {"account_rk": f"{side}_account_rk"},
            skew_of=postings,
        )
        result_df = joined_df.withColumn(
            "unknown_side", F.expr(f"if(known, {remaining_side}, unknown_side)")
        ).drop("known")
    return result_df


def _merge_pending_postings(rivals: DataFrame, key: Sequence[str]) -> DataFrame:
    agg_exprs = named_columns(
        unknown_side="min_by(unknown_side, is_stored)",
        first_file_id="min(first_file_id)",
    )
    return rivals.groupBy(*key).agg(*agg_exprs).filter("unknown_side IS NOT NULL")
