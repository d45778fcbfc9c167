"""Delivery reports on late, duplicate, missing and rejected files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerdock.feeds import LINEAGE_COLUMNS, POSTINGS, Feed
from ledgerdock.functions.accounting import total
from ledgerdock.functions.sql import (
    named_columns,
    row_hash,
    string_literal_list,
    string_literal,
)
from ledgerdock.loading.verdicts import validate_files
from ledgerdock.operators.by_date import materialize_with_date_predicate
from ledgerdock.operators.conform import has_key, is_valid, cast_and_validate
from ledgerdock.operators.merge import filter_new_keys, union_all
from ledgerdock.operators.minhash import find_similar_sets
from ledgerdock.scratch import materialize
from ledgerdock.sources.delivery import Delivery
from ledgerdock.storage.audit import LOADED

# A posting is on time if it arrives by the next day's run.
ALLOWED_LAG_DAYS = 1
# Midpoint between the similarity of clear duplicates (0.7) and that of clearly different files (0.4).
NEAR_DUPLICATE_THRESHOLD = 0.55

_FILE_KEY = ["table_name", "file_id"]


def summarize_freshness(
    expected_files: DataFrame, raw_by_feed: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Summarize missing files, empty files, the longest outage and data freshness for each feed."""

    def summarize_files(feed: Feed, raw_df: DataFrame) -> DataFrame:
        key_date = feed.field(feed.key_date).type.convert(feed.key_date)
        latest_date = f"max(if({is_valid(feed)}, {key_date}, NULL))"
        return raw_df.groupBy("file_id").agg(
            *named_columns(
                table_name=string_literal(feed.name),
                row_count="count(*)",
                newest=latest_date,
            )
        )

    feed_names = string_literal_list(feed.name for feed in raw_by_feed)
    # The running arrival count groups each arrival with the outage that follows it (gaps and islands).
    outage_group = (
        "count(arrived_at) OVER (PARTITION BY table_name ORDER BY file_id) AS spell"
    )
    expected = expected_files.filter(f"table_name IN ({feed_names})").selectExpr(
        *_FILE_KEY, "arrived_at", outage_group
    )
    files = expected.join(
        union_all(summarize_files(feed, df) for feed, df in raw_by_feed.items()),
        _FILE_KEY,
        "full",
    )
    all_feeds = expected_files.sparkSession.range(1).selectExpr(
        f"explode(array({feed_names})) AS table_name"
    )
    outage_stats = (
        union_all([files, all_feeds])
        .groupBy("table_name", "spell")
        .agg(
            *named_columns(
                expected="count(spell)",
                missing="count_if(spell IS NOT NULL AND arrived_at IS NULL)",
                empty="count_if(arrived_at IS NOT NULL AND row_count IS NULL)",
                arrived_at="max(arrived_at)",
                newest="max(newest)",
            )
        )
    )
    return outage_stats.groupBy("table_name").agg(
        *named_columns(
            expected_files="sum(expected)",
            missing_files="sum(missing)",
            empty_files="sum(empty)",
            longest_outage="max(missing)",
            last_arrival="max(arrived_at)",
            newest_date="max(newest)",
        )
    )


def find_duplicate_files(raw_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find files with the same set of rows as an earlier file in the feed, and report the earliest match.

    Each file is reduced to a distinct row count and an order-independent 128-bit fingerprint,
    which avoids shuffling raw text or comparing files pairwise.
    """

    def hash_rows(feed: Feed, raw_df: DataFrame) -> DataFrame:
        columns = ["row_no", *feed.field_names]
        hashes = named_columns(
            table_name=string_literal(feed.name),
            high=row_hash(columns, seed=1),
            low=row_hash(columns, seed=2),
        )
        return raw_df.select("file_id", *hashes)

    fingerprints = (
        union_all(hash_rows(feed, df) for feed, df in raw_by_feed.items())
        .distinct()
        .groupBy(*_FILE_KEY)
        .agg(
            *named_columns(
                distinct_rows="count(*)", high="bit_xor(high)", low="bit_xor(low)"
            )
        )
    )
    original_id = "min(file_id) OVER (PARTITION BY table_name, distinct_rows, high, low) AS original_file_id"
    return fingerprints.selectExpr(*_FILE_KEY, original_id, "distinct_rows").filter(
        "original_file_id < file_id"
    )


def find_near_duplicate_files(
    delivered: DataFrame, feed: Feed, threshold: float = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Find file pairs that share most of their valid, typed rows, ignoring row numbers and raw formatting."""
    return find_similar_sets(delivered, "file_id", feed.field_names, threshold).toDF(
        "earlier_file_id", "later_file_id", "similarity"
    )


def summarize_late_postings(
    delivered: DataFrame, stored: DataFrame, expected_files: DataFrame
) -> DataFrame:
    """Summarize late-arriving new postings and their lag by business date, based on each one's first delivery."""
    first_aggs = named_columns(
        file_id="min(file_id)", debet_amount="min_by(debet_amount, file_id)"
    )
    first_deliveries, date_predicate = materialize_with_date_predicate(
        delivered.groupBy(*POSTINGS.key).agg(*first_aggs), "oper_date"
    )
    by_file = (
        filter_new_keys(
            stored.filter(date_predicate), first_deliveries.rows, POSTINGS.key
        )
        .groupBy("oper_date", "file_id")
        .agg(*named_columns(row_count="count(*)", amount="sum(debet_amount)"))
        .join(expected_files, "file_id")
        .selectExpr(
            "oper_date",
            "row_count",
            "amount",
            "datediff(run_date, oper_date) AS lag_days",
        )
    )
    is_late = f"lag_days > {ALLOWED_LAG_DAYS}"
    return by_file.groupBy("oper_date").agg(
        *named_columns(
            postings="sum(row_count)",
            late_postings=f"sum(if({is_late}, row_count, 0))",
            max_lag_days="max(lag_days)",
            late_debet_total=total("amount", where=is_late),
        )
    )


def summarize_rejected_file_recovery(delivery: Delivery) -> DataFrame:
    """For each rejected file, count the keys recovered by later loaded files and those still outstanding.

    Rows without a valid key are distinguished by row number. Each key has at most one row per file,
    which bounds the size of the window partitions.
    """
    feed = delivery.feed
    typed = materialize(
        cast_and_validate(delivery.rows, feed).select(
            *LINEAGE_COLUMNS, *feed.key, "reasons"
        )
    ).rows
    statuses = materialize(
        validate_files(delivery, typed).selectExpr(
            "file_id", f"status = '{LOADED}' AS loaded"
        )
    )
    keys = typed.selectExpr(
        "file_id", *feed.key, f"if({has_key(feed)}, NULL, row_no) AS keyless_row"
    ).distinct()
    next_loaded = f"""min(if(loaded, file_id, NULL))
                      OVER (PARTITION BY {", ".join(feed.key)}, keyless_row ORDER BY file_id DESC)"""
    rejected_files = (
        keys.join(statuses.join_side, "file_id")
        .selectExpr(
            "file_id", "loaded", "keyless_row", f"{next_loaded} AS recovered_by"
        )
        .filter("NOT loaded")
        .groupBy("file_id")
        .agg(
            *named_columns(
                keyless_rows="count(keyless_row)",
                key_count="count_if(keyless_row IS NULL)",
                recovered_keys="count(recovered_by)",
                recovered_by="max(recovered_by)",
            )
        )
    )
    return rejected_files.selectExpr(
        "file_id",
        "keyless_rows",
        "key_count",
        "recovered_keys",
        "key_count - recovered_keys AS open_keys",
        "if(key_count = recovered_keys, recovered_by, NULL) AS recovered_by",
    )
