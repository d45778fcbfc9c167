"""Jobs that monitor file deliveries and the audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.feeds import BALANCES, POSTINGS
from ledgerdock.monitoring import audit_trail, deliveries
from ledgerdock.sources.table_folder import TableFolder


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing files, empty files and data freshness for each feed."""
    inputs = TableFolder(spark, data_dir)
    return deliveries.summarize_freshness(inputs.expected_files(), inputs.all_raw())


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate the content of an earlier file.

    Loading a duplicate wastes work and, because it counts as newer, reverts any intervening corrections.
    """
    return deliveries.find_duplicate_files(TableFolder(spark, data_dir).all_raw())


def report_late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delay of postings per business date.

    This indicates how long a date must stay open before its figures are final.
    """
    inputs = TableFolder(spark, data_dir)
    return deliveries.summarize_late_postings(
        inputs.valid(POSTINGS), inputs.history(POSTINGS), inputs.expected_files()
    )


def report_unrecovered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys in each rejected balance file that still need to be resent."""
    return deliveries.summarize_rejected_file_recovery(
        TableFolder(spark, data_dir).delivery(BALANCES)
    )


def audit_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise load attempts per Moscow calendar day and table.

    Legacy audit rows have no status, so their failures can only be detected from the condition text.
    """
    return audit_trail.daily_summary(TableFolder(spark, data_dir).audit_history())


def audit_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed loads per path, and when each streak was resolved.

    A single failure is routine; a streak indicates that failures are going unnoticed.
    """
    return audit_trail.failure_streaks(TableFolder(spark, data_dir).audit_history())


def audit_overlapping_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that started while another load of the same table was still running.

    Concurrent loads that shared a staging table may have upserted each other's rows.
    """
    return audit_trail.find_overlapping_attempts(
        TableFolder(spark, data_dir).audit_history()
    )


def group_audit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer recurring causes from the error messages of failed loads, and count the failures per cause."""
    return audit_trail.failure_causes(TableFolder(spark, data_dir).audit_history())
