"""Jobs that screen postings and accounts using sketches, sampling, models and money flow analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.feeds import ACCOUNTS, POSTINGS
from ledgerdock.monitoring import activity, deliveries
from ledgerdock.operators.bloom import (
    BloomFilter,
    build_bloom_filter,
    probe_bloom_filter,
)
from ledgerdock.operators.by_date import materialize_with_date_predicate
from ledgerdock.operators.quantiles import amount_quantiles
from ledgerdock.operators.sampling import sample_per_group
from ledgerdock.quality import models
from ledgerdock.reports import flows
from ledgerdock.sources.table_folder import TableFolder
from ledgerdock.storage.warehouse import MARTS, Warehouse


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store compact daily sketches and use them to estimate active account counts per day, month and overall."""
    sketches = activity.build_daily_sketches(
        TableFolder(spark, data_dir).history(POSTINGS)
    )
    return activity.active_accounts(
        _write_temp_mart("daily_account_sketches", sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate debit amount quantiles per posting file to detect unit changes before loading."""
    postings = TableFolder(spark, data_dir).valid(POSTINGS)
    return amount_quantiles(postings, "file_id", "debet_amount", [1, 25, 50, 75, 99])


def approx_hot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot accounts in the posting feed that would cause skew when partitioning by account."""
    return activity.find_hot_accounts(TableFolder(spark, data_dir).valid(POSTINGS))


def approx_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate posting files, including renumbered or slightly corrected copies."""
    return deliveries.find_near_duplicate_files(
        TableFolder(spark, data_dir).valid(POSTINGS), POSTINGS
    )


def approx_existing_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of existing posting keys and flag incoming keys that may already exist.

    Keys that are definitely new can be appended without reading the target. The filter is read only for incoming dates.
    """
    inputs = TableFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    bloom_filter = build_bloom_filter(
        inputs.history(POSTINGS), POSTINGS.key, "oper_date"
    )
    sizes = warehouse.replace(MARTS, "posting_key_filter_sizes", bloom_filter.sizes)
    blocks = warehouse.refresh_mart(
        "posting_key_filter", bloom_filter.blocks, ["oper_date", "block"]
    )

    keys, date_predicate = materialize_with_date_predicate(
        inputs.valid(POSTINGS).select(*POSTINGS.key).distinct(), "oper_date"
    )
    stored_filter = BloomFilter(
        sizes.filter(date_predicate), blocks.read_dates(keys.measures["dates"])
    )
    return probe_bloom_filter(
        keys.rows, stored_filter, POSTINGS.key, "oper_date", "maybe_stored"
    )


def sample_postings_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 1% random sample of each day's stored postings.

    Auditors review the sample manually and get the same rows on every run.
    """
    postings = TableFolder(spark, data_dir).history(POSTINGS)
    sample = sample_per_group(postings, "oper_date", POSTINGS.key, one_in=100)
    return sample.withColumnRenamed("group_rows", "date_rows")


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by postings in both directions."""
    return flows.find_connected_components(
        TableFolder(spark, data_dir).history(POSTINGS)
    )


def trace_orphan_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds from unknown accounts to every account they could have reached."""
    inputs = TableFolder(spark, data_dir)
    return flows.trace_funds_from_unknown_accounts(
        inputs.history(POSTINGS), inputs.history(ACCOUNTS)
    )


def score_incoming_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store per-account models of posting amounts, then flag outliers among incoming amounts.

    An amount in the wrong unit is still well-formed, so load validation would not catch it.
    """
    inputs = TableFolder(spark, data_dir)
    amount_models = _write_temp_mart(
        "amount_models", models.fit_amount_models(inputs.history(POSTINGS))
    )
    return models.score_amounts(inputs.current(POSTINGS), amount_models)


def check_volume_against_history(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 1),
    last_day: date = date(2024, 3, 31),
) -> DataFrame:
    """Compare incoming daily posting counts with the weekday baseline to flag possible truncation or duplication."""
    inputs = TableFolder(spark, data_dir)
    incoming_keys = inputs.valid(POSTINGS).select(*POSTINGS.key).distinct()
    return models.classify_daily_volumes(
        inputs.history(POSTINGS), incoming_keys, first_day, last_day
    )


def suggest_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store an asset/liability classifier on account numbers, then suggest a type for each incoming row.

    Suggestions support manual correction of missing or suspect types; incoming values are never modified.
    """
    inputs = TableFolder(spark, data_dir)
    type_model = _write_temp_mart(
        "account_type_model", models.fit_account_types(inputs.history(ACCOUNTS))
    )
    return models.suggest_account_types(inputs.raw(ACCOUNTS), type_model)


def _write_temp_mart(name: str, rows: DataFrame) -> DataFrame:
    return Warehouse.temporary(rows.sparkSession).replace(MARTS, name, rows)
