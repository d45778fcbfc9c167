"""Historical baselines for detecting anomalies in new deliveries. Models are tables, fitted on stored rows only."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ledgerdock.feeds import ACCOUNTS, POSTINGS
from ledgerdock.functions.sql import named_columns
from ledgerdock.operators.lookup import lookup_join
from ledgerdock.scratch import materialize

MIN_POSTINGS_FOR_OWN_MODEL = 20
OUTLIER_DEVIATIONS = 4
LOW_VOLUME_RATIO = 0.5
HIGH_VOLUME_RATIO = 1.5

# An account number's prefix is its ledger account, which determines whether it is an asset or a liability.
_LEDGER_PREFIX = "substr(account_number, 1, 5)"


def fit_amount_models(postings: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of log-transformed positive debit amounts.

    Returns one row per ``debet_account_rk`` with enough history, plus an overall row with a null
    account. Groups with zero variance are excluded.
    """
    models = (
        postings.filter("debet_amount > 0")
        .rollup("debet_account_rk")
        .agg(
            *named_columns(
                log_mean="avg(ln(debet_amount))",
                log_spread="stddev_samp(ln(debet_amount))",
                postings="count(*)",
                varies="min(debet_amount) < max(debet_amount)",
            )
        )
    )
    is_usable = f"varies AND (debet_account_rk IS NULL OR postings >= {MIN_POSTINGS_FOR_OWN_MODEL})"
    return models.filter(is_usable).drop("varies")


def score_amounts(postings: DataFrame, models: DataFrame) -> DataFrame:
    """Flag outliers among positive debit amounts using the account's model, falling back to the overall model."""
    model_expr = "struct(log_mean, log_spread)"
    overall_model = (
        models.filter("debet_account_rk IS NULL")
        .agg(*named_columns(overall=f"first({model_expr})"))
        .scalar()
    )
    account_models = materialize(
        models.filter("debet_account_rk IS NOT NULL").selectExpr(
            "debet_account_rk", f"{model_expr} AS own"
        )
    )
    return (
        lookup_join(
            postings.filter("debet_amount > 0"), account_models, ["debet_account_rk"]
        )
        .withColumn("overall", overall_model)
        .selectExpr("*", "coalesce(own, overall) AS model")
        .selectExpr(
            *POSTINGS.key,
            "if(own IS NULL, 'overall', 'account') AS model_used",
            "exp(model.log_mean) AS typical_amount",
            "model.log_spread",
            f"abs(ln(debet_amount) - model.log_mean) > {OUTLIER_DEVIATIONS} * model.log_spread AS outlier",
        )
    )


def classify_daily_volumes(
    history: DataFrame, postings: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Classify each day's posting count against the historical median for that weekday."""
    weekday_medians = (
        history.groupBy("oper_date")
        .count()
        .groupBy(*named_columns(weekday="weekday(oper_date)"))
        .agg(*named_columns(expected_postings="median(count)"))
    )
    calendar = history.sparkSession.range(1).selectExpr(
        f"explode(sequence(DATE '{start_date}', DATE '{end_date}')) AS oper_date"
    )
    verdict_expr = f"""CASE WHEN expected_postings IS NULL THEN 'unknown'
                       WHEN postings < {LOW_VOLUME_RATIO} * expected_postings THEN 'low'
                       WHEN postings > {HIGH_VOLUME_RATIO} * expected_postings THEN 'high'
                       ELSE 'usual' END"""
    return (
        calendar.join(postings.groupBy("oper_date").count(), "oper_date", "left")
        .selectExpr(
            "oper_date", "weekday(oper_date) AS weekday", "nvl(count, 0) AS postings"
        )
        .join(weekday_medians, "weekday", "left")
        .selectExpr(
            "oper_date", "postings", "expected_postings", f"{verdict_expr} AS verdict"
        )
    )


def fit_account_types(accounts: DataFrame) -> DataFrame:
    """Estimate the Laplace-smoothed asset probability for each account number prefix (``ledger_part``)."""
    return (
        accounts.filter("char_type IN ('A', 'P')")
        .groupBy(*named_columns(ledger_part=_LEDGER_PREFIX))
        .agg(
            *named_columns(
                versions="count(*)",
                asset_probability="(count_if(char_type = 'A') + 1) / (count(*) + 2)",
            )
        )
    )


def suggest_account_types(raw_accounts: DataFrame, model: DataFrame) -> DataFrame:
    """Return the delivered and predicted account type for each input line that has an account number."""
    lines = raw_accounts.filter(ACCOUNTS.field("account_number").is_present).selectExpr(
        "file_id",
        "row_no",
        "if(char_type IN ('A', 'P'), char_type, NULL) AS delivered_type",
        f"{_LEDGER_PREFIX} AS ledger_part",
    )
    return (
        lookup_join(
            lines.distinct(), materialize(model), ["ledger_part"], skew_of=lines
        )
        .fillna(0.5, ["asset_probability"])
        .selectExpr(
            "file_id",
            "row_no",
            "delivered_type",
            "if(asset_probability >= 0.5, 'A', 'P') AS suggested_type",
            "asset_probability",
        )
    )
