"""Audit trail reports. Outcomes are derived from the condition text, which is present on every audit row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.functions.sql import named_columns
from ledgerdock.operators.lookup import lookup_join
from ledgerdock.operators.ordered import with_running_sum
from ledgerdock.operators.templates import learn_templates, mask_values
from ledgerdock.scratch import materialize
from ledgerdock.storage.audit import READ_OK, TARGET_UPDATED

SUCCEEDED = f"(contains(condition_text, '{TARGET_UPDATED}') IS TRUE)"
WAS_READ = f"(contains(condition_text, '{READ_OK}') IS TRUE)"
BANK_TIME_ZONE = "Europe/Moscow"

_TIMESTAMP_COLUMNS = ("time_start_load", "time_end_load")


def in_local_time(audit: DataFrame, time_zone: str = BANK_TIME_ZONE) -> DataFrame:
    """Return the audit trail, newest first, with timestamps converted from UTC to ``time_zone``."""
    local_times = {
        name: F.convert_timezone(F.lit("UTC"), F.lit(time_zone), name)
        for name in _TIMESTAMP_COLUMNS
    }
    return audit.withColumns(local_times).orderBy(F.desc("id"))


def daily_summary(audit: DataFrame, time_zone: str = BANK_TIME_ZONE) -> DataFrame:
    """Summarize load attempt outcomes and durations by local date and table."""
    duration = _micros_between("time_start_load", "time_end_load")
    attempts = audit.filter(
        "time_start_load IS NOT NULL OR time_end_load IS NOT NULL"
    ).selectExpr(
        f"date(convert_timezone('UTC', '{time_zone}', nvl(time_start_load, time_end_load))) AS local_date",
        "nvl(table_name, 'unknown') AS table_name",
        f"{SUCCEEDED} AS ok",
        f"{WAS_READ} AS was_read",
        f"if(time_end_load >= time_start_load, {duration}, NULL) AS micros",
    )
    return attempts.groupBy("local_date", "table_name").agg(
        *named_columns(
            attempts="count(*)",
            succeeded="count_if(ok)",
            write_failed="count_if(NOT ok AND was_read)",
            read_failed="count_if(NOT ok AND NOT was_read)",
            total_micros="nvl(sum(micros), 0)",
            max_micros="max(micros)",
        )
    )


def failure_streaks(audit: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of consecutive failures per path, with the start time of the success that ended each.

    Grouping by the number of prior successes puts a streak and the success that follows it in one group.
    """
    attempts = audit.dropna(subset=["csv_path", "time_start_load"]).selectExpr(
        "csv_path", "time_start_load AS start", "id", f"{SUCCEEDED} AS ok"
    )
    with_success_counts = with_running_sum(
        attempts, ["csv_path"], ["start", "id"], successes="int(ok)"
    )
    return (
        with_success_counts.groupBy("csv_path", "successes")
        .agg(
            *named_columns(
                first_id="min_by(id, position)",
                failures="count_if(NOT ok)",
                first_start="min(start)",
                last_start="max(if(ok, NULL, start))",
                mended_at="max(if(ok, start, NULL))",
            )
        )
        .filter(f"failures >= {min_failures}")
        .select(
            "first_id", "csv_path", "failures", "first_start", "last_start", "mended_at"
        )
    )


def find_overlapping_attempts(audit: DataFrame) -> DataFrame:
    """Find attempts that started while others were running on the same table, with counts by table and path.

    Concurrency at each instant is computed as cumulative starts minus cumulative ends, avoiding a pairwise join.
    """
    attempts = audit.filter(
        "table_name IS NOT NULL AND time_end_load > time_start_load"
    ).selectExpr(
        "id",
        "table_name",
        "'path ' || csv_path AS path_scope",
        f"{_epoch_micros('time_start_load')} AS instant",
        f"{_epoch_micros('time_end_load')} AS end_instant",
    )
    event_counts = (
        attempts.selectExpr("*", "explode(array('table', path_scope)) AS scope")
        .filter("scope IS NOT NULL")
        .selectExpr(
            "table_name",
            "scope",
            "stack(2, instant, true, end_instant, false) AS (instant, is_start)",
        )
        .groupBy("table_name", "scope", "instant")
        .agg(*named_columns(starts="count_if(is_start)", ends="count_if(NOT is_start)"))
    )
    concurrency = with_running_sum(
        event_counts, ["table_name", "scope"], ["instant"], before="starts - ends"
    )
    concurrency_at_start = concurrency.filter("starts > 0").selectExpr(
        "table_name", "scope", "instant", "before + starts - ends - 1 AS others"
    )
    overlaps = materialize(concurrency_at_start.filter("others > 0"))
    join_keys = {"table_name": "table_name", "instant": "instant"}
    table_overlaps = overlaps.select(
        *join_keys, "others AS running_same_table", where="scope = 'table'"
    )
    overlapping = lookup_join(attempts, table_overlaps, join_keys, "inner")
    return lookup_join(
        overlapping, overlaps, {**join_keys, "scope": "path_scope"}, skew_of=attempts
    ).selectExpr(
        "id", "table_name", "running_same_table", "nvl(others, 0) AS running_same_path"
    )


def failure_causes(audit: DataFrame) -> DataFrame:
    """Count failed attempts by ``cause``: the error message with paths, values and row dumps masked."""
    error_message = rf"regexp_replace(nvl(condition_text, ''), r'^\S+ {READ_OK}\.', '')"
    messages = materialize(
        audit.filter(f"NOT {SUCCEEDED}")
        .groupBy("table_name", *named_columns(message=mask_values(error_message)))
        .agg(
            *named_columns(
                failures="count(*)",
                after_reading=f"count_if({WAS_READ})",
                first_start="min(time_start_load)",
                last_start="max(time_start_load)",
                example_id="min(id)",
            )
        )
    ).rows
    return (
        messages.join(learn_templates(messages), "message")
        .groupBy(*named_columns(cause="if(template = '', '(no message)', template)"))
        .agg(
            *named_columns(
                failures="sum(failures)",
                after_reading="sum(after_reading)",
                table_count="count(DISTINCT table_name)",
                first_start="min(first_start)",
                last_start="max(last_start)",
                example_id="min(example_id)",
            )
        )
    )


def _micros_between(start: str, end: str) -> str:
    """Return SQL for elapsed microseconds. Avoids ``timestampdiff``, which reads NTZ values in the session zone."""
    return f"(({end} - {start}) div INTERVAL '0.000001' SECOND)"


def _epoch_micros(timestamp: str) -> str:
    return _micros_between("TIMESTAMP_NTZ '1970-01-01 00:00:00'", timestamp)
