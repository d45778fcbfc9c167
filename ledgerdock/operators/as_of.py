"""As-of (point-in-time) lookups on versioned tables.

A version is valid from its start date to its end date, inclusive; a null end date is open-ended. When several
versions of a key cover a date, the one with the latest start is effective. Periods may therefore overlap or
nest, and a longer version becomes effective again when a later, shorter one ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from ledgerdock.functions.sql import PRECEDING_ROWS
from ledgerdock.operators.dedupe import dedupe_by_key
from ledgerdock.operators.lookup import lookup_join
from ledgerdock.scratch import Materialized, materialize

_EPOCH = date(1970, 1, 1)
_LAST_DAY_NUMBER = 2**31 - 1


def collect_date_blocks(dates: DataFrame) -> list[int]:
    """Collect the distinct 64-day blocks of a DataFrame with one date column. The date range bounds the result size."""
    return [
        block
        for (block,) in dates.selectExpr(_block(dates.columns[0]))
        .dropna()
        .distinct()
        .collect()
    ]


def collect_padded_date_blocks(
    dates: Iterable[date], days_before: int, days_after: int
) -> list[int]:
    """Return the sorted blocks covering each date, padded by ``days_before`` and ``days_after``."""
    offsets = range(-days_before, days_after + 1)
    return sorted(
        {((day - _EPOCH).days + offset) // 64 for day in dates for offset in offsets}
    )


@dataclass(frozen=True)
class VersionedTable:
    """A table in which each row is a version of ``key``, valid from ``start`` to ``end``.

    Attributes:
        tie_break: Optional SQL sort order for versions with the same key and start date.
    """

    rows: DataFrame
    key: str
    start: str
    end: str
    tie_break: str | None = None

    def in_force_on(self, day: str) -> DataFrame:
        """Return the effective version of each key as of ``day``, a SQL expression."""
        candidates = self.rows.filter(
            f"{self.start} <= {day} AND ({self.end} IS NULL OR {day} <= {self.end})"
        )
        return dedupe_by_key(candidates, [self.key], self._precedence)

    def timeline(self, value_columns: Sequence[str], blocks: Sequence[int]) -> Timeline:
        """Build an as-of lookup of ``value_columns`` for dates in ``blocks`` (see `collect_date_blocks`).

        A version's dates within a block are encoded as a bitmask. Clearing the bits of all later
        versions leaves its effective dates, so a single window resolves every overlap.
        """
        periods = self.rows.selectExpr(
            "*",
            f"bigint(unix_date({self.start})) AS _first",
            f"bigint(nvl(unix_date({self.end}), {_LAST_DAY_NUMBER})) AS _last",
        ).filter("_first <= _last")
        block_array = f"CAST(array({', '.join(map(str, blocks))}) AS array<int>)"
        period_blocks = f"filter({block_array}, block -> block >= shiftright(_first, 6) AND block <= shiftright(_last, 6))"
        day_mask = """shiftleft(-1L, int(greatest(_first - _block * 64, 0)))
                     & shiftrightunsigned(-1L, 63 - int(least(_last - _block * 64, 63)))"""
        superseded_mask = f"bit_or(_covered) OVER (PARTITION BY {self.key}, _block ORDER BY {self._precedence} {PRECEDING_ROWS})"
        versions = (
            periods.selectExpr("*", f"explode({period_blocks}) AS _block")
            .selectExpr("*", f"{day_mask} AS _covered")
            .selectExpr(
                f"{self.key} AS _key",
                "_block",
                f"_covered & ~nvl({superseded_mask}, 0) AS _days",
                *value_columns,
            )
        )
        return Timeline(materialize(versions.filter("_days != 0")))

    @property
    def _precedence(self) -> str:
        return (
            f"{self.start} DESC, {self.tie_break}"
            if self.tie_break
            else f"{self.start} DESC"
        )


@dataclass(frozen=True)
class Timeline:
    """Versions and their effective dates, with at most one version per key and date."""

    in_force: Materialized

    def attach(
        self,
        facts: DataFrame,
        key: str,
        day: str,
        skew_of: DataFrame | None = None,
        **value_columns: str,
    ) -> DataFrame:
        """Add the effective version's columns (given as ``alias=column``) to each fact, or null if there is none.

        Facts are never dropped or duplicated, and each is compared with at most 64 versions regardless of history
        length. ``key`` and ``day`` are SQL expressions over the facts; for ``skew_of``, see `lookup_join`.
        """
        aliased = (f"{column} AS {alias}" for alias, column in value_columns.items())
        versions = self.in_force.select("_key", "_block", "_days", *aliased)
        is_effective = f"getbit(_days, unix_date({day}) & 63) = 1"
        return lookup_join(
            facts,
            versions,
            {"_key": key, "_block": _block(day)},
            "left",
            is_effective,
            skew_of,
        ).drop("_days")


def _block(day: str) -> str:
    return f"shiftright(unix_date({day}), 6)"
