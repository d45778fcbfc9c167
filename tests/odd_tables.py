"""Generate small edge-case input tables. All data, including the corrupted text, is synthetic.

Values are drawn from small pools to produce duplicate keys within and across files, overlapping date ranges and
tied timestamps. The data is skewed: one account appears in a third of all rows.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from ledgerdock.feeds import ACCOUNTS, BALANCES, FEEDS, LEDGER_ACCOUNTS, POSTINGS, Feed
from ledgerdock.functions.field_types import (
    NULL_TOKENS,
    RATE,
    Date,
    Field,
    FixedPoint,
    Integer,
    Text,
)
from ledgerdock.sources.table_folder import (
    EXPECTED_FILE_COLUMNS,
    HISTORY_TABLES,
    UPLOAD_COLUMNS,
)
from ledgerdock.storage.warehouse import AUDIT_COLUMNS
from tests.support import to_arrow_table

TABLE_COLUMNS = {
    **{feed.name: feed.raw_columns for feed in FEEDS},
    **{name: feed.columns for feed, name in HISTORY_TABLES.items()},
    "feed_files": EXPECTED_FILE_COLUMNS,
    "upload_lines": UPLOAD_COLUMNS,
    "load_audit": AUDIT_COLUMNS,
}

_DAYS = [
    date.fromisoformat(day)
    for day in "2023-11-30 2023-12-01 2023-12-02 2023-12-31 2024-01-15 2024-01-31 2024-02-09 2024-02-29".split()
]
_ACCOUNTS = [7] * 8 + [-3, 0, 1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 13, 70_000, 2**31 - 1]
_UNKNOWN_ACCOUNTS = {12, 13}
_CURRENCIES = [34, 34, 35, 44, 99]
_LEDGERS = [30102, 30109, 40702, 42]
_AMOUNTS = [
    "0",
    "0.01",
    "-0.05",
    "120",
    "120",
    "120",
    "33.35",
    "-5000.50",
    "999999999999999999.99",
]
_RATES = ["1", "0.5", "0.00000001", "88.12345678", "99999999.99999999"]
_TEXTS = {
    "account_number": [f"{ledger:05d}810000000000001" for ledger in _LEDGERS]
    + ["99999810", "3010", "ЖЖ102"],
    "char_type": ["A", "A", "A", "P", "P", "a", "П", " "],
    "currency_code": ["036", "036", "36", "840", "   ", "NAN"],
}
_INVALID_TEXTS = {
    Date: [
        "31.02.2024",
        "2024-2-09",
        "1677-12-31",
        "01.01.2262",
        "2024-02-09 ",
        "2024-02-09\n",
        "٢٠٢٤-02-09",
    ],
    Integer: [
        " 7",
        "7\n",
        "7.0",
        "1e3",
        "+",
        "٧",
        "2147483648",
        "-2147483649",
        "9" * 45,
    ],
    FixedPoint: ["12,5", "1.", ".5", "1e2", "0.123456789", "1" * 19, " 1", "１２"],
}
_CONDITION_TEXTS = [
    "t: read ok. t: target updated.",
    "t: read ok. t: target updated.",
    "t: read ok. key (7) exists\nDETAIL: twice",
    "no file at /in/a.csv",
    "Target Updated",
    "",
    None,
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> Path:
    """Write every input table as Parquet to ``output_dir`` and return the directory."""
    generator = _TestDataGenerator(seed)
    rows_by_table = {feed.name: list(generator.delivered_rows(feed)) for feed in FEEDS}
    rows_by_table |= {
        name: generator.history(feed) for feed, name in HISTORY_TABLES.items()
    }
    rows_by_table["feed_files"] = list(generator.expected_files())
    rows_by_table["upload_lines"] = list(generator.upload_lines())
    rows_by_table["load_audit"] = list(generator.audit_rows())
    for name, columns in TABLE_COLUMNS.items():
        generator.shuffle(rows_by_table[name])
        pq.write_table(
            to_arrow_table(columns, rows_by_table[name]), output_dir / f"{name}.parquet"
        )
    return output_dir


def write_empty_tables(output_dir: Path) -> Path:
    """Write an empty Parquet file for every input table to ``output_dir`` and return the directory."""
    for name, columns in TABLE_COLUMNS.items():
        pq.write_table(to_arrow_table(columns, []), output_dir / f"{name}.parquet")
    return output_dir


def _file_ids(feed: Feed) -> range:
    return range(FEEDS.index(feed) - len(FEEDS), 13 * len(FEEDS), len(FEEDS))


class _TestDataGenerator(random.Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def value(self, feed: Feed, field: Field) -> object:
        name, field_type = field.name, field.type
        if name not in feed.key and not field.required and self.chance(0.12):
            return None
        if isinstance(field_type, Date):
            return self.choice(
                [*_DAYS[2:], date(2261, 12, 31)] if "end_date" in name else _DAYS
            )
        if isinstance(field_type, FixedPoint):
            return Decimal(self.choice(_RATES if field_type == RATE else _AMOUNTS))
        if isinstance(field_type, Text):
            return self.choice(
                _TEXTS.get(
                    name,
                    [
                        "Ж" * field_type.limit,
                        "😀",
                        "0",
                        'a;"b"\nc '[: field_type.limit],
                    ],
                )
            )
        if name.endswith("account_rk"):
            return self.choice(_ACCOUNTS)
        return self.choice(
            {"currency_rk": _CURRENCIES, "ledger_account": _LEDGERS}.get(name, [0, 1])
        )

    def sound_text(self, feed: Feed, field: Field) -> str | None:
        value = self.value(feed, field)
        if value is None:
            return self.choice([None, "", *NULL_TOKENS])
        if isinstance(value, date):
            return self.choice([str(value), f"{value:%d.%m.%Y}"])
        if isinstance(value, str):
            return self.choice([value, value, value.ljust(field.type.limit + 2)])
        if isinstance(value, Decimal):
            return self.choice([f"{value:f}", f"{value:+f}"])
        return self.choice([str(value), f"{value:+03}"])

    def faulty_text(self, field: Field) -> str | None:
        if isinstance(field.type, Text):
            return self.choice(
                [
                    "NULL",
                    *(
                        "x" * field.type.limit + suffix
                        for suffix in ("x", "\t", "\u00a0")
                    ),
                ]
            )
        return self.choice([None, *_INVALID_TEXTS[type(field.type)]])

    def texts(self, feed: Feed, error_rate: float) -> list[str | None]:
        raw_values = [self.sound_text(feed, field) for field in feed.fields]
        while self.chance(error_rate):
            index = self.randrange(len(raw_values))
            raw_values[index] = self.faulty_text(feed.fields[index])
        return raw_values

    def delivered_rows(self, feed: Feed) -> Iterator[tuple]:
        """Yield raw rows of new files and redeliveries of the previous file (unchanged, renumbered or corrected)."""
        lines: dict[int, list] = {}
        for file_id in _file_ids(feed)[:-3]:
            delivery_type = (
                self.choice(["new", "new", "new", "same", "renumbered", "corrected"])
                if lines
                else "new"
            )
            if delivery_type == "new":
                error_rate = self.choice([0, 0, 0.05, 0.3])
                line_numbers = self.sample(
                    [-1, *range(30), 5000, 2**33], self.choice([1, 4, 25, 25])
                )
                lines = {
                    line_number: self.texts(feed, error_rate)
                    for line_number in line_numbers
                }
            elif delivery_type == "renumbered":
                lines = {
                    line_number + 1: raw_values
                    for line_number, raw_values in lines.items()
                }
            elif delivery_type == "corrected":
                line_number = self.choice(list(lines))
                lines = lines | {
                    line_number: [
                        *lines[line_number][:-1],
                        self.sound_text(feed, feed.fields[-1]),
                    ]
                }
            for line_number, raw_values in lines.items():
                if feed is not ACCOUNTS or raw_values[2] not in ("13", "+13"):
                    yield from [(file_id, line_number, *raw_values)] * (
                        3 if self.chance(0.04) else 1
                    )

    def history(self, feed: Feed) -> list[tuple]:
        rows_by_key = {}
        for _ in range({BALANCES: 90, POSTINGS: 130, ACCOUNTS: 70}[feed]):
            row = {"id": self.randrange(30)} | {
                field.name: self.value(feed, field) for field in feed.fields
            }
            if feed is not ACCOUNTS or row["account_rk"] not in _UNKNOWN_ACCOUNTS:
                rows_by_key[tuple(row[name] for name in feed.key)] = tuple(
                    row[name] for name in feed.columns
                )
        return list(rows_by_key.values())

    def expected_files(self) -> Iterator[tuple]:
        for feed in FEEDS:
            for file_id in self.sample(_file_ids(feed), len(_file_ids(feed)) - 1):
                table_name = (
                    self.choice([feed.name.upper(), BALANCES.name])
                    if self.chance(0.1)
                    else feed.name
                )
                run_date = self.choice(
                    [
                        date(2024, 2, 1),
                        date(2024, 2, 10),
                        date(2024, 3, 5),
                        date(2024, 3, 6),
                    ]
                )
                arrived_at = None if self.chance(0.35) else self.moment()
                yield file_id, table_name, run_date, f"/in/{file_id}'s.csv", arrived_at

    def upload_lines(self) -> Iterator[tuple]:
        for upload_id, feed in enumerate([BALANCES, POSTINGS, LEDGER_ACCOUNTS] * 14):
            line_ending = self.choice(["", "\r"])
            lines = "\n".join(self.upload_records(feed)).split("\n")
            line_numbers = sorted(self.sample(range(-5, 200_000), len(lines)))
            yield from (
                (upload_id, line_number, feed.name, line + line_ending)
                for line_number, line in zip(line_numbers, lines)
            )
        yield 100, 1, BALANCES.name, "\r"
        yield 101, 1, "FT_BALANCE_F", ";ON_DATE"

    def upload_records(self, feed: Feed) -> Iterator[str]:
        column_order = list(range(len(feed.fields)))
        if self.chance(0.4):
            self.shuffle(column_order)
        headers = [
            self.choice([str.upper, str.title])(feed.field_names[index])
            for index in column_order
        ]
        if self.chance(0.25):
            headers = self.choice(
                [
                    headers[1:],
                    [*headers, "EXTRA"],
                    [*headers, headers[0].lower()],
                    [*headers[:-1], "X "],
                ]
            )
        yield from [""] * self.choice([0, 0, 2])
        yield ";".join([self.choice(["", "\t", "   ", "\ufeff"]), *headers])
        error_rate = self.choice([0, 0, 0.15])
        for _ in range(self.choice([0, 3, 12])):
            raw_values = self.texts(feed, error_rate)
            record = self.record(
                [
                    str(self.randrange(4)),
                    *(raw_values[index] or "" for index in column_order),
                ],
                feed,
            )
            if self.chance(error_rate):
                record = self.choice(
                    [" ", record + '"', record + ';"x"y', record.replace(";", ",")]
                )
            yield self.choice(
                [record] * 6 + ["", record + ";surplus", record.rpartition(";")[0]]
            )

    def record(self, raw_values: Sequence[str], feed: Feed) -> str:
        if feed is not LEDGER_ACCOUNTS:
            return ";".join(raw_values)
        return ";".join(
            '"' + value.replace('"', '""') + '"' if set(value) & set(';"\n') else value
            for value in raw_values
        )

    def moment(self) -> datetime:
        """Return a random timestamp around midnight in Moscow or around a spring DST gap."""
        base_time = self.choice(
            [datetime(2024, 1, 9, 20, 30), datetime(2024, 3, 10, 1, 45)]
        )
        return base_time + timedelta(
            minutes=5 * self.randrange(14), microseconds=self.choice([0, 0, 1])
        )

    def audit_rows(self) -> Iterator[tuple]:
        for audit_id in self.sample(range(-20, 400), 120):
            start = self.moment()
            end = start + timedelta(minutes=self.choice([-5, 0, 5, 10, 600]))
            yield (
                audit_id,
                self.choice(
                    [BALANCES.name, BALANCES.name, POSTINGS.name, "unknown", None]
                ),
                self.choice(["/in/a.csv", "/in/a.csv", "/in/A.csv", "", None]),
                None if self.chance(0.1) else start,
                None if self.chance(0.1) else end,
                self.choice(_CONDITION_TEXTS),
            )
