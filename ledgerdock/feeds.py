"""Feed registry. Feeds are declarative, so loading a new one only requires a definition."""

from __future__ import annotations

from dataclasses import dataclass, replace

from ledgerdock.functions.field_types import (
    AMOUNT,
    DATE,
    INT,
    RATE,
    RECORD_KEY,
    Field,
    Text,
)
from ledgerdock.functions.sql import Columns

# Source file and row number of each record. A higher file_id means the file arrived later.
LINEAGE_COLUMNS: Columns = {"file_id": "bigint", "row_no": "bigint"}


@dataclass(frozen=True)
class Feed:
    """Definition of a source file schema and the target table it loads into.

    Attributes:
        name: The name of the feed and its target table.
        fields: The source columns that follow the leading row number.
        key: The target table's primary key.
        keeps_row_number: Whether the target table stores the leading row number as ``id``.
        stored_by_date: Whether the target table is partitioned by the date in its key. Small reference
            tables and feeds without a date in the key are published as full snapshots instead.
        update_columns: The columns an upsert overwrites on a key match. Defaults to the whole row.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    keeps_row_number: bool = False
    stored_by_date: bool = True
    update_columns: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if undeclared_columns := [
            name for name in self.key if name not in self.columns
        ]:
            raise ValueError(
                f"the key of {self.name} names undeclared columns: {undeclared_columns}"
            )
        if self.stored_by_date and not any(
            field.type == DATE and field.name in self.key for field in self.fields
        ):
            raise ValueError(
                f"the key of {self.name} must include a date field for it to be stored by date"
            )

    @property
    def field_names(self) -> list[str]:
        """The field names, in file order."""
        return [field.name for field in self.fields]

    @property
    def columns(self) -> Columns:
        """The declared schema of the target table."""
        id_column = {"id": "bigint"} if self.keeps_row_number else {}
        return id_column | {field.name: field.type.stored_as for field in self.fields}

    @property
    def raw_columns(self) -> Columns:
        """The schema of raw rows before casting: lineage columns plus every field as a string."""
        return {**LINEAGE_COLUMNS, **dict.fromkeys(self.field_names, "string")}

    @property
    def value_names(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def has_key_per_line(self) -> bool:
        """Whether the key includes the row number, so only duplicate lines share a key within a file."""
        return self.keeps_row_number and "id" in self.key

    @property
    def key_date(self) -> str:
        """The name of the date column in the primary key."""
        return next(name for name in self.key if self.columns[name] == DATE.stored_as)

    def field(self, name: str) -> Field:
        """Look up a field by name."""
        return self.fields[self.field_names.index(name)]

    def with_id_field(self) -> Feed:
        """Return a feed for the same target that reads ``id`` as a string and validates it like any other field."""
        if not self.keeps_row_number:
            return self
        return replace(
            self, fields=(Field("id", RECORD_KEY), *self.fields), keeps_row_number=False
        )


# The schemas below match the bank's source files: column names, order, lengths and keys.

BALANCES = Feed(
    "ft_balance_f",
    fields=(
        Field("on_date", DATE),
        Field("account_rk", RECORD_KEY),
        Field("currency_rk", RECORD_KEY),
        Field("balance_out", AMOUNT),
    ),
    key=("on_date", "account_rk"),
)

POSTINGS = Feed(
    "ft_posting_f",
    fields=(
        Field("oper_date", DATE),
        Field("credit_account_rk", RECORD_KEY),
        Field("debet_account_rk", RECORD_KEY),
        Field("credit_amount", AMOUNT),
        Field("debet_amount", AMOUNT),
    ),
    key=("id", "oper_date", "credit_account_rk", "debet_account_rk"),
    keeps_row_number=True,
)

ACCOUNTS = Feed(
    "md_account_d",
    fields=(
        Field("data_actual_date", DATE),
        Field("data_actual_end_date", DATE, required=True),
        Field("account_rk", RECORD_KEY),
        Field("account_number", Text(20), required=True),
        Field("char_type", Text(1), required=True),
        Field("currency_rk", RECORD_KEY, required=True),
        Field("currency_code", Text(3), required=True),
    ),
    key=("data_actual_date", "account_rk"),
)

CURRENCIES = Feed(
    "md_currency_d",
    fields=(
        Field("currency_rk", RECORD_KEY),
        Field("data_actual_date", DATE),
        Field("data_actual_end_date", DATE),
        Field("currency_code", Text(3)),
        Field("code_iso_char", Text(3)),
    ),
    key=("currency_rk", "data_actual_date"),
    stored_by_date=False,
)

EXCHANGE_RATES = Feed(
    "md_exchange_rate_d",
    fields=(
        Field("data_actual_date", DATE),
        Field("data_actual_end_date", DATE),
        Field("currency_rk", RECORD_KEY),
        Field("reduced_cource", RATE),
        Field("code_iso_num", Text(3)),
    ),
    key=("id", "data_actual_date", "currency_rk"),
    keeps_row_number=True,
    stored_by_date=False,
)

LEDGER_ACCOUNTS = Feed(
    "md_ledger_account_s",
    fields=(
        Field("chapter", Text(1)),
        Field("chapter_name", Text(16)),
        Field("section_number", INT),
        Field("section_name", Text(22)),
        Field("subsection_name", Text(21)),
        Field("ledger1_account", INT),
        Field("ledger1_account_name", Text(47)),
        Field("ledger_account", INT),
        Field("ledger_account_name", Text(153)),
        Field("characteristic", Text(1)),
        Field("is_resident", INT),
        Field("is_reserve", INT),
        Field("is_reserved", INT),
        Field("is_loan", INT),
        Field("is_reserved_assets", INT),
        Field("is_overdue", INT),
        Field("is_interest", INT),
        Field("pair_account", Text(5)),
        Field("start_date", DATE),
        Field("end_date", DATE),
        Field("is_rub_only", INT),
        Field("min_term", Text(1)),
        Field("min_term_measure", Text(1)),
        Field("max_term", Text(1)),
        Field("max_term_measure", Text(1)),
        Field("ledger_acc_full_name_translit", Text(1)),
        Field("is_revaluation", Text(1)),
        Field("is_correct", Text(1)),
    ),
    key=("ledger_account", "start_date"),
    stored_by_date=False,
)

FEEDS = (BALANCES, POSTINGS, ACCOUNTS, CURRENCIES, EXCHANGE_RATES, LEDGER_ACCOUNTS)
