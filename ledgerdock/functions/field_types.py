"""Feed field types that validate and cast raw strings using Spark SQL expressions.

There is no type inference or trimming: codes keep their leading zeros, amounts are never cast
to floating point, and ``09.02.2024`` is always parsed as 9 February.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from ledgerdock.functions.sql import string_literal_list

# Strings treated as null, in addition to the empty string.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Limit years to 1678-2261 for compatibility with tools that use nanosecond timestamps.
_YEAR = "(?:167[89]|16[89][0-9]|1[7-9][0-9]{2}|2[01][0-9]{2}|22[0-5][0-9]|226[01])"
_DAY_FIRST_DATE = r"[0-9]{2}\.[0-9]{2}\." + _YEAR
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"


def matches_fully(text: str, pattern: str) -> str:
    """Build a full-match regex predicate. Unlike ``$``, ``\\z`` does not allow a trailing newline."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def is_day_first(text: str) -> str:
    """Build a predicate that checks whether a well-formed date string uses the ``dd.MM.yyyy`` format."""
    return f"(substr({text}, 3, 1) = '.')"


class FieldType(ABC):
    """Base class for parsing raw strings into typed values. Methods take and return SQL expressions."""

    stored_as: str

    @abstractmethod
    def well_formed(self, text: str) -> str:
        """Check whether the string matches this type's format."""

    @abstractmethod
    def fault(self, text: str) -> str:
        """Return the error code for a string that is invalid for this type."""

    def convert(self, text: str) -> str:
        """Cast a well-formed string to this type, or to null if the cast fails."""
        return f"try_cast({text} AS {self.stored_as})"

    def accepts(self, text: str) -> str:
        """Check whether the string is well-formed and can be cast to this type."""
        return f"({self.well_formed(text)} AND {self.convert(text)} IS NOT NULL)"

    def spell(self, value: str) -> str:
        """Format a stored value as a string that round-trips through `convert`."""
        return f"string({value})"


@dataclass(frozen=True)
class Date(FieldType):
    """A valid calendar date in ``dd.MM.yyyy`` or ``yyyy-MM-dd`` format."""

    stored_as = "date"

    def well_formed(self, text: str) -> str:
        return matches_fully(text, f"{_DAY_FIRST_DATE}|{_ISO_DATE}")

    def convert(self, text: str) -> str:
        iso_date = f"concat_ws('-', substr({text}, 7), substr({text}, 4, 2), substr({text}, 1, 2))"
        return f"try_cast(if({is_day_first(text)}, {iso_date}, {text}) AS date)"

    def fault(self, text: str) -> str:
        return "'bad_date'"

    def spell(self, value: str) -> str:
        iso_date = f"string({value})"
        return f"concat(substr({iso_date}, 9), '.', substr({iso_date}, 6, 2), '.', substr({iso_date}, 1, 4))"


@dataclass(frozen=True)
class Integer(FieldType):
    """An integer in the signed 32-bit range, regardless of its storage type."""

    stored_as: str = "int"

    def well_formed(self, text: str) -> str:
        return matches_fully(text, "[+-]?[0-9]+")

    def convert(self, text: str) -> str:
        return f"CAST(try_cast({text} AS int) AS {self.stored_as})"

    def fault(self, text: str) -> str:
        return f"if({self.well_formed(text)}, 'int_range', 'bad_number')"


@dataclass(frozen=True)
class FixedPoint(FieldType):
    """An exact decimal. Values that exceed the precision or scale are rejected, never truncated."""

    precision: int
    scale: int

    @property
    def stored_as(self) -> str:
        return f"decimal({self.precision},{self.scale})"

    def well_formed(self, text: str) -> str:
        integer_pattern = f"[0-9]{{1,{self.precision - self.scale}}}"
        fraction_pattern = rf"(?:\.[0-9]{{1,{self.scale}}})?" if self.scale else ""
        return matches_fully(text, f"[+-]?{integer_pattern}{fraction_pattern}")

    def accepts(self, text: str) -> str:
        return self.well_formed(text)

    def fault(self, text: str) -> str:
        return "'bad_number'"


@dataclass(frozen=True)
class Text(FieldType):
    """A string of at most ``limit`` characters. As with SQL VARCHAR, only excess trailing spaces are truncated."""

    limit: int
    stored_as = "string"

    def well_formed(self, text: str) -> str:
        return f"(length(rtrim({text})) <= {self.limit})"

    def accepts(self, text: str) -> str:
        return self.well_formed(text)

    def convert(self, text: str) -> str:
        return f"substr({text}, 1, {self.limit})"

    def fault(self, text: str) -> str:
        return "'too_long'"


@dataclass(frozen=True)
class Field:
    """A column in a feed. Its properties are SQL expressions over the raw string column ``name``."""

    name: str
    type: FieldType
    required: bool = False
    null_tokens: tuple[str, ...] = NULL_TOKENS

    @property
    def is_present(self) -> str:
        """Whether the raw value is not null, empty or a null token."""
        return f"({self.name} IS NOT NULL AND {self.name} NOT IN ({string_literal_list(['', *self.null_tokens])}))"

    @property
    def value(self) -> str:
        """The typed value, or null if the raw value is missing or invalid."""
        can_convert = f"{self.is_present} AND {self.type.well_formed(self.name)}"
        return f"if({can_convert}, {self.type.convert(self.name)}, NULL)"


DATE = Date()
INT = Integer()
RECORD_KEY = Integer(stored_as="bigint")
AMOUNT = FixedPoint(20, 2)
RATE = FixedPoint(16, 8)
