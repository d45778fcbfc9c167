"""Log template mining: separate the constant text of log messages from their variable values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerdock.functions.sql import named_columns
from ledgerdock.operators.lookup import lookup_join
from ledgerdock.scratch import materialize

# Patterns for recognizable values, applied in order: row dump lines, quoted text, parenthesized text, and
# tokens with a digit, slash or underscore. The last two collapse whitespace and consecutive masks.
_MASKS = (
    (r"(?m)^\w+: \(.*+", ""),
    (r"(?<!\w)([\x27\x22]).*?\1(?!\w)", "*"),
    (r"\([^()]*+\)", "*"),
    (r"(?<!\S)[^\s0-9/_*]*+[0-9/_*]\S*+", "*"),
    (r"\s+", " "),
    (r"\*(?: \*)++", "*"),
)

# A position is variable if otherwise identical messages have at least this many distinct tokens there.
MIN_VARIANTS = 3


def mask_values(message_expr: str) -> str:
    """Return a SQL expression that replaces the recognizable values in a message with ``*``."""
    for pattern, replacement in _MASKS:
        message_expr = f"regexp_replace({message_expr}, r'{pattern}', '{replacement}')"
    return f"trim({message_expr})"


def learn_templates(messages_df: DataFrame) -> DataFrame:
    """Map each distinct ``message`` from `mask_values` to a ``template`` that also masks word-like values.

    A token's context (``frame``) is its message with that token removed. A position is variable if several
    tokens share its context, or if one of them is already a mask. Contexts are compared by hash, so messages
    are grouped rather than compared pairwise.
    """
    tokenized_df = (
        messages_df.select("message")
        .distinct()
        .selectExpr("message", "split(message, ' ') AS words")
        .selectExpr(
            "*",
            "aggregate(transform(words, (word, i) -> xxhash64(i, word)), 0L, (a, b) -> a ^ b) AS whole",
        )
    )
    tokens_df = tokenized_df.selectExpr(
        "whole", "size(words) AS length", "posexplode(words) AS (place, word)"
    ).selectExpr("*", "whole ^ xxhash64(place, word) AS frame")
    variable_contexts_df = (
        tokens_df.filter("length > 2")
        .groupBy("frame")
        .agg(*named_columns(variants="count(*)", has_mask="bool_or(word = '*')"))
        .filter(f"variants >= if(has_mask, 2, {MIN_VARIANTS})")
    )
    variable_positions_df = (
        lookup_join(
            tokens_df, materialize(variable_contexts_df), ["frame"], "left_semi"
        )
        .groupBy("whole")
        .agg(*named_columns(value_places="collect_list(place)"))
    )
    template_expr = "array_join(transform(words, (word, i) -> if(array_contains(value_places, i), '*', word)), ' ')"
    return tokenized_df.join(variable_positions_df, "whole", "left").selectExpr(
        "message", f"{template_expr} AS template"
    )
