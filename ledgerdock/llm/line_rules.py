"""Line-level cleaning: remove lines that violate a rule, then reject documents that lose too much text.

Each document is processed by a single SQL expression, so there is no shuffle and no hot key to cause skew.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.functions.sql import string_literal
from ledgerdock.llm.columns import WORD_PATTERN, bind_once, with_struct_fields

_REPETITION_WINDOW_SIZE = 5
_SYMBOL_PATTERN = string_literal("[#*$%&|<>]")
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Sentence terminators, closing quotes and brackets that may follow them, and separators between menu entries.
_SENTENCE_TERMINATORS = ".!?…:;。！？؟।"
_CLOSING_PUNCTUATION = "\"'”’»)\\]」』"
_MENU_SEPARATORS = "|>»›·•/"


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the cleaning rules. Phrase matching is case-insensitive.

    Attributes:
        max_marks: Maximum fraction of punctuation or symbol characters in a line, excluding the first three.
        max_capitals: Maximum fraction of uppercase characters in a line, excluding the first three.
        max_notice_length: Longer lines are treated as prose, even if they contain a boilerplate phrase.
        max_loss: Maximum fraction of a document's characters that may be removed.
    """

    max_marks: float = 0.2
    max_capitals: float = 0.5
    menu_entries: tuple[str, ...] = (
        "back to top",
        "click here",
        "log in",
        "read more",
        "sign in",
        "skip to content",
    )
    notices: tuple[str, ...] = (
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "licensed under",
        "lorem ipsum",
        "privacy policy",
        "terms of use",
        "uses cookies",
    )
    max_notice_length: int = 200
    max_loss: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20


def clean_lines(docs_df: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text``, a ``kept`` flag and the underlying metrics to each document.

    Text is split on line feeds, and blank lines are preserved. A line is removed by the first rule it violates:

    - navigation: it is a delimited list of short entries, or a standalone menu entry.
    - boilerplate: it is a short notice, is mostly uppercase, or most of its words repeat the previous word.
    - punctuation: less than half of it is complete sentences, or it has too many punctuation marks and symbols.

    ``n_<rule>_lines`` count the removed lines; ``lost_share`` is their fraction of the characters in non-blank lines.
    Metrics on the original text are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of earlier
    lines) and ``n_repeat_words`` (words in a repeated 5-gram). ``base_failed`` flags too few words or too many repeats.
    A document is kept unless it fails that check or exceeds ``max_loss``; null and empty documents are not kept.

    Rows are evaluated independently, including duplicates. Columns of ``docs_df`` with these names are overwritten.
    """
    metrics_df = with_struct_fields(
        docs_df,
        F.expr(bind_once("whole", "nvl(string(text), '')", _text_metrics_expr(rules))),
    )
    failed_expr = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    kept_expr = f"NOT ({failed_expr}) AND lost_share <= {rules.max_loss}"
    return metrics_df.withColumns(
        {"base_failed": F.expr(failed_expr), "kept": F.expr(kept_expr)}
    )


def _text_metrics_expr(rules: LineRules) -> str:
    """Build a SQL struct expression with the metrics and cleaned text for the input bound to ``whole``."""

    def count_chars(lines: str) -> str:
        return f"length(array_join({lines}.line, ''))"

    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(whole, {_SYMBOL_PATTERN})",
        "n_dup_lines": "size(worded) - size(array_distinct(worded.line))",
        "n_repeat_words": _repeated_word_count_expr("words"),
        **{
            f"n_{name}_lines": f"size(filter(worded, it -> it.fault = '{name}'))"
            for name in _violation_conditions(rules)
        },
    }
    removed_ratio = f"{count_chars('filter(worded, it -> it.fault IS NOT NULL)')} / greatest({count_chars('worded')}, 1)"
    fields = [
        *(f"bigint({count}) AS {name}" for name, count in counts.items()),
        f"{removed_ratio} AS lost_share",
        r"array_join(filter(judged, it -> it.fault IS NULL OR it.blank).line, '\n') AS clean_text",
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in _violation_conditions(rules).items()
    )
    line_struct = f"named_struct('line', line, 'blank', line NOT RLIKE {WORD_PATTERN}, 'fault', CASE {when_clauses} END)"
    metrics_expr = bind_once(
        "worded", "filter(judged, it -> NOT it.blank)", f"struct({', '.join(fields)})"
    )
    metrics_expr = bind_once(
        "judged", rf"transform(split(whole, '\n'), line -> {line_struct})", metrics_expr
    )
    return bind_once(
        "words", f"regexp_extract_all(whole, {WORD_PATTERN}, 0)", metrics_expr
    )


def _violation_conditions(rules: LineRules) -> dict[str, str]:
    """Map each rule name to a SQL predicate that is true when ``line`` violates it."""

    def matches(pattern: str) -> str:
        return f"line RLIKE {string_literal(pattern)}"

    def count_matches(pattern: str) -> str:
        return f"regexp_count(' ' || line || ' ', {string_literal(pattern)})"

    def exceeds_ratio(pattern: str, max_ratio: float) -> str:
        return f"{count_matches(pattern)} - 3 > {max_ratio}D * length(line)"

    separator_count = count_matches(f" [{_MENU_SEPARATORS}] ")
    repeat_count = count_matches(r" (\S++)(?= \1 )")
    sentence_pattern = string_literal(
        f"(?s)^.*[{_SENTENCE_TERMINATORS}][{_CLOSING_PUNCTUATION}]*+(?:{_WHITESPACE_PATTERN}++|\\z)"
    )
    conditions = {
        "navigation": [
            f"{separator_count} >= 2 AND 4 * {separator_count} >= regexp_count(line, {WORD_PATTERN})",
            matches(
                rf"(?iu)^\P{{L}}*+{_alternation_pattern(rules.menu_entries)}\P{{L}}*+$"
            ),
        ],
        "boilerplate": [
            f"length(line) <= {rules.max_notice_length} AND {matches(f'(?iu){_alternation_pattern(rules.notices)}')}",
            exceeds_ratio(r"\p{Lu}", rules.max_capitals),
            f"{repeat_count} >= 3 AND 2 * {repeat_count} > regexp_count(line, {WORD_PATTERN})",
        ],
        "punctuation": [
            f"2 * length(regexp_extract(line, {sentence_pattern}, 0)) < length(line)",
            exceeds_ratio(r"[\p{P}\p{S}]", rules.max_marks),
        ],
    }
    return {
        name: " OR ".join(f"({clause})" for clause in clauses)
        for name, clauses in conditions.items()
    }


def _alternation_pattern(phrases: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _repeated_word_count_expr(words: str) -> str:
    """Build SQL to count words in repeated n-grams. Sorting makes duplicates adjacent, avoiding pairwise comparison."""
    ngram = f"concat_ws(' ', slice({words}, at, {_REPETITION_WINDOW_SIZE}))"
    ngrams = f"transform(sequence(1, size({words}) - {_REPETITION_WINDOW_SIZE - 1}), at -> {ngram})"
    sorted_ngrams = "sort_array(transform(windows, (phrase, at) -> named_struct('phrase', phrase, 'at', at)))"
    is_duplicate = "it.phrase = get(ranked, at - 1).phrase OR it.phrase = get(ranked, at + 1).phrase"
    span_lengths = f"transform(starts, (start, at) -> least(get(starts, at + 1) - start, {_REPETITION_WINDOW_SIZE}))"
    count_expr = f"aggregate({span_lengths}, 0, (total, reach) -> total + reach)"
    count_expr = bind_once(
        "ranked",
        sorted_ngrams,
        bind_once(
            "starts",
            f"sort_array(filter(ranked, (it, at) -> {is_duplicate}).at)",
            count_expr,
        ),
    )
    guarded_expr = bind_once(
        "windows",
        ngrams,
        f"if(size(array_distinct(windows)) = size(windows), 0, {count_expr})",
    )
    return f"if(size({words}) <= {_REPETITION_WINDOW_SIZE}, 0, {guarded_expr})"
