"""URL filtering with allow and block rules, where blocks propagate to the aliases of a blocked URL.

Redirects and canonical links indicate that two URLs refer to the same page. The connected components of those edges
are the alias classes. Only DataFrame operations are used, and the pages' HTML is read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.functions.sql import (
    named_columns,
    empty_dataframe,
    string_literal_list,
    string_literal,
)
from ledgerdock.llm.columns import bind_once
from ledgerdock.operators.components import connected_components
from ledgerdock.operators.lookup import lookup_join
from ledgerdock.scratch import Materialized, materialize

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER = r"^(utm_\w+|gclid|fbclid)(=|$)"

# Comments and scripts are matched only so that their contents are skipped.
_HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL_TARGET = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_TARGET = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""


class UrlRule(NamedTuple):
    """An allow or block rule that matches a path prefix on a host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def create_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Build the rules DataFrame for `classify_urls` from a short list of rules."""
    if rows := ", ".join(f"struct({string_literal_list(rule)})" for rule in rules):
        return (
            spark.range(0, 1, numPartitions=1)
            .selectExpr(f"inline(array({rows}))")
            .toDF(*UrlRule._fields)
        )
    return empty_dataframe(spark, dict.fromkeys(UrlRule._fields, "string"))


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``reason`` and ``alias_class`` for each page.

    The longest rule matching a page's own URL applies, and allow takes precedence on ties. A page with no matching
    rule is blocked if a rule blocks one of its aliases and no rule allows any, whether or not the aliases were
    crawled. All other pages are allowed. ``reason`` is ``rule``, ``alias`` or ``default``. An alias class is
    identified by its smallest normalized URL.

    URLs are compared ignoring scheme, fragment and tracking parameters. A URL that is null or lacks ``://`` has an
    empty host and path and no aliases. Returns one row per input row and reads only the columns listed below.

    Args:
        pages: ``page_id``, ``url`` and ``html``. Canonical links and meta refresh tags in the HTML define aliases.
        rules: Any number of rows with the fields of a `UrlRule`. A null path matches every path.
        redirects: The ``url`` and ``location`` of redirects encountered by the crawler.
    """
    url_records = pages.selectExpr(
        "true AS crawled",
        "page_id",
        "string(url) AS url",
        f"{_extract_alias_targets('html')} AS targets",
    )
    if redirects is not None:
        redirect_records = redirects.selectExpr(
            "false AS crawled", "NULL AS page_id", "url", "array(location) AS targets"
        )
        url_records = url_records.unionByName(redirect_records)
    url_refs = materialize(_explode_url_references(url_records))
    refs_with_rules = lookup_join(
        url_refs.rows, _match_best_rules(url_refs.rows, rules), ["mention"]
    )

    components = materialize(
        connected_components(url_refs.rows.selectExpr("address AS a", "alias_of AS b"))
    )
    refs_with_class = lookup_join(
        refs_with_rules,
        components.select("string(node) AS address", "string(lowest) AS lowest"),
        ["address"],
    )
    refs_with_class = materialize(
        refs_with_class.selectExpr("*", "nvl(lowest, address) AS alias_class").drop(
            "alias_of", "lowest"
        )
    )
    verdicts_by_class = refs_with_class.rows.filter("verdict IS NOT NULL").groupBy(
        "alias_class"
    )
    inherited_verdicts = materialize(
        verdicts_by_class.agg(
            *named_columns(inherited="if(bool_or(verdict = 'allow'), 'allow', 'block')")
        )
    )
    return lookup_join(
        refs_with_class.rows.filter("is_page"), inherited_verdicts, ["alias_class"]
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(verdict, inherited, 'allow') AS verdict",
        "CASE WHEN rule IS NOT NULL THEN 'rule' WHEN inherited IS NOT NULL THEN 'alias' ELSE 'default' END AS reason",
        "alias_class",
    )


def _explode_url_references(url_records: DataFrame) -> DataFrame:
    """Return a row with a unique ID for each URL and target. A target's ``alias_of`` is its normalized source URL."""
    resolved_targets = f"transform(targets, target -> {_resolve_url('target', 'url')})"
    urls = url_records.selectExpr(
        "*", f"posexplode(concat(array(url), {resolved_targets})) AS (place, mentioned)"
    )
    return urls.select(
        *named_columns(
            mention="monotonically_increasing_id()",
            is_page="crawled AND place = 0",
            page_id="page_id",
            host=_extract_host("mentioned"),
            path=_extract_group("mentioned", _URL_PARTS, 2),
            address=_normalize_url("mentioned"),
            alias_of=f"if(place > 0, {_normalize_url('url')}, NULL)",
        )
    )


def _match_best_rules(url_refs: DataFrame, rules: DataFrame) -> Materialized:
    """Return the best ``rule`` and its ``verdict`` for each matched URL reference, by an equi-join on host suffixes."""
    valid_rules = rules.filter("verdict IN ('allow', 'block') AND host != ''")
    rule_table = materialize(
        valid_rules.select(
            *named_columns(
                ending=_lower("host"), rule_path="nvl(path, '')", verdict="verdict"
            )
        ),
        depth="nvl(max(size(split(ending, '[.]'))), 1)",
    )
    host_suffixes = f"transform(sequence(1, {rule_table.measures['depth']}), labels -> substring_index(host, '.', -labels))"
    candidates = url_refs.selectExpr(
        "mention", "path", f"explode(array_distinct({host_suffixes})) AS ending"
    )
    matches = lookup_join(
        candidates, rule_table, ["ending"], "inner", "startswith(path, rule_path)"
    )
    matched_rules = matches.selectExpr(
        "mention",
        "ending || rule_path AS rule",
        "verdict",
        "length(ending) AS host_length",
    )
    best_rule = (
        "max(struct(length(rule), verdict = 'allow', host_length, rule, verdict))"
    )
    return materialize(
        matched_rules.groupBy("mention")
        .agg(*named_columns(best=best_rule))
        .select("mention", "best.rule", "best.verdict")
    )


def _extract_alias_targets(html: str) -> str:
    """Build SQL that extracts the unresolved target URLs of a page's canonical links and meta refresh tags."""
    tags = f"array_remove(regexp_extract_all(nvl(string({html}), ''), {string_literal(_HEAD_TAGS)}, 1), '')"
    target = f"{_extract_group('tag', _CANONICAL_TARGET)} || {_extract_group('tag', _REFRESH_TARGET)}"
    return f"array_distinct(array_remove(transform({tags}, tag -> replace({target}, '&amp;', '&')), ''))"


def _resolve_url(target: str, base: str) -> str:
    """Build SQL that resolves a link target to an absolute URL, or null for an empty, fragment-only or non-web link."""
    path = _extract_group(base, _URL_PARTS, 2)
    base_dir = f"if({path} = '', '/', {_extract_group(path, '(?s)^(.*/)')})"
    absolute_path = f"CASE left({target}, 1) WHEN '/' THEN '' WHEN '?' THEN {path} ELSE {base_dir} END || {target}"
    dot_cases = "CASE name WHEN '.' THEN names WHEN '..' THEN slice(names, 1, greatest(size(names) - 1, 1))"
    segments = f"split({_extract_group('rooted', '^([^?#]*)')}, '/')"
    resolved_segments = f"aggregate({segments}, CAST(array() AS array<string>), (names, name) -> {dot_cases} ELSE names || array(name) END)"
    resolved_path = bind_once(
        "rooted",
        absolute_path,
        f"array_join({resolved_segments}, '/') || {_extract_group('rooted', '(?s)([?#].*)')}",
    )
    return f"""CASE
        WHEN {target} RLIKE '^[A-Za-z][A-Za-z0-9+.-]*://' THEN {target}
        WHEN {target} RLIKE '^([A-Za-z][A-Za-z0-9+.-]*:|#|$)' OR {target} IS NULL THEN NULL
        WHEN startswith({target}, '//') THEN 'http:' || {target}
        ELSE 'http://' || {_extract_host(base)} || {resolved_path}
    END"""


def _normalize_url(url: str) -> str:
    """Build SQL that normalizes a URL, dropping its scheme, fragment and tracking parameters; null without a host."""
    params = f"split({_extract_group(url, _URL_PARTS, 3)}, '&')"
    filtered_params = f"filter({params}, pair -> pair != '' AND pair NOT RLIKE {string_literal(_TRACKING_PARAMETER)})"
    path = _extract_group(url, _URL_PARTS, 2)
    query = f"nullif(array_join({filtered_params}, '&'), '')"
    return f"nullif({_extract_host(url)}, '') || concat_ws('?', nvl(nullif({path}, ''), '/'), {query})"


def _extract_host(url: str) -> str:
    return _lower(_extract_group(url, _URL_PARTS))


def _lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _extract_group(text: str, pattern: str, group: int = 1) -> str:
    return f"regexp_extract(nvl({text}, ''), {string_literal(pattern)}, {group})"
