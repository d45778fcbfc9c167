"""Tests for URL rules and their propagation through redirects. All URLs and pages are synthetic."""

from __future__ import annotations

import pytest

from ledgerdock.limits import MAX_BROADCAST_ROWS
from ledgerdock.llm.url_filter import UrlRule, classify_urls, create_rule_table
from tests.llm.corpus import collect_sorted
from tests.support import to_multiset, frame

PAGE_COLUMNS = {"page_id": "bigint", "url": "string", "html": "string"}
RULES = [
    UrlRule("allow", "good.test", "/"),
    UrlRule("block", "good.test", "/spam"),
    UrlRule("block", "BAD.test", ""),
    UrlRule("allow", "a.bad.test", "/"),
    UrlRule("block", "bad.test", "/ab"),
]


def judged(spark, pages, redirects=None):
    pages_df = frame(
        spark, PAGE_COLUMNS, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    redirects_df = (
        None
        if redirects is None
        else frame(spark, {"url": "string", "location": "string"}, redirects)
    )
    return collect_sorted(
        classify_urls(pages_df, create_rule_table(spark, RULES), redirects_df),
        "page_id",
    )


def make_canonical_link_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_longest_matching_rule_applies_and_allow_wins_ties(spark):
    expected = {
        "https://WWW.Good.test/A?x=/spam#y": (
            "www.good.test",
            "/A",
            "good.test/",
            "allow",
        ),
        "http://good.test/spammer": (
            "good.test",
            "/spammer",
            "good.test/spam",
            "block",
        ),
        "http://good.test?to=http://bad.test/": ("good.test", "", None, "allow"),
        "http://notbad.test/": ("notbad.test", "/", None, "allow"),
        "ftp://Ä.x.y.bad.test#/a": ("Ä.x.y.bad.test", "", "bad.test", "block"),
        "http://a.bad.test/abc": ("a.bad.test", "/abc", "a.bad.test/", "allow"),
        "bad.test/a": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = judged(spark, [(url, None) for url in expected])
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == list(expected.values())


def test_targets_are_extracted_from_html_variants_and_resolved_against_page_url(spark):
    expected = {
        make_canonical_link_html(
            "HTTPS://A.test/x?utm_source=feed&amp;id=1#top"
        ): "a.test/x?id=1",
        "<LINK HREF='//b.test' REL=canonical />": "b.test/",
        '<meta content="0; URL=/c" http-equiv="Refresh">': "{}/c",
        make_canonical_link_html("../../.././d/../e?q=../1"): "{}/e?q=../1",
        make_canonical_link_html("f"): "{}/y/f",
        make_canonical_link_html("?a=1"): "{}/y/z?a=1",
        make_canonical_link_html("#top")
        + make_canonical_link_html("mailto:someone@a.test")
        + make_canonical_link_html(""): "{}/y/z?b=1",
        f"<!-- {make_canonical_link_html('/a')} --><script>'{make_canonical_link_html('/b')}'</script><link rel=icon href=/c>": "{}/y/z?b=1",
    }
    rows = judged(
        spark,
        [(f"http://site{i}.test/y/z?b=1", html) for i, html in enumerate(expected)],
    )
    assert [row["alias_class"] for row in rows] == [
        url_template.format(f"site{i}.test")
        for i, url_template in enumerate(expected.values())
    ]


@pytest.mark.parametrize(
    "broadcast_limit", ["100000", "0"], ids=["small graph", "large graph"]
)
def test_block_propagates_to_all_aliases_unless_one_is_allowed(
    spark, settings, broadcast_limit
):
    settings({MAX_BROADCAST_ROWS.name: broadcast_limit})
    redirect_chain = [(f"http://hop.test/{hop}", f"/{hop + 1}") for hop in range(12)]
    redirects = [
        *redirect_chain,
        ("http://hop.test/12", "http://bad.test/uncrawled"),
        (None, "http://bad.test"),
        ("x", None),
    ]
    expected = [
        ("https://hop.test/0#start", None, "block", "alias"),
        *[
            (
                f"http://mirror{i}.test/",
                make_canonical_link_html("http://hop.test/3"),
                "block",
                "alias",
            )
            for i in range(200)
        ],
        ("http://good.test/story", None, "allow", "rule"),
        (
            "http://bad.test/stolen",
            make_canonical_link_html("http://good.test/story"),
            "block",
            "rule",
        ),
        (
            "http://short.test/1",
            make_canonical_link_html("http://bad.test/stolen"),
            "allow",
            "alias",
        ),
        ("http://loop.test/a", make_canonical_link_html("b"), "allow", "default"),
        ("http://loop.test/b", make_canonical_link_html("a"), "allow", "default"),
        (None, make_canonical_link_html("http://bad.test/"), "allow", "default"),
    ]
    rows = judged(spark, [page[:2] for page in expected], redirects)
    assert [(row["verdict"], row["reason"]) for row in rows] == [
        page[2:] for page in expected
    ]


def test_preserves_duplicate_rows_and_ignores_extra_columns(spark):
    pages_df = frame(
        spark, PAGE_COLUMNS, [(None, "http://bad.test/", "<" * 100_000)] * 2
    )
    pages_df = pages_df.selectExpr("*", "1 AS host", "2 AS rule")
    assert to_multiset(
        classify_urls(pages_df, create_rule_table(spark, RULES)).select(
            "page_id", "verdict"
        )
    ) == {(None, "block"): 2}
    assert to_multiset(
        classify_urls(pages_df, create_rule_table(spark, [])).select("verdict")
    ) == {("allow",): 2}
    assert judged(spark, []) == []
