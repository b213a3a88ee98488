"""Tests for URL rules and verdict propagation to aliases. All hosts and pages are synthetic."""

import re

import pytest

from tallyfit.llm import queries
from tallyfit.llm.url_filter import classify_urls
from tallyfit.sources.tables import create_small_dataframe
from tests.llm.corpus import LONG_TEXT, pages
from tests.support import assert_rows_equal, read_rows


def _create_rules_df(spark, rules=queries.URL_RULES):
    return create_small_dataframe(
        spark, rules, "verdict string, host string, path string"
    )


def _match_reference_rule(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (rule_host + path_prefix, verdict)
        for verdict, rule_host, path_prefix in queries.URL_RULES
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_classifies_crawl_by_longest_matching_rule(spark, tables):
    expected = [
        (page["page_id"], *_match_reference_rule(page["url"]))
        for page in read_rows(tables, "pages")
    ]
    assert {row[-1] for row in expected} == {"allow", "block"}
    assert_rows_equal(
        queries.url_verdicts(spark, tables).drop("reason", "alias_group"), expected
    )


def test_handles_edge_case_urls_and_rows(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "HTTP://WWW.Example.COM/en/a?x=/#y",
        "http://example.com/EN/",
        "http://notexample.com/en/",
        "http://example.com:80/en/",
        "http://É.net/es/?u=http://b.com/",
        "http://a.net#/es/",
        f"http://{'a.' * 20_000}example.com/en/{'b' * 100_000}\n",
    ]
    rows = [(i, url, None) for i, url in enumerate(urls)]
    rows += [(None, urls[5], LONG_TEXT), (None, urls[5], "<link " * 50_000), rows[9]]
    classified_df = classify_urls(pages(spark, rows), _create_rules_df(spark)).drop(
        "reason", "alias_group"
    )
    assert_rows_equal(
        classified_df,
        [(page_id, *_match_reference_rule(url)) for page_id, url, _ in rows],
    )


def test_verdicts_propagate_to_aliases_and_explicit_allow_takes_precedence(spark):
    def make_canonical_link(target):
        return f'<LINK href="{target}" rel=canonical>'

    meta_refresh = "<meta http-equiv='Refresh' content='0; URL=../first'>"
    blocked_link = make_canonical_link("http://bad.test/")
    cases = [
        ("http://bad.test/", None, "block", "rule"),
        (
            "http://a.test/first",
            LONG_TEXT + make_canonical_link("//bad.test/unseen"),
            "block",
            "alias",
        ),
        ("https://a.test/x/second#top", meta_refresh, "block", "alias"),
        ("http://a.test/first?utm_source=feed", "", "block", "alias"),
        ("http://a.test/first?page=2", "", "allow", "default"),
        ("http://short.test/1", "", "block", "alias"),
        (
            "http://b.test/",
            f"<!--{blocked_link}--><script>'{blocked_link}'</script>",
            "allow",
            "default",
        ),
        (
            "http://b.test/broken",
            make_canonical_link("http://[oops"),
            "allow",
            "default",
        ),
        (
            "http://bad.test/scraped",
            make_canonical_link("http://good.test/"),
            "block",
            "rule",
        ),
        (
            "http://mirror.test/",
            make_canonical_link("http://bad.test/scraped"),
            "allow",
            "alias",
        ),
        ("http://good.test/", "", "allow", "rule"),
        ("http://tie.test/", "", "allow", "rule"),
        (None, blocked_link, "allow", "default"),
    ]
    rules = [
        ("block", "BAD.test", None),
        ("allow", "good.test", "/"),
        ("block", None, "/"),
    ]
    rules += [
        ("block", "tie.test", "/"),
        ("allow", "tie.test", "/"),
        (None, "b.test", "/"),
    ]
    redirects = [
        ("http://short.test/1", "/2"),
        ("http://short.test/2", "http://bad.test/"),
        (None, "/"),
    ]
    classified_df = classify_urls(
        pages(spark, [(i, *case[:2]) for i, case in enumerate(cases)]),
        _create_rules_df(spark, rules),
        create_small_dataframe(spark, redirects, "url string, target string"),
    )
    expected = [(i, *case[2:]) for i, case in enumerate(cases)]
    assert_rows_equal(classified_df.select("page_id", "verdict", "reason"), expected)


def test_handles_empty_pages_and_rules(spark):
    assert classify_urls(pages(spark, []), _create_rules_df(spark, [])).collect() == []


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="'deny'"):
        classify_urls(
            pages(spark, []), _create_rules_df(spark, [("deny", "a.test", "/")])
        )
