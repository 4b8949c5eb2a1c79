import random
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from forkcast.llm import jobs
from forkcast.llm.components import connected_components
from forkcast.llm.url_filter import alias_edges, filter_urls, create_rule_table
from forkcast.llm.urls import resolve_url
from tests.llm.support import table, with_clashing_columns
from tests.support import physical_plan, rows

PAGE_SCHEMA = "page_id long, url string, html string"


def run_url_filter(spark, pages, redirects=(), rules=jobs.URL_RULES):
    df = with_clashing_columns(
        table(
            spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGE_SCHEMA
        )
    )
    edges = alias_edges(df).union(
        table(spark, list(redirects), "source string, target string")
    )
    return (
        filter_urls(df, create_rule_table(spark, rules), edges)
        .orderBy("page_id")
        .collect()
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.COM/en/1?x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://x.www.example.com/en/2": (
            "x.www.example.com",
            "/en/2",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/3": ("notexample.com", "/en/3", "com/", "allow"),
        "https://example.com/EN/4": ("example.com", "/EN/4", "com/", "allow"),
        "https://example.com?/en/": ("example.com", "", None, "allow"),
        "ftp://net/es/a\nb": ("net", "/es/a\nb", "net/es/", "block"),
        "http://É.example.net:80/fr/": ("É.example.net:80", "/fr/", None, "allow"),
        "a://example.org/b://example.net/fr/": (
            "example.org",
            "/b://example.net/fr/",
            None,
            "allow",
        ),
        f"http://{'a.' * 20_000}net/fr/": (
            "a." * 20_000 + "net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        "example.net/es/5": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    results = run_url_filter(spark, [(url, None) for url in [*expected, *expected]])
    assert [(row.host, row.path, row.rule, row.verdict) for row in results] == 2 * list(
        expected.values()
    )
    assert results[0].node == results[0]["a.b"] == "extra"


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    blocked_url = "http://example.net/es/1"
    pages = [
        (blocked_url, ""),
        ("http://example.org/a", f'<LINK href="{blocked_url}#top" REL="canonical">'),
        (
            "http://example.org/x/y/b",
            "<meta content='0; URL=../../a' http-equiv=refresh>",
        ),
        ("http://www.example.org/a/?utm_source=feed", None),
        ("http://example.org/far", "<p>" * 100_000),
        (
            "http://example.org/uncrawled-target",
            "<link rel=canonical href=//example.net/fr/2>",
        ),
        ("http://www.example.com/en/1", f"<link rel=canonical href={blocked_url}>"),
        (
            "http://example.org/c",
            f'<!-- <link rel="canonical" href="{blocked_url}"> --><a href="{blocked_url}">',
        ),
        ("http://example.org/a?page=2", '<link rel="canonical" href="">'),
        (None, f'<link rel="canonical" href="{blocked_url}">'),
    ]
    hops = [
        "http://example.org/far",
        *(f"http://example.org/hop/{n}" for n in range(6)),
        "https://example.org/x/y/b",
    ]
    results = run_url_filter(
        spark, pages, [*zip(hops, hops[1:]), (None, blocked_url), (hops[3], hops[0])]
    )
    assert [row.verdict for row in results] == ["block"] * 6 + ["allow"] * 4
    assert [row.blocked_alias for row in results] == [
        None,
        *[blocked_url] * 4,
        "http://example.net/fr/2",
        *[None] * 4,
    ]


def test_allow_rule_wins_ties_and_empty_input_returns_no_rows(spark):
    rules = [("block", "org", "/"), ("allow", "org", "/")]
    assert (
        run_url_filter(spark, [("http://example.org/", "")], rules=rules)[0].verdict
        == "allow"
    )
    assert run_url_filter(spark, [], rules=[]) == []


@pytest.mark.parametrize("base", ["http://example.org/a/b/c?q", "http://example.org"])
def test_resolve_url_matches_urljoin(spark, base):
    links = [
        "d",
        "./d",
        "../d",
        "../../../d",
        "/d?e",
        "?e",
        "//example.net/d",
        "https://example.net/",
    ]
    resolved = (
        spark.range(1)
        .select(*(resolve_url(F.lit(link), F.lit(base)) for link in links))
        .first()
    )
    assert list(resolved) == [urljoin(base, link) for link in links]


def test_connected_components_match_union_find(spark, as_if_large):
    rng = random.Random(1)
    path = [(n, n + 1) for n in range(40)]
    star = [(100, n) for n in range(101, 400)]
    edges = [
        *path,
        *star,
        *((rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)),
    ]
    groups = {}
    for a, b in edges:
        merged = groups.get(a, frozenset([a])) | groups.get(b, frozenset([b]))
        groups.update(dict.fromkeys(merged, merged))
    components_df = connected_components(
        table(spark, [*edges, *path, (7, None), (999, 999)], "x long, y long")
    )
    components = (
        components_df.groupBy("component").agg(F.collect_list("node")).collect()
    )
    expected = sorted(sorted(group) for group in set(groups.values()) if len(group) > 1)
    assert sorted(sorted(nodes) for _, nodes in components) == expected


def test_job_classifies_every_page_without_python_udfs(spark, data_dir):
    verdicts = jobs.url_verdicts(spark, data_dir)
    assert rows(verdicts.select("page_id")) == rows(
        jobs.read_corpus_table(spark, data_dir, "pages").select("page_id")
    )
    assert not any(
        keyword in physical_plan(verdicts)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
