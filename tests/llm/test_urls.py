"""Tests for URL filtering and host reputation. All hosts are fictional."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from fieldwatch.llm import queries, urls
from tests.llm.support import collect_sorted, pages
from tests.support import assert_same_rows, collect_rows, read_stored_rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/1",
    "://",
    "http://example.com",
    "http://example.com?next=/en/",
    "http://com/",
    "http://telecom/",
    "HTTP://WWW.Example.COM/en/a#b?c",
    "http://www.example.com/EN/",
    "http://awww.example.com/en/",
    "http://example.com:80/en/",
    "http://É.net/es/\nx?u=http://b.com/",
]


def reference_url_verdict(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    host_rules = [
        rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
    ]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def make_page_with_links(host, *targets):
    return f"https://{host}/", "".join(
        f'<a href="https://{target}/x">x</a>' for target in targets
    )


def make_seed_hosts_df(spark, trusted=(), blocked=()):
    rows = [(host, True) for host in trusted] + [(host, False) for host in blocked]
    return spark.createDataFrame(rows, "host string, trusted boolean")


def test_longest_matching_rule_takes_precedence(spark, sample_dir):
    page_urls = [
        row["url"] for row in read_stored_rows(sample_dir, "pages")
    ] + EDGE_CASE_URLS
    pages_df = pages(spark, [(url, None) for url in page_urls])
    seeds_df = make_seed_hosts_df(spark, blocked=["TELECOM"])
    classified = collect_sorted(
        urls.classify_pages(pages_df, queries.URL_RULES, seeds_df)
    )
    verdicts = [
        (r["host"], r["path"], r["rule"], r["rule"] and r["verdict"])
        for r in classified
    ]
    assert verdicts == [reference_url_verdict(url) for url in page_urls]
    assert {row["verdict"] for row in classified if row["rule"] is None} == {
        "allow",
        "block",
    }


def test_query_plan_has_no_python_udfs(spark, sample_dir, capsys):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    verdicts_df.explain()
    urls.host_edges(pages(spark, [make_page_with_links("a.org", "b.org")])).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    assert verdicts_df.count() == len(read_stored_rows(sample_dir, "pages"))


def test_host_edges_include_only_followable_external_links(spark):
    html = """
        <A class=x HREF=//Bare.org>1</A> <a href=' http://quoted.org?x'>2</a> <a href="/own">3</a>
        <a href="https://a.org/self">4</a> <a rel="noopener nofollow" href="https://paid.org">5</a>
        <!-- <a href="https://comment.org"> --> <script>"<a href='https://script.org'>"</script>
        <link href="https://style.org"> <a data-href="https://data.org">6</a> <a href="//bare.org">
    """
    rows = [("http://a.org/", html * 2000), (None, html), ("http://b", None)]
    edges_df = urls.host_edges(pages(spark, rows))
    assert_same_rows(
        edges_df, [{"source": "a.org", "target": t} for t in ("bare.org", "quoted.org")]
    )


def test_long_whitespace_in_anchor_does_not_cause_backtracking(spark):
    padding = " " * 300_000
    html = f"<a rel={padding}me href={padding}/own title=//x></a> <a href={padding}//b.org></a>"
    edges_df = urls.host_edges(pages(spark, [("http://a.org/", html)]))
    assert_same_rows(edges_df, [{"source": "a.org", "target": "b.org"}])


def test_blocks_link_farms_of_any_size_and_allows_benign_hosts(spark, tmp_path):
    small_farm = [f"s{n}.org" for n in range(20)]
    large_farm = [f"l{n}.org" for n in range(2000)]
    spam_pages = [
        make_page_with_links("den.org", "victim.org"),
        *(make_page_with_links(host, "den.org") for host in small_farm),
        *(
            make_page_with_links(host, "den.org", large_farm[n - 1], "wiki.org")
            for n, host in enumerate(large_farm)
        ),
        make_page_with_links("feeder.org", small_farm[0]),
        make_page_with_links("onlinecasino.example.org", *large_farm[:3]),
    ]
    benign_pages = [
        make_page_with_links("victim.org"),
        make_page_with_links("ads.university.edu"),
        make_page_with_links("adult-education.example.org"),
        make_page_with_links("college.edu", "adult-education.example.org"),
        make_page_with_links(
            "wiki.org", "den.org", *(f"topic{n}.org" for n in range(30))
        ),
        make_page_with_links("library.org", "watchdog.org"),
        make_page_with_links("watchdog.org", "den.org", "wiki.org"),
        *(make_page_with_links(f"throwaway{n}.com", *small_farm) for n in range(2)),
    ]
    pages(spark, spam_pages + benign_pages).write.parquet(f"{tmp_path}/pages.parquet")
    make_seed_hosts_df(spark, ["library.org"], ["den.org"]).write.parquet(
        f"{tmp_path}/host_seeds.parquet"
    )
    actual = collect_sorted(queries.url_verdicts(spark, str(tmp_path)))
    assert [row["verdict"] for row in actual] == ["block"] * len(spam_pages) + [
        "allow"
    ] * len(benign_pages)


def test_seed_weights_combine_seed_list_and_host_level_rules(spark):
    hostnames = [
        "a.com",
        "b.com",
        "bad.com",
        "x.bad.com",
        "casino.org",
        "x.net",
        "poker.org",
        "",
        None,
    ]
    hosts_df = spark.createDataFrame([(name,) for name in hostnames * 2], "host string")
    rules = [*queries.URL_RULES, urls.Rule("block", "bad.com", "/")]
    seeds_df = make_seed_hosts_df(spark, ["poker.org", "both.org", None], ["Both.org"])
    weights = collect_rows(urls.seed_weights(hosts_df, rules, seeds_df))
    assert {row["host"]: (row["trust"], row["distrust"]) for row in weights} == {
        **dict.fromkeys(["a.com", "b.com"], (urls.RULE_TRUST / 2, 0)),
        **dict.fromkeys(["bad.com", "x.bad.com", "both.org"], (0, 1)),
        "casino.org": (0, urls.NAME_DISTRUST),
        "poker.org": (1, 0),
    }


@pytest.mark.parametrize("damping, links_per_part", [(urls.DAMPING, 1000), (0.5, 2)])
def test_scores_match_exact_pagerank_solution(spark, damping, links_per_part):
    rng, n = random.Random(1), 60
    edges = {tuple(rng.sample(range(n), 2)) for _ in range(120)} | {
        (i, 0) for i in range(1, n)
    }
    edges_df = spark.createDataFrame(
        [(f"h{a}", f"h{b}") for a, b in edges], ["source", "target"]
    )
    seed_scores = {"trust": np.zeros(n), "distrust": np.zeros(n)}
    seed_scores["trust"][[1, 2]], seed_scores["distrust"][[0, 3]] = [1, 0.25], [1, 0.05]
    seeds_df = spark.createDataFrame(
        pa.table({"host": [f"h{i}" for i in range(n)], **seed_scores})
    )
    reputation_df = urls.host_reputation(
        edges_df, seeds_df, damping, 3e-4, links_per_part
    )
    rows_by_host = {row["host"]: row for row in collect_rows(reputation_df)}
    assert [host for host, row in rows_by_host.items() if row["distrust"] >= 1] == [
        "h0"
    ]

    adjacency = np.zeros((n, n))
    adjacency[tuple(zip(*edges))] = 1
    weight_per_link = (
        damping * (1 - seed_scores["distrust"]) / np.maximum(adjacency.sum(axis=1), 1)
    )
    edge_weights = adjacency * weight_per_link[:, None]
    for name, transition in (("trust", edge_weights.T), ("distrust", edge_weights)):
        expected = np.linalg.solve(np.eye(n) - transition, seed_scores[name])
        scores = [rows_by_host.get(f"h{i}", {name: 0})[name] for i in range(n)]
        assert scores == pytest.approx(expected, abs=2e-3)
