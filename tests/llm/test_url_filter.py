from itertools import pairwise
from random import Random

import numpy as np
import pytest

from copaylake.llm.queries import URL_RULES, url_verdicts
from copaylake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    extract_host_edges,
    classify_urls,
    propagate_trust,
)
from tests.llm.support import (
    assert_input_columns_preserved,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "url string, html string"


def make_html_links(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def test_parses_host_and_path_and_matches_rules(spark):
    expected = {
        "https://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://planet/": ("planet", "/", None, ALLOW),
        "http://b.net?q=/": ("b.net", "", None, ALLOW),
        "http://c.example.com/de/#top": (
            "c.example.com",
            "/de/",
            "example.com/de/",
            BLOCK,
        ),
        "x://É.org/fr/a://b": ("É.org", "/fr/a://b", "org/fr/", ALLOW),
        "http://user@d.net:80/": ("user@d.net:80", "/", None, ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = table(spark, PAGES_SCHEMA, [(url, None) for url in expected] * 2)
    rows = classify_urls(
        with_conflicting_columns(pages_df, "host", "verdict"), URL_RULES
    ).collect()
    assert len(rows) == 2 * len(expected)
    assert all(
        (row.host, row.path, row.rule, row.verdict) == expected[row.url] for row in rows
    )
    assert_input_columns_preserved(rows)


def test_trust_propagates_forward_and_distrust_backward_along_links(spark):
    pages = [
        ("http://bad.test/", make_html_links("victim.test")),
        ("http://good.test/", make_html_links("forum.test")),
        ("http://farm.test/", make_html_links("bad.test", "bad.test", "farm.test")),
        ("http://feeder.test/", "x" * 1_000_000 + make_html_links("farm.test")),
        ("http://forum.test/", make_html_links("bad.test")),
        ("http://victim.test/", ""),
        ("http://best-casino.test/", ""),
        ("http://tie.test/", ""),
    ]
    rules = [
        Rule(BLOCK, "bad.test"),
        Rule(ALLOW, "good.test"),
        Rule(ALLOW, "tie.test"),
        Rule(BLOCK, "tie.test"),
    ]
    rows_by_host = {
        row.host.removesuffix(".test"): row
        for row in classify_urls(table(spark, PAGES_SCHEMA, pages), rules).collect()
    }
    assert {host for host, row in rows_by_host.items() if row.verdict == ALLOW} == {
        "good",
        "forum",
        "victim",
    }
    assert rows_by_host["feeder"].distrust == pytest.approx(0.85 / 2 * 0.85)
    assert (
        rows_by_host["forum"].trust,
        rows_by_host["forum"].distrust,
    ) == pytest.approx((0.85, 0.85 / 2))


def test_isolated_seeds_do_not_affect_link_chain_verdicts(spark):
    hosts = ["bad.net", "farm.test", "feeder.test", "fan.test"]
    chain_pages = [
        (f"http://{src}/", make_html_links(dst)) for dst, src in pairwise(hosts)
    ] + [("http://bad.net/", "")]
    for seed_cnt in (0, 1000):
        pages_df = table(
            spark,
            PAGES_SCHEMA,
            chain_pages + [(f"http://lone{n}.net/", "") for n in range(seed_cnt)],
        )
        rows_by_host = {
            row.host: row for row in classify_urls(pages_df, URL_RULES).collect()
        }
        assert [rows_by_host[host].distrust for host in hosts] == pytest.approx(
            [0.85**hops for hops in range(4)]
        )
        assert all(rows_by_host[host].verdict == BLOCK for host in hosts)


def test_blocks_host_just_above_distrust_threshold(spark):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [
            ("http://bad.net/", make_html_links("ring.test")),
            ("http://ring.test/", make_html_links("bad.net")),
        ],
    )
    damping = 0.2
    converged_distrust = damping / (1 - damping**2)
    rows = classify_urls(
        pages_df, URL_RULES, max_distrust=converged_distrust - 1e-4, damping=damping
    ).collect()
    assert [row.verdict for row in rows] == [BLOCK, BLOCK]


def test_scores_match_exact_pagerank_solution(spark):
    rng, host_cnt, damping = Random(1), 30, 0.3
    edges = [
        (rng.randrange(host_cnt), rng.choice((0, rng.randrange(host_cnt))))
        for _ in range(150)
    ]
    adjacency = np.zeros((host_cnt, host_cnt))
    adjacency[tuple(zip(*edges, strict=True))] = 1
    np.fill_diagonal(adjacency, 0)

    def solve_pagerank(matrix: np.ndarray, seeds: list[int]) -> np.ndarray:
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(host_cnt) - damping * transition_matrix.T,
            np.isin(np.arange(host_cnt), seeds),
        )

    edges_df = table(
        spark,
        "src string, dst string",
        [(str(src), str(dst)) for src, dst in edges] + [(None, "1")],
    )
    seeds_df = table(
        spark,
        "host string, verdict string",
        [("1", ALLOW), ("2", ALLOW), ("0", BLOCK), (None, BLOCK)],
    )
    actual = np.zeros((2, host_cnt))
    for row in propagate_trust(edges_df, seeds_df, damping, tolerance=0.001).collect():
        actual[:, int(row.host)] = row.trust, row.distrust
    assert actual == pytest.approx(
        np.array([solve_pagerank(adjacency, [1, 2]), solve_pagerank(adjacency.T, [0])]),
        abs=0.001,
    )


def test_extracts_edges_only_from_anchors_with_a_host(spark):
    html = """<A class=x HREF='HTTP://One.test/a'> <a href=//two.test> <a href="/local"> <link href="http://no.test">"""
    edges_df = extract_host_edges(
        table(spark, PAGES_SCHEMA, [("http://from.test/", html), (None, html)])
    )
    assert sorted(map(tuple, edges_df.collect())) == [
        ("from.test", "one.test"),
        ("from.test", "two.test"),
    ]


def test_empty_pages_and_rules_return_no_rows(spark):
    assert classify_urls(table(spark, PAGES_SCHEMA, []), []).collect() == []


def test_every_page_gets_a_verdict(spark, small_dir):
    rows = url_verdicts(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    assert {row.verdict for row in rows} == {ALLOW, BLOCK}
