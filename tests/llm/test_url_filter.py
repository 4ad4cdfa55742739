"""Test URL rules against hand-written cases, and trust propagation against the exact solution. All hosts are fake."""

import numpy as np
import pytest

from cambist.llm.queries import URL_RULES
from cambist.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    extract_host_links,
    classify_pages,
    propagate_trust,
)
from tests.llm.corpora import with_conflicting_columns
from tests.rows import get_physical_plan, collect_sorted_rows

URL_CASES = {
    "https://Sub.EXAMPLE.org/es/1?x#y": (
        "sub.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/19": ("example.org", "/en/19", "example.org/en/1", BLOCK),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://plain.org?next=http://a.com/de/": ("plain.org", "", None, ALLOW),
    "ftp://com/de/\nx": ("com", "/de/\nx", "com/de/", BLOCK),
    "http://É.com:80/de/": ("É.com:80", "/de/", None, ALLOW),
    "example.org/es/": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def make_links_html(*hosts):
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(page_id, url, None) for page_id, url in enumerate(URL_CASES)] + [
        (None, None, "<p>" * 300_000)
    ] * 2
    classified_df = classify_pages(
        with_conflicting_columns(
            make_pages_df(spark, rows), "host", "rule", "verdict", "trust"
        ),
        URL_RULES,
    )
    expected = [(None, *URL_CASES[None])] * 2 + [
        (page_id, *outcome) for page_id, outcome in enumerate(URL_CASES.values())
    ]
    assert (
        collect_sorted_rows(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    assert not any(
        operator in get_physical_plan(classified_df)
        for operator in ("EvalPython", "InPandas", "InArrow")
    )
    assert classify_pages(make_pages_df(spark, []), []).collect() == []


def test_extracts_only_distinct_cross_host_links(spark):
    html = (
        make_links_html("B.net", "b.net", "a.net")
        + "<A HREF=//c.net><a href='/local'><img src='http://d.net'>"
    )
    links = extract_host_links(
        make_pages_df(
            spark,
            [(1, "http://a.net/", html), (2, "http://a.net/2", html), (3, None, html)],
        )
    )
    assert collect_sorted_rows(links) == [("a.net", "b.net"), ("a.net", "c.net")]


def test_distrust_propagates_backward_and_trust_forward(spark):
    link_graph = {
        "good": ["news"],
        "news": ["bad"],
        "farm": ["bad"],
        "feeder": ["farm"],
        "bad": ["victim"],
        "victim": [],
    }
    rows = [
        (page_id, f"http://{host}/", make_links_html(*targets))
        for page_id, (host, targets) in enumerate(link_graph.items())
    ]
    classified_df = classify_pages(
        make_pages_df(spark, rows), [Rule(ALLOW, "good"), Rule(BLOCK, "bad")]
    )
    assert collect_sorted_rows(classified_df.where(f"verdict = '{BLOCK}'"), "host") == [
        ("bad",),
        ("farm",),
        ("feeder",),
    ]


def test_scores_match_exact_pagerank_on_graph_with_cycles_and_hub(spark):
    rng = np.random.default_rng(0)
    num_hosts = 90
    damping = 0.3
    adjacency = rng.random((num_hosts, num_hosts)) < 0.03
    adjacency[:, 0], seeds = True, rng.random((num_hosts, 2)) * (
        rng.random((num_hosts, 2)) < 0.2
    )
    np.fill_diagonal(adjacency, False)
    hosts = [(f"{n:02}", *seed) for n, seed in enumerate(seeds.tolist())]
    scores = propagate_trust(
        spark.createDataFrame(hosts, ["host", "trust", "distrust"]),
        spark.createDataFrame(
            [(f"{a:02}", f"{b:02}") for a, b in np.argwhere(adjacency)],
            ["source", "target"],
        ),
        damping,
        tolerance=1e-4,
    )
    scores_by_host = {row.host: row for row in scores.collect()}
    for column, links in enumerate([adjacency, adjacency.T], 1):
        transition_matrix = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
        expected = (1 - damping) * np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T, seeds[:, column - 1]
        )
        assert [
            scores_by_host.get(f"{n:02}", (n, 0, 0))[column] for n in range(num_hosts)
        ] == pytest.approx(expected, abs=2e-4)
