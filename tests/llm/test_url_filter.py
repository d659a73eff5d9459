import random

import numpy as np
import pytest

from tallyhouse.llm.host_ranks import compute_host_ranks
from tallyhouse.llm.jobs import URL_RULES, link_graph_url_filter
from tallyhouse.llm.url_filter import filter_urls, build_host_edges
from tallyhouse.operators.rows import create_literal_df
from tests.llm.corpus import PAGE_SCHEMA, query_expected_rows, table
from tests.support import collect_multiset, to_multiset


def rule_table(spark, rules):
    return create_literal_df(
        spark, rules, dict.fromkeys(("host", "path", "verdict"), "string")
    )


def make_links_html(*hosts: str) -> str:
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_ranks_match_personalized_pagerank_on_forward_and_reversed_graphs(spark):
    rng = random.Random(1)
    edges = sorted({(rng.randrange(12), rng.randrange(3, 15)) for _ in range(30)})
    seeds = [(0, 2.0, 0.0), (1, 1.0, 0.0), (14, 0.0, 1.0)]
    actual = compute_host_ranks(
        create_literal_df(spark, edges, {"host": "int", "target": "int"}),
        create_literal_df(
            spark, seeds, {"host": "int", "trust": "double", "distrust": "double"}
        ),
        damping=0.4,
        iterations=12,
    ).collect()

    adjacency = np.zeros((15, 15))
    adjacency[tuple(zip(*edges))] = 1
    for column, graph in ((1, adjacency), (2, adjacency.T)):
        restart, ranks = np.zeros(15), np.zeros(15)
        restart[[seed[0] for seed in seeds]] = [seed[column] for seed in seeds]
        transitions = np.array(
            [
                row / row.sum()
                for row in np.where(graph.any(axis=1, keepdims=True), graph, restart)
            ]
        )
        ranks[[row.host for row in actual]] = [row[column] for row in actual]
        expected = np.linalg.solve(
            np.eye(15) - 0.4 * transitions.T, 0.6 * restart / restart.sum()
        )
        assert ranks == pytest.approx(expected, abs=1e-4)


def test_builds_edges_from_links_and_domain_hierarchy(spark):
    html = (
        make_links_html("B.org", "b.org", "a.b.site.org")
        + "<a href=/own><A\nHREF=//c.org?x><img href='//d.org'>"
    )
    pages = [
        (1, "http://a.b.site.org/", html),
        (2, None, html),
        (3, "x://10.0.0.1", None),
    ]
    edges_df = build_host_edges(table(spark, pages, PAGE_SCHEMA))
    parent_edges = [("a.b.site.org", "b.site.org"), ("b.site.org", "site.org")]
    link_edges = [("a.b.site.org", "b.org"), ("a.b.site.org", "c.org")]
    assert collect_multiset(edges_df) == to_multiset(
        [*link_edges, *parent_edges, *(edge[::-1] for edge in parent_edges)]
    )


def test_hosts_without_rules_are_classified_by_link_graph(spark):
    html_by_host = {
        "good.test": make_links_html("reporter.test"),
        "spam.test": make_links_html("victim.test"),
        "scam.test": "",
        "farm.test": make_links_html("spam.test"),
        "reporter.test": make_links_html("scam.test"),
        "victim.test": "",
        "alone.test": None,
    }
    pages = table(
        spark,
        [
            (n, f"http://{host}/", html)
            for n, (host, html) in enumerate(html_by_host.items())
        ],
        PAGE_SCHEMA,
    )
    rules = rule_table(
        spark,
        [
            ("good.test", "/", "allow"),
            ("spam.test", "/", "block"),
            ("scam.test", None, "block"),
        ],
    )
    actual = filter_urls(pages, rules, iterations=3).collect()
    assert {row.host for row in actual if row.verdict == "block"} == {
        "spam.test",
        "scam.test",
        "farm.test",
    }


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "HTTP://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/"),
        ("http://example.net?to=http://a.org/fr/", "example.net", "", None),
        ("http://É.org/fr/" + "x" * 50_000, "É.org", "/fr/" + "x" * 50_000, "org/fr/"),
        ("://" + "a." * 5_000 + "net/", "a." * 5_000 + "net", "/", "net/"),
        ("example.net/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    pages = table(spark, [(None, url) for url, *_ in cases], PAGE_SCHEMA)
    rows = filter_urls(pages, rule_table(spark, URL_RULES), iterations=1).collect()
    assert to_multiset((row.host, row.path, row.rule) for row in rows) == to_multiset(
        case[1:] for case in cases
    )
    assert {row.verdict for row in rows if not row.host} == {"allow"}


def test_empty_tables_return_no_verdicts(spark):
    assert (
        filter_urls(
            table(spark, [], PAGE_SCHEMA), rule_table(spark, []), iterations=1
        ).collect()
        == []
    )


def test_job_matches_reference_query_for_rule_based_verdicts(spark, sample_dir):
    rows = link_graph_url_filter(spark, sample_dir).collect()
    assert to_multiset(
        (*row[:4], row.rule and row.verdict) for row in rows
    ) == query_expected_rows(sample_dir, "ruled_urls")
    assert {row.verdict for row in rows} == {"allow", "block"}
