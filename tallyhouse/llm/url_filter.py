"""Allow or block pages by URL rules, falling back to the host's link graph scores when no rule matches.

The rules also seed the scores: a host's initial trust and distrust are proportional to the fraction of its pages
that the rules allow and block. Everything runs in the JVM, and only hosts and their links are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from tallyhouse.llm.decisions import broadcast_if_small
from tallyhouse.llm.expressions import ascii_lower, find_matches, null_to_empty
from tallyhouse.llm.host_ranks import compute_host_ranks
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

LINK_PATTERN = r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?(?:https?:)?//[^/?#"'\s<>]+"""
MAX_DNS_LABELS = 127


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    threshold: float = 1.0,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, matched `rule` (or null), `verdict`, `trust` and `distrust`.

    `rules` has the columns `host`, `path` and `verdict` (`allow` or `block`). A rule matches pages on its host or any
    subdomain whose path starts with the rule's path. The longest rule takes precedence, with ties broken by the
    longer host and then in favor of `block`. If no rule matches, a page is blocked when its host's distrust exceeds
    its trust by more than `threshold`. Both scores are scaled so that a uniform distribution gives each crawled
    host a score of 1.

    A URL that is null or lacks `://` has an empty host and path, is not scored, and is allowed. A null `html` has no
    links. Duplicate rows each get a verdict.
    """
    pages_with_rules = materialize(
        _with_rules(pages.select("page_id", *split_url(col("url"))), rules)
    )
    seed_aggs = expr("avg(int(verdict <=> 'allow')) AS trust"), expr(
        "avg(int(verdict <=> 'block')) AS distrust"
    )
    seeds, metrics = materialize_with_metrics(
        pages_with_rules.filter("host <> ''").groupBy("host").agg(*seed_aggs),
        hosts="count(*)",
    )
    ranks = compute_host_ranks(
        materialize(build_host_edges(pages)),
        seeds,
        damping=damping,
        iterations=iterations,
    )

    # Round away differences caused by floating-point summation order, so that results are reproducible.
    scaled_scores = {
        name: F.round(coalesce(name, lit(0.0)) * metrics["hosts"], 9)
        for name in ("trust", "distrust")
    }
    scored_pages = lookup(
        pages_with_rules, broadcast_if_small(ranks, "2 * octet_length(host)"), "host"
    ).withColumns(scaled_scores)
    graph_verdict = when(col("distrust") - col("trust") > threshold, "block").otherwise(
        "allow"
    )
    return scored_pages.withColumn("verdict", coalesce("verdict", graph_verdict))


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the lowercased `host` (from the first `://` to the next `/`, `?` or `#`) and the `path` after it."""
    host, path = (
        regexp_extract(null_to_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Build distinct (`host`, `target`) edges from hyperlinks, plus bidirectional domain-subdomain edges.

    Subdomain edges propagate scores between hosts with the same owner, even if their pages only have internal links.
    """
    host, _ = split_url(col("url"))
    targets = array_distinct(
        transform(
            find_matches("html", LINK_PATTERN),
            lambda link: substring_index(link, "//", -1),
        )
    )
    links = pages.select(host, explode(targets).alias("target")).withColumn(
        "target", ascii_lower(col("target"))
    )

    hostnames = pages.select(host).distinct().filter(col("host").rlike("[a-z]$"))
    subdomains = hostnames.select(
        explode(_domain_suffixes(col("host"))).alias("host")
    ).filter(col("host").like("%.%.%"))
    parent_edges = subdomains.selectExpr(
        "host", "substring(host, instr(host, '.') + 1) AS target"
    )
    edges = links.union(parent_edges).union(parent_edges.select("target", "host"))
    return edges.filter("host <> '' AND host <> target").distinct()


def _domain_suffixes(host: Column) -> Column:
    """Return the host and all of its parent domains, up to the DNS limit on the number of labels."""
    label_count = least(regexp_count(host, lit(r"\.")) + 1, lit(MAX_DNS_LABELS))
    return transform(
        sequence(lit(1), label_count),
        lambda n: call_function("substring_index", host, lit("."), -n),
    )


def _with_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching `rule` and its `verdict`. Rules are matched once per host, so their table can be large."""
    domain = ascii_lower(col("host"))
    prefix = null_to_empty("path")
    precedence = length(domain) + length(prefix), length(domain), col("verdict")
    entry = struct(
        *precedence, prefix.alias("prefix"), concat(domain, prefix).alias("rule")
    )
    valid_rules = rules.filter("host <> '' AND verdict IN ('allow', 'block')")
    rule_entries = valid_rules.select(domain.alias("domain"), entry.alias("entry"))

    domains = (
        pages.select("host")
        .distinct()
        .withColumn("domain", explode(_domain_suffixes(col("host"))))
    )
    sorted_entries = sort_array(collect_set("entry"), asc=False).alias("entries")
    candidates = (
        domains.join(rule_entries, "domain").groupBy("host").agg(sorted_entries)
    )
    rules_by_host = broadcast_if_small(candidates, "2 * length(to_json(struct(*)))")
    best_match = get(
        F.filter(
            "entries", lambda candidate: col("path").startswith(candidate["prefix"])
        ),
        0,
    )
    return (
        lookup(pages, rules_by_host, "host")
        .withColumn("best", best_match)
        .select(*pages.columns, "best.rule", "best.verdict")
    )
