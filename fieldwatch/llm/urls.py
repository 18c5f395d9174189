"""URL filtering based on allow/block rules and on host reputation in the link graph.

Trust propagates from trusted seeds along links (personalised PageRank). Distrust propagates
backwards from blocked seeds: a host's distrust is the probability that a random walk from it
reaches a blocked seed. That depends only on its outgoing links, so a link farm gains nothing by
growing. Rules take precedence over reputation. All logic uses native DataFrame expressions.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.values import ColumnOrName, typed_literal
from fieldwatch.operators.adjacency import EDGES_PER_PARTITION, LinkLists
from fieldwatch.operators.lookups import skew_join
from fieldwatch.sources.scratch import (
    frees_scratch,
    materialize,
    scratch_table,
    sized_table,
)

DAMPING = 0.85
TOLERANCE = 1e-3
MIN_DISTRUST = 0.2

# Total trust split among all hosts matching an allow rule. An explicitly listed seed gets 1.
RULE_TRUST = 0.5
# Initial distrust of a host whose name suggests gambling, adult content, pills or spam.
NAME_DISTRUST = 0.05
SUSPICIOUS_HOST_PATTERN = r"casino|poker|betting|porn|viagra|malware|phish|\b(ads|adult|bets|pills|spam|xxx)\b"

# Each host has two graph nodes, one for trust and one for distrust, identified by these prefixes.
_TRUST, _DISTRUST = "+", "-"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Comments, scripts and styles are matched too, so that the links inside them are skipped.
_ANCHOR_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1|\z)|a(\s[^<>]*))"
)
_HREF_HOST_PATTERN = r"""(?i)\shref\s*=\s*+["']?\s*(?:https?:)?//([^/?#"'\s]+)"""
_NOFOLLOW_PATTERN = r"""(?i)\srel\s*=\s*+["']?[\w\s]*\b(?:nofollow|sponsored|ugc)\b"""


class Rule(NamedTuple):
    """A rule that matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def extract_host(url: ColumnOrName) -> Column:
    """Extract the text from the first `://` up to `/`, `?` or `#`, with A-Z lower-cased; '' if absent."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit("")))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the text after the host up to `?` or `#`; '' if there is no host."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    seeds: DataFrame | None = None,
    min_distrust: float = MIN_DISTRUST,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust` for each page.

    The longest matching rule applies, with ties going to the first. If no rule matches, a host is
    blocked if it is a blocked seed, or if its distrust is at least `min_distrust` and exceeds its
    trust. A null or malformed URL gets an empty host, is excluded from the graph and is allowed.
    `seeds` lists hosts (`host`, `trusted`) in addition to those `seed_weights` derives from the rules.
    """
    parsed_urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    edges = materialize(host_edges(pages))
    weights = seed_weights(
        parsed_urls.select("host").union(edges.select("target")), rules, seeds
    )
    scored = skew_join(
        parsed_urls, host_reputation(edges, weights), "host", spread_by="page_id"
    )
    scored = scored.fillna(0.0, ["trust", "distrust"]).withColumn(
        "fit", _longest_matching_rule(rules)
    )
    distrust = F.col("distrust")
    is_suspicious = (distrust >= 1) | (distrust >= min_distrust) & (
        distrust > F.col("trust")
    )
    verdict = F.coalesce(
        "fit.verdict", F.when(is_suspicious, "block").otherwise("allow")
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )


def host_edges(pages: DataFrame) -> DataFrame:
    """Return the distinct (`source`, `target`) edges between hosts, excluding nofollow links."""
    anchors = F.regexp_extract_all("html", F.lit(_ANCHOR_PATTERN), 2)
    outlinks = F.filter(
        anchors, lambda anchor: anchor.contains("//") & ~anchor.rlike(_NOFOLLOW_PATTERN)
    )
    targets = F.transform(
        outlinks,
        lambda anchor: _ascii_lower(F.regexp_extract(anchor, _HREF_HOST_PATTERN, 1)),
    )
    return (
        pages.select(
            extract_host("url").alias("source"), F.explode(targets).alias("target")
        )
        .filter("source != '' AND target != '' AND source != target")
        .distinct()
    )


def seed_weights(
    hosts: DataFrame, rules: Sequence[Rule], seeds: DataFrame | None = None
) -> DataFrame:
    """Return the initial `trust` and `distrust` of each `host` for which either is non-zero.

    A host gets distrust 1 if any row of `seeds` marks it as not `trusted`, or if a rule blocks all
    its paths. It gets trust 1 if `seeds` marks it as trusted. A rule that allows all paths splits
    `RULE_TRUST` among its hosts, so registering more subdomains cannot inflate the total trust. A
    suspicious name alone adds far too little distrust to block a host.
    """
    root_urls = (
        hosts.filter("host != ''").select("host", F.lit("/").alias("path")).distinct()
    )
    host_labels = root_urls.select(
        "host", _longest_matching_rule(rules).alias("fit")
    ).select("host", "fit.*")
    if seeds is None:
        host_labels = host_labels.withColumn("trusted", F.lit(None).cast("boolean"))
    else:
        seeds_by_host = seeds.filter("host != ''").groupBy(
            _ascii_lower(F.col("host")).alias("host")
        )
        host_labels = host_labels.join(
            seeds_by_host.agg(F.min("trusted").alias("trusted")), "host", "full"
        )
    rule_names = sorted({rule.host + rule.path for rule in rules})
    host_counts = F.array(
        [F.count_if(F.col("rule") == name) for name in rule_names]
    ).cast("array<long>")
    host_labels = scratch_table(host_labels, sizes=host_counts)
    n_hosts = typed_literal(
        dict(zip(rule_names, host_labels.metrics["sizes"])), "map<string, long>"
    )[F.col("rule")]

    is_trusted = F.col("trusted")
    verdict = F.col("verdict")
    is_blocked = ~is_trusted | (verdict == "block")
    is_suspicious = F.col("host").rlike(SUSPICIOUS_HOST_PATTERN) & is_trusted.isNull()
    trust = (
        F.when(is_blocked, 0)
        .when(is_trusted, 1)
        .when(verdict == "allow", RULE_TRUST / n_hosts)
    )
    distrust = F.when(is_blocked, 1).when(is_suspicious, NAME_DISTRUST)
    weights = host_labels.rows.select("host", trust, distrust).toDF(
        "host", "trust", "distrust"
    )
    return weights.fillna(0.0).filter("trust > 0 OR distrust > 0")


@frees_scratch
def host_reputation(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    links_per_part: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Return `host`, `trust` and `distrust` for every host reached from the `seed_weights`.

    Each outgoing link of a host has weight `damping * (1 - initial distrust) / out-degree`. That
    fraction of the host's trust propagates along the link, and the same fraction of the target's
    distrust propagates back. A score is the total a host receives, so only a blocked seed's
    distrust reaches 1.

    A host pushes its residual once it exceeds `tolerance` (for trust, relative to the average
    host's trust), so each iteration sends only significant updates. Iteration stops when no distrust
    is left to push and at most a `tolerance` fraction of the total trust is, so the number of
    iterations does not grow with the graph. Distrust is then underestimated by at most
    `tolerance * damping / (1 - damping)`.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "the flow ends only with a damping below 1 and a tolerance above 0"
        )
    seeds = scratch_table(seeds, trust=F.sum("trust"))
    degrees = edges.groupBy(F.col("source").alias("host")).agg(
        F.count("*").alias("degree")
    )
    edge_weight = damping * (1 - F.coalesce("distrust", F.lit(0.0))) / F.col("degree")
    source_weights = (
        degrees.join(seeds.rows, "host", "left")
        .select("host", edge_weight)
        .toDF("source", "share")
    )
    source_weights = sized_table(source_weights)
    signed_edges = _explode_trust_and_distrust(
        skew_join(edges, source_weights, "source", spread_by="target"),
        F.struct(
            _signed_node(_TRUST, "source"),
            _signed_node(_TRUST, "target").alias("target"),
            "share",
        ),
        F.struct(
            _signed_node(_DISTRUST, "target"),
            _signed_node(_DISTRUST, "source").alias("target"),
            "share",
        ),
    )
    initial_scores = _explode_trust_and_distrust(
        seeds.rows,
        F.struct(_signed_node(_TRUST, "host"), F.col("trust").alias("amount")),
        F.struct(_signed_node(_DISTRUST, "host"), F.col("distrust").alias("amount")),
    )
    is_trust = F.col("node").startswith(_TRUST)
    total_trust = seeds.metrics["trust"] or 1.0
    avg_trust = min(total_trust / max(source_weights.n_rows, 1), 1.0)
    is_active = F.col("amount") > tolerance * F.when(is_trust, avg_trust).otherwise(1.0)
    scaled_residual = (
        F.col("amount") / tolerance / F.when(is_trust, total_trust).otherwise(1.0)
    )
    adjacency = LinkLists.of(signed_edges.filter("share > 0"), links_per_part)
    amounts = _propagate_scores(
        initial_scores.filter("amount > 0"), adjacency, is_active, scaled_residual
    )
    return amounts.groupBy(F.substr("node", F.lit(2)).alias("host")).agg(
        F.sum(F.when(is_trust, F.col("amount")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(~is_trust, F.col("amount")).otherwise(0.0)).alias("distrust"),
    )


def _propagate_scores(
    initial_scores: DataFrame,
    adjacency: LinkLists,
    is_active: Column,
    scaled_residual: Column,
) -> DataFrame:
    """Propagate scores and return rows whose `amount` sums to the total received by each `node`.

    An inactive node accumulates its residual until it becomes active. Iteration stops when
    `scaled_residual` sums to at most 1 over the active nodes.
    """
    total_residual = F.coalesce(F.sum(F.when(is_active, scaled_residual)), F.lit(0.0))
    pushed = []
    residuals = scratch_table(initial_scores, backlog=total_residual)
    while residuals.metrics["backlog"] > 1:
        pushed.append(residuals.rows.filter(is_active))
        amounts = adjacency.send(pushed[-1]).union(residuals.rows.filter(~is_active))
        totals = amounts.groupBy("node").agg(F.sum("amount").alias("amount"))
        residuals = scratch_table(totals, backlog=total_residual)
    return reduce(DataFrame.union, pushed, residuals.rows)


def _signed_node(sign: str, host: str) -> Column:
    return F.concat(F.lit(sign), host).alias("node")


def _explode_trust_and_distrust(
    df: DataFrame, trust_struct: Column, distrust_struct: Column
) -> DataFrame:
    return df.select(F.inline(F.array(trust_struct, distrust_struct)))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest `rule` matching the `host` and `path` columns, with its `verdict`, or null."""
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{host}")
            & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
