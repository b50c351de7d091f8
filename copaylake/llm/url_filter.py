"""Classify URLs with explicit rules, falling back to host link graph scores when no rule matches.

Trust propagates from trusted seed hosts along links, as in TrustRank (Gyöngyi et al., 2004). Distrust propagates
from blocked seeds along reversed links, since linking to spam is a stronger signal than being linked
from it (Krishnan and Raj, 2006). Both are personalised PageRanks, computed in the same joins.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copaylake.llm.columns import with_struct_fields, with_lookup
from copaylake.operators.joins import skew_join
from copaylake.sources.scratch import IterationCheckpointer, materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that mark a host as a blocked seed: adult content, gambling, pharmacy spam and abuse.
BLOCKED_HOST_WORDS = (
    "adult",
    "porn",
    "xxx",
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "spam",
    "phishing",
    "warez",
)

# A score this close to its threshold is treated as a tie and triggers no further iterations.
_TIE_TOLERANCE = 1e-9

_HREF_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    edges: DataFrame | None = None,
    max_distrust: float = 0.25,
    damping: float = 0.85,
) -> DataFrame:
    """Add the ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``, and its host's ``trust`` and ``distrust``.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked
    when its host is a blocked seed or the host's distrust exceeds both ``max_distrust`` and its trust.

    ``seeds`` (host, verdict) defaults to :func:`derive_seed_hosts`, and ``edges`` (src, dst) to
    :func:`extract_host_edges` on the pages' ``html``. Rules are inlined in the query plan, so pass
    long host lists as seeds. A null or malformed URL has an empty host, is excluded from the graph
    and is allowed. Null HTML yields no links. Duplicate rows get the same verdict.
    """
    urls = with_struct_fields(
        pages, F.struct(url_host("url").alias("host"), url_path("url").alias("path"))
    )
    pages_with_rules = with_struct_fields(urls, _match_longest_rule(rules))
    seeds = derive_seed_hosts(pages_with_rules) if seeds is None else seeds
    scores = propagate_trust(
        extract_host_edges(pages) if edges is None else edges,
        seeds,
        damping,
        max_distrust=max_distrust,
    )

    def build_verdict_struct(host_scores: Column) -> Column:
        trust, distrust = (
            F.coalesce(host_scores[name], F.lit(0.0)) for name in ("trust", "distrust")
        )
        should_block = host_scores["is_blocked_seed"] | _is_distrusted(
            trust, distrust, max_distrust
        )
        verdict = F.coalesce("verdict", F.when(should_block, BLOCK).otherwise(ALLOW))
        return F.struct(
            verdict.alias("verdict"), trust.alias("trust"), distrust.alias("distrust")
        )

    return with_lookup(
        pages_with_rules,
        F.col("host"),
        scores.withColumnRenamed("host", "key"),
        build_verdict_struct,
    )


def extract_host_edges(pages: DataFrame) -> DataFrame:
    """Return an edge from each page's host (``src``) to every host (``dst``) linked in its anchor tags."""
    linked_host = F.explode(
        F.array_distinct(F.regexp_extract_all("html", F.lit(_HREF_HOST_PATTERN), 1))
    )
    edges = pages.select(url_host("url").alias("src"), linked_host.alias("dst"))
    return edges.filter(F.col("src") != "").withColumn(
        "dst", _ascii_lower(F.col("dst"))
    )


def derive_seed_hosts(
    pages_with_rules: DataFrame, blocked_words: Sequence[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Derive seed hosts from each page's ``host`` and the ``verdict`` of its matching rule, if any.

    A host is blocked if rules block most of its pages or its name has a token in ``blocked_words``.
    Otherwise, it is trusted if rules allow more of its pages than they block.
    """
    allowed_cnt, blocked_cnt = (
        F.count_if(F.col("verdict") == verdict) for verdict in (ALLOW, BLOCK)
    )
    has_blocked_word = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(blocked_words)).cast("array<string>")
    )
    verdict = F.when(has_blocked_word | (2 * blocked_cnt > F.count("*")), BLOCK).when(
        allowed_cnt > blocked_cnt, ALLOW
    )
    return pages_with_rules.groupBy("host").agg(verdict.alias("verdict")).dropna()


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    max_distrust: float | None = None,
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``is_blocked_seed`` for every ``host`` reached from a seed.

    Each seed starts with a mass of 1. In each iteration, a host splits ``damping`` times the mass it just
    received among its neighbours. A host's score is the total mass received: its personalised PageRank,
    scaled so that thresholds are independent of graph size. Edges are deduplicated, and self-loops and
    nulls are ignored.

    Iteration stops once the remaining iterations would add less than ``tolerance`` to the scores in total,
    regardless of the number of seeds. If ``max_distrust`` is set, it continues until that residual
    cannot change a verdict either.

    For high-degree hosts, incoming mass is partially aggregated before the shuffle, and adaptive query
    execution splits skewed partitions of outgoing edges.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("The damping must lie in [0, 1) and the tolerance above 0")
    transitions = materialize(_compute_transition_weights(edges), "host-flows")
    checkpointer = IterationCheckpointer("host-scores")
    seed_signals = (
        seeds.select("host", F.col("verdict").alias("signal")).dropna().distinct()
    )
    scores = checkpointer.store(
        seed_signals.withColumns(
            {name: F.lit(1.0) for name in ("seed", "score", "received")}
        )
    )
    while _needs_more_iterations(scores, damping, tolerance, max_distrust):
        active_edges = transitions.join(
            scores.filter(F.col("received") > 0), ["host", "signal"]
        )
        contribution = F.col("received") * F.col("share") * damping
        messages = active_edges.select(
            "neighbour", "signal", F.lit(0.0), contribution, contribution
        )
        combined = scores.withColumn("received", F.lit(0.0)).union(messages)
        sum_exprs = (F.sum(name).alias(name) for name in ("seed", "score", "received"))
        scores = checkpointer.store(combined.groupBy("host", "signal").agg(*sum_exprs))
    return _aggregate_scores_by_host(scores)


def _aggregate_scores_by_host(scores: DataFrame) -> DataFrame:
    def sum_for_signal(column: str, signal: str) -> Column:
        return F.sum(F.when(F.col("signal") == signal, F.col(column)).otherwise(0.0))

    return scores.groupBy("host").agg(
        sum_for_signal("score", ALLOW).alias("trust"),
        sum_for_signal("score", BLOCK).alias("distrust"),
        (sum_for_signal("seed", BLOCK) > 0).alias("is_blocked_seed"),
    )


def _compute_transition_weights(edges: DataFrame) -> DataFrame:
    """Compute the transition weight (``share``) from each ``host`` to each ``neighbour``, per ``signal``."""
    distinct_edges = (
        edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    )
    directions = F.stack(
        F.lit(2),
        F.col("src"),
        F.lit(ALLOW),
        F.col("dst"),
        F.col("dst"),
        F.lit(BLOCK),
        F.col("src"),
    )
    transitions = materialize(distinct_edges, "host-edges").select(
        directions.alias("host", "signal", "neighbour")
    )
    weights = transitions.groupBy("host", "signal").agg(
        (1 / F.count("*")).alias("share")
    )
    return skew_join(transitions, weights, ["host", "signal"])


def _needs_more_iterations(
    scores: DataFrame, damping: float, tolerance: float, max_distrust: float | None
) -> bool:
    deltas = dict(scores.groupBy("signal").sum("received").collect())
    # Each iteration propagates at most ``damping`` times the previous mass, so a geometric series bounds the residual.
    trust_bound, distrust_bound = (
        deltas.get(signal, 0.0) * damping / (1 - damping) for signal in (ALLOW, BLOCK)
    )
    max_residual = max(trust_bound, distrust_bound)
    if max_residual >= tolerance:
        return True
    if max_distrust is None or max_residual < _TIE_TOLERANCE:
        return False
    # Hosts not yet reached have no row in ``scores`` but could still exceed the threshold.
    if distrust_bound > max_distrust:
        return True
    worst_case = _is_distrusted(
        F.col("trust"), F.col("distrust") + distrust_bound, max_distrust
    )
    best_case = _is_distrusted(
        F.col("trust") + trust_bound, F.col("distrust"), max_distrust
    )
    return (
        not _aggregate_scores_by_host(scores)
        .filter(~F.col("is_blocked_seed") & (worst_case != best_case))
        .isEmpty()
    )


def _is_distrusted(trust: Column, distrust: Column, max_distrust: float) -> Column:
    return distrust > F.greatest(trust, F.lit(max_distrust))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def build_result(name: str | None, verdict: str | None) -> Column:
        return F.struct(
            F.lit(name).cast("string").alias("rule"),
            F.lit(verdict).cast("string").alias("verdict"),
        )

    def matches_rule(rule: Rule) -> Column:
        return F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    matches = (
        F.when(matches_rule(rule), build_result(rule.host + rule.path, rule.verdict))
        for rule in sorted_rules
    )
    return F.coalesce(*matches, build_result(None, None))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
