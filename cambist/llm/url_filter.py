"""URL filtering with allow/block rules, falling back to reputation propagated over the host link graph.

Pages allowed by a rule make their host a trust seed, and pages blocked by a rule make it a distrust
seed. Trust propagates along links using personalised PageRank, since good hosts link to good hosts.
Distrust propagates in reverse, penalising hosts that link to bad ones. Only built-in functions are used.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from cambist.llm.groups import compute_group_totals, join_group_totals
from cambist.operators.lookup import lookup_join, estimated_bytes_agg
from cambist.session import checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule matching the ``path`` prefix on ``host`` and all of its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def classify_pages(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    damping: float = 0.85,
    tolerance: float = 1e-3,
    min_distrust: float = 0.01,
    distrust_ratio: float = 2.0,
) -> DataFrame:
    """Assign a ``verdict`` to every row of ``pages_df`` (``page_id``, ``url``, ``html``).

    The longest matching ``rule`` applies, with block rules winning ties. If none matches, a page is
    blocked when its host's ``distrust`` is at least ``min_distrust`` and exceeds ``distrust_ratio`` times
    its ``trust``. The result also includes ``page_id``, ``host`` and ``path``; other columns are dropped.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null HTML has no
    links. Duplicate rows and null IDs are classified normally. Empty input yields empty output.
    """
    labeled_df = apply_rules(pages_df.select("page_id", "url"), rules)
    reputations_df = checkpoint(
        propagate_trust(
            _compute_seed_scores(labeled_df),
            extract_host_links(pages_df),
            damping,
            tolerance,
        )
    )
    scored_df = lookup_join(
        labeled_df, reputations_df, ["host"], ["page_id", "path"]
    ).fillna(0.0, ["trust", "distrust"])
    is_distrusted = (col("distrust") >= min_distrust) & (
        col("distrust") > distrust_ratio * col("trust")
    )
    verdict = coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def apply_rules(pages_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host`` and ``path`` from ``url``, plus the longest matching ``rule`` and its ``verdict`` (null if none)."""
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    best_match = coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed_df = pages_df.withColumns(
        {"host": _lower_ascii(_extract_url_part(1)), "path": _extract_url_part(2)}
    )
    return parsed_df.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def extract_host_links(pages_df: DataFrame) -> DataFrame:
    """Return distinct (``source``, ``target``) host edges, excluding self-links; duplicate links add no weight."""
    targets = array_distinct(
        regexp_extract_all(col("html").cast("string"), lit(_LINKED_HOST_PATTERN))
    )
    links_df = pages_df.select(
        _lower_ascii(_extract_url_part(1)).alias("source"),
        explode_outer(targets).alias("target"),
    )
    links_df = links_df.withColumn("target", _lower_ascii(col("target")))
    return links_df.filter(
        (col("source") != "") & (col("source") != col("target"))
    ).distinct()


def propagate_trust(
    seeds_df: DataFrame,
    links_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Propagate seed ``trust`` and ``distrust`` over ``links_df`` and return both for every ``host`` reached.

    In each iteration a host retains ``1 - damping`` of its incoming mass and distributes the rest evenly
    among its neighbours, if any. Iteration stops once no host receives more than ``tolerance``, or at the
    latest when less than that fraction of the seed mass is still propagating.
    """
    transitions_df = _compute_transition_weights(checkpoint(links_df))
    seed_mass_df = seeds_df.unpivot(
        "host", ["trust", "distrust"], "kind", "mass"
    ).filter(col("mass") > 0)
    frontiers = [checkpoint(seed_mass_df)]
    for _ in range(math.ceil(math.log(tolerance, damping))):
        max_mass, size_bytes = (
            frontiers[-1].agg(F.max("mass"), estimated_bytes_agg(frontiers[-1])).first()
        )
        if (max_mass or 0) <= tolerance:
            break
        contributions_df = lookup_join(
            transitions_df,
            frontiers[-1],
            ["host", "kind"],
            ["neighbour"],
            "inner",
            size_bytes,
        )
        incoming_mass = F.sum(damping * col("mass") * col("share")).alias("mass")
        frontiers.append(
            checkpoint(
                contributions_df.groupBy(col("neighbour").alias("host"), "kind").agg(
                    incoming_mass
                )
            )
        )
    score_aggs = [
        F.sum(
            when(col("kind") == kind, (1 - damping) * col("mass")).otherwise(0.0)
        ).alias(kind)
        for kind in ("trust", "distrust")
    ]
    return reduce(DataFrame.unionByName, frontiers).groupBy("host").agg(*score_aggs)


def _compute_seed_scores(labeled_df: DataFrame) -> DataFrame:
    """Compute each host's seed scores as the fractions of its pages allowed and blocked by rules."""
    score_aggs = [
        avg(col("verdict").eqNullSafe(verdict).cast("double")).alias(kind)
        for kind, verdict in (("trust", ALLOW), ("distrust", BLOCK))
    ]
    return labeled_df.groupBy("host").agg(*score_aggs)


def _compute_transition_weights(links_df: DataFrame) -> DataFrame:
    """Compute the transition weight (``share``) from each ``host`` to each ``neighbour``, per ``kind``."""
    edges_df = links_df.selectExpr(
        "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, neighbour)"
    ).withColumn("sender", concat_ws(" ", "kind", "host"))
    with_degree_df = join_group_totals(
        edges_df, compute_group_totals(edges_df, "sender"), "sender", ["neighbour"]
    )
    return checkpoint(
        with_degree_df.select(
            "host", "kind", "neighbour", (1 / col("group_size")).alias("share")
        )
    )


def _extract_url_part(group: int) -> Column:
    return coalesce(
        regexp_extract(col("url").cast("string"), _HOST_AND_PATH_PATTERN, group),
        lit(""),
    )


def _lower_ascii(value: Column) -> Column:
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)
