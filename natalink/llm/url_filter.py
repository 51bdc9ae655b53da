"""Classify URLs with explicit rules, falling back to a tree of path templates learned per host.

The tree is built one level at a time from a host's distinct path shapes (paths with numbers and
IDs replaced by placeholders). Under each node, a segment becomes a wildcard if it is rare or its
bad-label rate does not differ significantly from its siblings'; the subtrees of such segments are
merged. A template is blocked if its purity (smoothed bad-label rate) is high.

Each level uses a few aggregations and salted joins, so no single task has to hold an entire host.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalink.llm.frames import salted_join, column, stored, text_or_empty
from natalink.runtime.scratch import release_materialized

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_COUNTS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching the prefix ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for generalising paths into templates and blocking them.

    The last of ``depth`` levels covers the remainder of the path. A segment is rare if it has fewer
    than ``min_urls`` URLs. It is similar to its siblings if both groups have at least
    ``min_labels`` labels and the absolute two-proportion z-score is at most ``max_z``. Purity is
    smoothed with ``prior_labels`` pseudo-counts at a bad-label rate of ``prior_share``.
    """

    depth: int = 6
    min_urls: int = 5
    min_labels: int = 5
    max_z: float = 2.0
    prior_share: float = 0.2
    prior_labels: float = 5.0
    min_purity: float = 0.7


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    key: str = "page_id",
    url: str = "url",
    label: str = "is_bad",
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return ``key``, host, path, rule, verdict, template and purity for each input row.

    ``label`` is true for a known bad page, false for a good one, and null if unknown. The longest
    matching rule sets the verdict, with block rules taking precedence on ties. If no rule matches,
    the URL is blocked when its template's purity is at least ``min_purity``.

    The host follows the first ``://`` and is lowercased (ASCII only); the path ends at ``?`` or
    ``#``. Both are empty if the URL is null or lacks ``://``. URLs may have any length. Duplicate
    rows are counted separately, keys may be null, other columns are ignored, and empty input
    returns no rows.
    """
    host, path = (
        F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    urls = pages.select(
        column(key).alias("id"),
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        column(label).cast("boolean").alias("is_bad"),
    )
    shape = F.regexp_replace(
        F.regexp_replace("path", "[0-9a-fA-F-]{16,}", "{id}"), "[0-9]+", "{n}"
    )
    urls = urls.withColumns({"shape": shape, "row": F.monotonically_increasing_id()})
    urls = stored(urls, "urls")
    scored_urls = salted_join(
        urls, _build_url_templates(urls, settings), ["host", "shape"], "row"
    )
    template_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    return scored_urls.withColumn("fitting", _match_longest_rule(rules)).select(
        F.col("id").alias(key),
        "host",
        "path",
        "fitting.rule",
        F.coalesce("fitting.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    match_exprs = [F.lit(None).cast("struct<rule: string, verdict: string>")]
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name)
    ):
        matches_host = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        rule_struct = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        match_exprs.append(
            F.when(matches_host & F.col("path").startswith(rule.path), rule_struct)
        )
    return F.coalesce(*match_exprs)


def _build_url_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute the ``template`` and ``purity`` for each ``host`` and ``shape``."""
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    segments = F.array_remove(F.split("shape", "/"), "")
    shapes = stored(
        shapes.withColumns({"segments": segments, "template": F.lit("")}), "url-shapes"
    )
    max_depth = shapes.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(min(max_depth, settings.depth)):
        previous = shapes
        shapes = stored(_extend_templates(shapes, level, settings), "url-shapes")
        release_materialized(previous)

    prior = settings.prior_labels
    purity = (F.sum("bad") + prior * settings.prior_share) / (F.sum("labelled") + prior)
    leaves = shapes.groupBy("host", "template").agg(purity.alias("purity"))
    return salted_join(shapes, leaves, ["host", "template"], "shape").select(
        "host",
        "shape",
        F.expr("IF(template = '', '/', template) AS template"),
        "purity",
    )


def _extend_templates(
    shapes: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Append the path segment at ``level``, or a wildcard, to each template."""
    node_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    n_segments = F.size("segments") if level == settings.depth - 1 else 1
    shapes = shapes.withColumn(
        "segment", F.array_join(F.slice("segments", level + 1, n_segments), "/")
    )
    active_shapes = shapes.filter("segment != ''")
    branches = active_shapes.groupBy(*branch_keys).agg(
        *(F.sum(name).alias(name) for name in _COUNTS)
    )
    nodes = active_shapes.groupBy(*node_keys).agg(
        *(F.sum(name).alias(f"node_{name}") for name in _COUNTS)
    )

    frequent = salted_join(
        branches.filter(F.col("urls") >= settings.min_urls), nodes, node_keys, "segment"
    )
    literal_branches = frequent.filter(~_is_similar_to_siblings(settings)).select(
        *branch_keys, F.lit(True).alias("own")
    )
    suffix = F.expr(
        "CASE WHEN segment = '' THEN '' WHEN own THEN '/' || segment ELSE '/*' END"
    )
    extended = salted_join(shapes, literal_branches, branch_keys, "shape", "left")
    return extended.withColumn("template", F.concat("template", suffix)).drop(
        "segment", "own"
    )


def _is_similar_to_siblings(settings: TreeSettings) -> Column:
    branch_count = F.col("labelled")
    sibling_count = F.col("node_labelled") - F.col("labelled")
    rate_diff = F.try_divide("bad", branch_count) - F.try_divide(
        F.col("node_bad") - F.col("bad"), sibling_count
    )
    pooled = F.try_divide("node_bad", "node_labelled")
    variance = (
        pooled
        * (1 - pooled)
        * F.try_divide("node_labelled", branch_count.cast("double") * sibling_count)
    )
    has_enough_labels = F.least(branch_count, sibling_count) >= max(
        settings.min_labels, 1
    )
    return has_enough_labels & (rate_diff * rate_diff <= settings.max_z**2 * variance)
