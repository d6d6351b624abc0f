"""Classify URLs using explicit rules and path templates learned from labelled URLs.

Each host has a tree of path segments. Numbers and ids within segments become placeholders. Branches
that are rare, or whose bad-page rate is not significantly different from the median of their
siblings, are merged into the wildcard ``*`` along with their subtrees. A URL's *template* is the
node where its path ends, such as ``/shop/*/{n}.html``. A template's *purity* is its bad-page rate,
smoothed towards the host's rate, which is in turn smoothed towards the global rate.

The tree is built one level per pass with aggregations and joins, so no task has to hold all of a
host's URLs.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    length,
    lit,
    median,
    regexp_extract,
    regexp_replace,
    repeat,
    size,
    split,
    sqrt,
    struct,
    translate,
    trim,
    when,
)

from tallymart.llm.model_files import load_arrays, save_arrays
from tallymart.operators.joins import join_summary
from tallymart.session import apply_defaults, materialize

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Hashes and UUIDs: 16 to 128 hexadecimal digits and hyphens that are not part of a longer word.
_ID_PATTERN = r"(?<![0-9A-Za-z])[0-9A-Fa-f][0-9A-Fa-f-]{15,127}+(?![A-Za-z])"
# Scripts, styles, comments and tags.
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"
_BRANCH_KEYS = ["host", "template", "segment"]


class Rule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTree:
    """A fitted tree: the non-wildcard branches per level, and the purity of templates and hosts."""

    levels: list[DataFrame]
    templates: DataFrame
    hosts: DataFrame
    max_depth: int

    def save(self, path: str) -> None:
        """Save the tree to a new directory, so later crawls can filter URLs before fetching."""
        for level, literal_branches in enumerate(self.levels):
            literal_branches.write.parquet(f"{path}/level_{level}")
        self.templates.write.parquet(f"{path}/templates")
        self.hosts.write.parquet(f"{path}/hosts")
        save_arrays(
            self.hosts.sparkSession,
            path,
            depth=len(self.levels),
            max_depth=self.max_depth,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TemplateTree:
        metadata = load_arrays(spark, path)
        names = [
            *(f"level_{level}" for level in range(metadata["depth"])),
            "templates",
            "hosts",
        ]
        *levels, templates, hosts = (
            spark.read.parquet(f"{path}/{name}") for name in names
        )
        return cls(levels, templates, hosts, int(metadata["max_depth"]))


def fit_template_tree(
    labelled_df: DataFrame,
    is_bad: Column,
    url_col: str = "url",
    min_branch_size: int = 5,
    z_score: float = 3.0,
    smoothing: float = 2.0,
    max_depth: int = 6,
) -> TemplateTree:
    """Learn path templates from labelled URLs. Rows where ``is_bad`` is null are unlabelled.

    A branch keeps its segment if it has at least ``min_branch_size`` labelled URLs, and either is
    at least ``z_score`` standard errors from the median sibling or has no sibling to merge with.
    ``smoothing`` is the prior's pseudo-count, in pages. The tree has at most ``max_depth`` levels,
    so the remainder of a deeper path becomes one final segment, kept or merged like any other.

    Duplicate rows each count. Without labelled rows the tree is empty and blocks nothing.
    """
    apply_defaults(labelled_df.sparkSession)
    host, path = host_and_path(col(url_col))
    pages = labelled_df.select(host, _path_segments(path, max_depth), is_bad).toDF(
        "host", "segments", "bad"
    )
    patterns = pages.groupBy("host", "segments").agg(
        count("bad").alias("pages"), count_if("bad").alias("bad")
    )
    patterns = materialize(patterns.withColumn("template", lit(""))).filter("pages > 0")
    depth, total_pages, total_bad = patterns.agg(
        F.max(size("segments")), *_page_count_aggregates()
    ).first()

    levels = []
    for level in range(depth or 0):
        level_df = patterns.withColumn("segment", get("segments", level)).dropna(
            subset="segment"
        )
        branches = level_df.groupBy(*_BRANCH_KEYS).agg(*_page_count_aggregates())
        levels.append(
            materialize(_significant_branches(branches, min_branch_size, z_score))
        )
        patterns = materialize(_extend_templates(patterns, levels[-1], level))

    def compute_purity(prior: Column) -> Column:
        return (col("bad") + smoothing * prior) / (col("pages") + smoothing)

    hosts = patterns.groupBy("host").agg(*_page_count_aggregates())
    global_bad_rate = lit(total_bad / total_pages if total_pages else 0.0)
    hosts = hosts.select("host", compute_purity(global_bad_rate).alias("host_purity"))
    templates = join_summary(
        patterns.groupBy("host", "template").agg(*_page_count_aggregates()),
        hosts,
        ["host"],
    )
    templates = templates.select(
        "host", "template", compute_purity(col("host_purity")).alias("purity")
    )
    return TemplateTree(levels, templates, hosts, max_depth)


def judge_urls(
    df: DataFrame,
    tree: TemplateTree,
    rules: Iterable[Rule] = (),
    url_col: str = "url",
    block_threshold: float = 0.75,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL
    is blocked when its purity is at least ``block_threshold``. An unseen template falls back to its
    host's purity. An unseen host has null purity and is allowed. A URL that is null or lacks
    ``://`` gets an empty host and path, and is classified like any other URL with that host.

    Existing columns with those names are overwritten and all others preserved. Every row gets a
    verdict, including duplicates. Empty input gives empty output.
    """
    apply_defaults(df.sparkSession)
    host, path = host_and_path(col(url_col))
    urls = df.select(struct("*"), host, path, _path_segments(path, tree.max_depth))
    urls = urls.toDF("row", "host", "path", "segments")
    patterns = (
        urls.select("host", "segments").distinct().withColumn("template", lit(""))
    )
    for level, literal_branches in enumerate(tree.levels):
        patterns = _extend_templates(patterns, literal_branches, level)
    wildcard_suffix = repeat(lit("/*"), size("segments") - len(tree.levels))
    patterns = patterns.withColumn("template", concat("template", wildcard_suffix))
    patterns = join_summary(patterns, tree.templates, ["host", "template"], "left")
    patterns = join_summary(patterns, tree.hosts, ["host"], "left")

    rule = _longest_matching_rule(col("host"), col("path"), rules)
    purity = coalesce("purity", "host_purity")
    predicted_verdict = when(purity >= block_threshold, BLOCK).otherwise(ALLOW)
    output_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": rule["name"],
        "template": when(col("template") == "", "/").otherwise(col("template")),
        "purity": purity,
        "verdict": coalesce(rule["verdict"], predicted_verdict),
    }
    passthrough_columns = {
        name: col("row")[name] for name in df.drop(*output_columns).columns
    }
    scored_df = join_summary(urls, patterns, ["host", "segments"])
    return scored_df.select(
        [
            column.alias(name)
            for name, column in (passthrough_columns | output_columns).items()
        ]
    )


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first ``://``, and the path up to ``?`` or ``#``."""
    text = coalesce(url.cast("string"), lit(""))
    host, path = (
        regexp_extract(text, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def is_junk_page(html: Column, min_prose_ratio: float = 0.8) -> Column:
    """Label a fetched page as bad if its visible text is empty or its prose ratio is too low.

    Letters and whitespace count as prose. Null HTML gives a null label.
    """
    visible_text = trim(
        regexp_replace(regexp_replace(html, _MARKUP_PATTERN, " "), r"&#?\w{1,8};", "&")
    )
    prose_length = length(regexp_replace(visible_text, r"[^\p{L}\p{M}\s]+", ""))
    return prose_length <= min_prose_ratio * length(visible_text)


def _path_segments(path: Column, max_depth: int) -> Column:
    normalized_path = regexp_replace(
        regexp_replace(path, _ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    segments = array_remove(split(normalized_path, "/"), "")
    tail = array_join(F.slice(segments, max_depth, size(segments)), "/")
    capped_segments = array_append(F.slice(segments, 1, max_depth - 1), tail)
    return when(size(segments) > max_depth, capped_segments).otherwise(segments)


def _page_count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("pages", "bad")]


def _significant_branches(
    branches: DataFrame, min_branch_size: int, z_score: float
) -> DataFrame:
    """Return the branches that are not merged into their parent's wildcard."""
    parent_keys = _BRANCH_KEYS[:-1]
    pages = col("pages")
    bad_rate = col("bad") / col("pages")
    # Rounding limits the median aggregate to 101 distinct values, regardless of sibling count.
    medians_df = branches.groupBy(*parent_keys).agg(
        median(F.round(bad_rate, 2)).alias("typical")
    )
    # Laplace smoothing keeps the standard error nonzero when the median rate is 0 or 1.
    expected_rate = (col("typical") * pages + 1) / (pages + 2)
    is_significant = F.abs(bad_rate - col("typical")) >= z_score * sqrt(
        expected_rate * (1 - expected_rate) / pages
    )
    branch_stats = join_summary(branches, medians_df, parent_keys)
    merge_counts = branch_stats.groupBy(*parent_keys).agg(
        count_if((pages < min_branch_size) | ~is_significant).alias("merging")
    )
    frequent_branches = join_summary(
        branch_stats.filter(pages >= min_branch_size), merge_counts, parent_keys
    )
    return frequent_branches.filter(is_significant | (col("merging") == 1)).select(
        *_BRANCH_KEYS
    )


def _extend_templates(
    patterns: DataFrame, literal_branches: DataFrame, level: int
) -> DataFrame:
    """Append the segment at ``level`` to ``template``, or ``*`` if not in ``literal_branches``."""
    level_df = patterns.withColumn("segment", get("segments", level))
    joined_df = level_df.join(
        literal_branches.withColumn("literal", col("segment")), _BRANCH_KEYS, "left"
    )
    next_segment = when(isnotnull("segment"), coalesce("literal", lit("*")))
    return joined_df.withColumn(
        "template", concat_ws("/", "template", next_segment)
    ).select(patterns.columns)


def _longest_matching_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    def priority(rule: Rule) -> tuple:
        return -len(rule.host + rule.path), rule.verdict != BLOCK, rule

    def match_rule(rule: Rule) -> Column:
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        rule_struct = struct(name.alias("name"), verdict.alias("verdict"))
        return when(host_matches & path.startswith(rule.path), rule_struct)

    no_match = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, sorted(rules, key=priority)), no_match)
