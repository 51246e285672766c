"""URL filtering with allow/block rules and learned path templates, using DataFrame functions.

Each host's paths form a tree of segments. Variable segments, such as numbers, identifiers and rare
words, are replaced with wildcards, and sibling branches whose label rates do not differ
significantly are merged. This leaves a few templates per host, such as `/tag/*` or `/*/<number>`.
A template is blocked if nearly all of its labelled pages are unwanted, so a few labels generalize
to many URLs.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)

from hirelake.functions.common import first_matching_label, let
from hirelake.llm.grouping import salted_join, checkpoint_rows, with_group_totals
from hirelake.sources.scratch import release

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"


class UrlRule(NamedTuple):
    """Allow or block rule for a `path` prefix on `host` and all of its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateSettings:
    """Parameters for building and scoring path templates."""

    # A segment becomes a wildcard if fewer than this many of a host's URLs have it at that depth.
    min_support: int = 5
    # A branch is merged with its siblings unless its rate differs by this many standard errors.
    min_z_score: float = 2.58
    # Pseudo-count for smoothing template rates toward the host's, and host rates toward the corpus's.
    smoothing: float = 3.0
    # Minimum smoothed fraction of unwanted pages required to block a template.
    min_purity: float = 0.8


def classify_urls(
    pages: DataFrame,
    is_unwanted: Column,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity` for each row.

    `is_unwanted` is a Boolean label, null for unlabelled pages. The longest matching rule sets the
    verdict, with ties going to the earliest rule. If no rule matches, the template's purity is
    used. Hosts with no labels are allowed by default.

    URLs that are null or lack `://` get an empty host and path and are allowed. Every row is
    counted and returned, including duplicates and rows with a null id. Other columns are ignored.
    Path depth is unlimited, and empty input produces an empty result.
    """
    urls = pages.select(
        "page_id", *_host_and_path(col("url")), is_unwanted.alias("unwanted")
    )
    urls = checkpoint_rows(urls.withColumn("shape", xxhash64(_segments(col("path")))))
    shapes = _assign_templates(urls, settings)
    global_rate = urls.agg(avg(col("unwanted").cast("int"))).first()[0] or 0.0
    purities = _template_purities(shapes, global_rate, settings.smoothing)
    templates = shapes.select("host", "shape", "template")
    scores = checkpoint_rows(
        salted_join(templates, purities, ["host", "template"], ["shape"])
    )
    release(shapes)

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    should_block = col("is_labelled") & (col("purity") >= settings.min_purity)
    verdicts = [(rule.verdict, _matches_rule(rule)) for rule in sorted_rules]
    verdicts.append((BLOCK, should_block & (col("host") != "")))
    return salted_join(urls, scores, ["host", "shape"], ["page_id"]).select(
        "page_id",
        "host",
        "path",
        first_matching_label(
            (rule.host + rule.path, _matches_rule(rule)) for rule in sorted_rules
        ).alias("rule"),
        first_matching_label(verdicts, ALLOW).alias("verdict"),
        "template",
        "purity",
    )


def looks_like_junk(html: Column) -> Column:
    """Flag pages with excessive symbols, uppercase text or keyword stuffing.

    A fallback heuristic for when no better labels are available. Null for pages with no text.
    """
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;"

    def is_junk(text: Column) -> Column:
        word_count = regexp_count(text, lit(r"\S+"))
        noisy_word_count = regexp_count(text, lit(r"(?:[#$%&*|]|!!|\p{Lu}{4})\S*"))
        has_repeated_word = text.rlike(r"(?<!\S)(\S++)(?: \1){7}")
        return when(
            word_count > 0, (4 * noisy_word_count > word_count) | has_repeated_word
        )

    return let(regexp_replace(html, markup_pattern, " "), is_junk)


def _host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        coalesce(regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return lowercase_host.alias("host"), path.alias("path")


def _matches_rule(rule: UrlRule) -> Column:
    matches_host = concat(lit("."), "host").endswith(f".{rule.host}")
    return matches_host & col("path").startswith(rule.path)


def _segments(path: Column) -> Column:
    """Split a path into one or more segments, replacing ids and numbers with placeholders."""
    trimmed = regexp_replace(path, r"\A/|/\z", "")
    id_pattern = r"(?<![^/])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{16,}+(?![^/])"
    masked = regexp_replace(
        regexp_replace(trimmed, id_pattern, "<id>"), "[0-9]+", "<number>"
    )
    return split(masked, "/")


def _label_totals(prefix: str = "") -> dict[str, Column]:
    return {f"{prefix}{col_name}": F.sum(col_name) for col_name in ("labelled", "bad")}


def _sum_labels(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(total.alias(name) for name, total in _label_totals().items())
    )


def _path_tree_nodes(urls: DataFrame, min_support: int) -> DataFrame:
    """Return one row per host, path `shape` and `depth`, with its `segment` and `parent` key."""
    shapes = urls.groupBy(
        "host", "shape", _segments(col("path")).alias("segments")
    ).agg(
        count("*").alias("urls"),
        count("unwanted").alias("labelled"),
        count_if("unwanted").alias("bad"),
    )
    nodes = shapes.select("*", posexplode("segments").alias("depth", "segment")).drop(
        "segments"
    )
    support_agg = {"support": F.sum("urls")}
    with_support = with_group_totals(
        nodes, ["host", "depth", "segment"], support_agg, ["shape"]
    )
    generalized = when(col("support") >= min_support, col("segment")).otherwise(
        WILDCARD
    )
    path_window = Window.partitionBy("host", "shape").orderBy("depth")
    ancestor_window = path_window.rowsBetween(Window.unboundedPreceding, -1)
    parent_key = bit_xor(xxhash64("depth", "segment")).over(ancestor_window)
    return with_support.withColumn("segment", generalized).withColumn(
        "parent", parent_key
    )


def _merge_branches(nodes: DataFrame, min_z_score: float) -> DataFrame:
    """Merge similar sibling branches by setting their `name` to the wildcard.

    A branch keeps its segment if it has no siblings or differs from them in a two-proportion z-test.
    """
    branches = _sum_labels(nodes, "host", "parent", "segment")
    parent_aggs = {"siblings": count("*") - 1} | _label_totals("all_")
    branch_stats = with_group_totals(
        branches, ["host", "parent"], parent_aggs, ["segment"]
    )
    n = col("labelled")
    n_rest = col("all_labelled") - col("labelled")
    p_pooled = try_divide("all_bad", "all_labelled")
    diff = try_divide("bad", n) - try_divide(col("all_bad") - col("bad"), n_rest)
    variance = (
        p_pooled
        * (1 - p_pooled)
        * try_divide("all_labelled", n.cast("double") * n_rest)
    )
    keep_segment = (col("siblings") == 0) | (diff * diff > min_z_score**2 * variance)
    name = when(keep_segment, col("segment")).otherwise(WILDCARD)
    return branch_stats.select("host", "parent", "segment", name.alias("name"))


def _assign_templates(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the `template` and label counts for each `host` and `shape`."""
    nodes = checkpoint_rows(_path_tree_nodes(urls, settings.min_support))
    branches = _merge_branches(nodes, settings.min_z_score)
    named_nodes = salted_join(nodes, branches, ["host", "parent", "segment"], ["shape"])
    names = sort_array(collect_list(struct("depth", "name")))["name"]
    template = concat(lit("/"), array_join(names, "/")).alias("template")
    shapes = checkpoint_rows(
        named_nodes.groupBy("host", "shape", "labelled", "bad").agg(template)
    )
    release(nodes)
    return shapes


def _template_purities(
    shapes: DataFrame, global_rate: float, smoothing: float
) -> DataFrame:
    """Compute each template's unwanted-page rate, smoothed toward the host and corpus rates."""
    templates = _sum_labels(shapes, "host", "template")
    stats = with_group_totals(templates, ["host"], _label_totals("host_"), ["template"])
    host_rate = (col("host_bad") + smoothing * global_rate) / (
        col("host_labelled") + smoothing
    )
    purity = (col("bad") + smoothing * host_rate) / (col("labelled") + smoothing)
    is_labelled = (col("host_labelled") > 0).alias("is_labelled")
    return stats.select("host", "template", purity.alias("purity"), is_labelled)
