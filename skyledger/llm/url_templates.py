"""Filtering URLs by explicit rules and by a learned tree of path templates for each host.

Pages are first reduced to counts per host and path shape, so the tree is grown on those counts and
a host with most of the pages costs no more than its distinct shapes. Built-in functions only.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count_if,
    floor,
    format_string,
    get,
    lag,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    zip_with,
)

from skyledger.llm.expressions import ascii_lower, text_or_empty
from skyledger.llm.tables import materialize_and_clean_up
from skyledger.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Numbers, dates, hexadecimal ids and UUIDs, or anything with four digits in a row.
_VARIABLE_SEGMENT = (
    r"^(?:[0-9][0-9_-]*+|(?=.*[0-9])[0-9a-fA-F-]{8,}+)(?:\.\w++)?$|[0-9]{4}"
)
# Elements without content, comments, tags and indentation. What is never closed runs to the end.
_MARKUP = (
    r"(?is)<(script|style|title|nav|footer)\b.*?(?:</\1\s*+>|\z)"
    r"|<!--.*?(?:-->|\z)|<[^<>]*+>|\s{2,}+"
)
_COUNT_COLUMNS = ("pages", "labelled", "blocked")
_RATE_BINS = 20


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """How templates are formed and judged.

    A segment with fewer than `min_pages` pages under its parent is a variable. Branches need
    `min_labels` labels to be compared, and merge unless their block rates differ by more than
    `max_z` standard errors. Paths count to their last segment, unless a `max_depth` is given, below
    which segments fall under the wildcard `**`. The prior counts as `smoothing` labels, and a
    template is rejected from a purity of `reject_from`.
    """

    min_pages: int = 3
    min_labels: int = 5
    max_z: float = 1.96
    max_depth: int | None = None
    smoothing: float = 2.0
    reject_from: float = 0.8


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    label: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Judge the `url` of every page: by the longest rule that fits it, else by its template.

    The tree learns from `label`, true for an unwanted page and null for an unknown one, and from
    the rules' verdicts where there is no label. A template's purity is its share of unwanted pages,
    smoothed towards what the same paths show on all sites. Without any evidence it is allowed.

    Returns `page_id`, `host` (A to Z lower-cased), `path`, `rule` (null if none fits), `verdict`,
    `template` and `purity`. A null URL, or one without "://", has an empty host and path. Of
    equally long rules the first wins. Repeated rows count and come out each time, ids may be null,
    and other columns are ignored.
    """
    url = text_or_empty("url")
    parsed = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        (lit(None) if label is None else label).cast("boolean").alias("label"),
    ).withColumns(
        {
            "rule": _longest_matching_rule(rules),
            "shape": _path_shape(settings.max_depth),
        }
    )
    unwanted = coalesce("label", col("rule.verdict") == BLOCK)
    shapes = parsed.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count(unwanted).alias("labelled"),
        count_if(unwanted).alias("blocked"),
    )
    templates = materialize_and_clean_up(
        lambda: _with_purity(_build_template_tree(shapes, settings), settings)
    )
    learned = when(col("purity") >= settings.reject_from, BLOCK).otherwise(ALLOW)
    return parsed.join(templates, ["host", "shape"], "left").select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", learned).alias("verdict"),
        "template",
        "purity",
    )


def is_thin_content(html: Column, min_chars: int = 200) -> Column:
    """A label for `filter_urls`: whether a page has under `min_chars` characters of content.

    Login walls, error pages and empty listings have. A page whose `html` is null is unknown.
    """
    return length(regexp_replace(make_valid_utf8(html), _MARKUP, "")) < min_chars


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")

    def if_it_fits(rule: UrlRule) -> Column:
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        return when(fits, struct(lit(rule.name), lit(rule.verdict)))

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    found = coalesce(*map(if_it_fits, longest_first), lit(None))
    return found.cast("struct<name: string, verdict: string>")


def _path_shape(max_depth: int | None) -> Column:
    """The path's segments, with `*` for those whose spelling shows them to be variable."""
    shape = transform(
        array_remove(split("path", "/"), ""),
        lambda segment: when(segment.rlike(_VARIABLE_SEGMENT), "*").otherwise(segment),
    )
    if max_depth is None:
        return shape
    return transform(
        F.slice(shape, 1, max_depth + 1),
        lambda segment, depth: when(depth == max_depth, "**").otherwise(segment),
    )


def _build_template_tree(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Give each shape its `template`, a fork at a time, so merged branches pool their children.

    A shape leaves once the `rest` of its segments is empty, so deep passes see only deep paths.
    """
    tree = materialize(shapes.withColumns({"template": lit(""), "rest": col("shape")}))
    steps = cycle((_descend_one_level, _skip_common_prefix))
    finished = []
    while not (growing := tree.filter("size(rest) > 0")).isEmpty():
        finished.append(tree.filter("size(rest) = 0"))
        tree = materialize(next(steps)(growing, settings))
    return materialize(reduce(DataFrame.unionByName, finished, tree).drop("rest"))


def _descend_one_level(growing: DataFrame, settings: TreeSettings) -> DataFrame:
    """Move each shape down one level, into the branch that its next segment joins."""
    child = ["host", "template", "segment"]
    at_level = growing.withColumn("segment", get("rest", 0))
    children = at_level.groupBy(*child).agg(*_sums(_COUNT_COLUMNS))
    return _extend_templates(
        at_level.join(_assign_branches(children, settings), child), array("branch")
    )


def _skip_common_prefix(growing: DataFrame, settings: TreeSettings) -> DataFrame:
    """Move each shape past all levels at which its node has no siblings to compare.

    Those are the segments that the node's shapes share, which its first and last in order show.
    Below a node with too few pages they are all that remain, since each is a variable.
    """
    node, rest = ["host", "template"], col("rest")
    agreeing = zip_with("first", "last", lambda one, other: one.eqNullSafe(other))
    shared = array_position(array_append(agreeing, False), False).cast("int") - 1
    stems = (
        growing.groupBy(*node)
        .agg(*_sums(["pages"]), F.min(rest).alias("first"), F.max(rest).alias("last"))
        .filter(col("pages") >= settings.min_pages)
        .select(*node, shared.alias("shared"))
    )
    variables = transform(
        rest, lambda segment: when(segment == "**", segment).otherwise("*")
    )
    passed = coalesce(F.slice(rest, 1, col("shared")), variables)
    return _extend_templates(growing.join(materialize(stems), node, "left"), passed)


def _extend_templates(shapes: DataFrame, branches: Column) -> DataFrame:
    """Add `branches` to each template, in place of as many of its remaining segments."""
    return shapes.select(
        "host",
        "shape",
        *_COUNT_COLUMNS,
        concat_ws("/", "template", branches).alias("template"),
        F.slice("rest", size(branches) + 1, size("rest")).alias("rest"),
    )


def _assign_branches(children: DataFrame, settings: TreeSettings) -> DataFrame:
    """The branch that each child joins: `*` if it is rare, else one of similar siblings or its own.

    Siblings are pooled into bins by block rate, so a node's window has at most 21 rows however many
    children it has. Neighbouring bins merge unless a two-proportion z-test tells them apart.
    """
    node = ["host", "template"]
    segment = col("segment")
    labelled = col("labelled")
    blocked = col("blocked")
    is_wildcard = segment.isin("*", "**")
    is_rare = col("pages") < settings.min_pages
    comparable = ~is_wildcard & ~is_rare & (labelled >= max(settings.min_labels, 1))
    rate_bin = when(comparable, floor(_RATE_BINS * blocked / labelled)).otherwise(-1)
    binned = children.withColumn("bin", rate_bin)

    by_rate = Window.partitionBy(*node).orderBy("bin")
    labelled_below, blocked_below = (
        lag(count).over(by_rate) for count in (labelled, blocked)
    )
    pooled = (blocked + blocked_below) / (labelled + labelled_below)
    error = sqrt(pooled * (1 - pooled) * (1 / labelled + 1 / labelled_below))
    differs = (
        blocked / labelled - blocked_below / labelled_below > settings.max_z * error
    )
    similar = Window.partitionBy(*node, "cluster")
    first = F.min("first").over(similar)
    others = F.sum("members").over(similar) - 1
    merged = (
        binned.filter("bin >= 0")
        .groupBy(*node, "bin")
        .agg(
            *_sums(_COUNT_COLUMNS),
            F.min(segment).alias("first"),
            F.count("*").alias("members"),
        )
        .withColumn("differs", differs)
        .withColumn("cluster", count_if("differs").over(by_rate))
        .select(
            *node, "bin", when(others > 0, _group_name(first, others)).alias("group")
        )
    )
    branch = when(is_rare & ~is_wildcard, "*").otherwise(coalesce("group", segment))
    return binned.join(merged, [*node, "bin"], "left").select(
        *node, "segment", branch.alias("branch")
    )


def _group_name(first: Column, others: Column) -> Column:
    """Like `{es+2}`, for `es` and two more segments."""
    return format_string("{%s+%d}", first, others)


def _with_purity(tree: DataFrame, settings: TreeSettings) -> DataFrame:
    """In the prior a site has one vote, however many pages and subdomains it has.

    A site is the last two labels of a host. Under a suffix like co.uk, that only weakens the prior.
    """
    labelled = col("labelled")
    blocked = col("blocked")
    smoothing = settings.smoothing
    site = substring_index(substring_index("host", ".", -2), ":", 1)
    priors = (
        tree.filter(labelled > 0)
        .groupBy("shape", site)
        .agg((F.sum(blocked) / F.sum(labelled)).alias("vote"))
        .groupBy("shape")
        .agg((F.sum("vote") / (F.count("*") + smoothing)).alias("prior"))
    )
    prior = F.sum(coalesce("prior", lit(0.0)) * col("pages")) / F.sum("pages")
    purity = try_divide(F.sum(blocked) + smoothing * prior, F.sum(labelled) + smoothing)
    purities = (
        tree.join(priors, "shape", "left")
        .groupBy("host", "template")
        .agg(F.round(coalesce(purity, lit(0.0)), 9).alias("purity"))
    )
    template = when(col("template") == "", "/").otherwise(col("template"))
    return tree.join(materialize(purities), ["host", "template"]).select(
        "host", "shape", template.alias("template"), "purity"
    )


def _sums(names: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
