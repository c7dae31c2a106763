"""URL filtering by explicit rules and by a learned tree of path templates, in built-in expressions only.

Each host's paths form a tree, which is generalised from the root down. Numbers and long ids in a
segment become ``{n}`` and ``{id}``. Sibling branches whose labels don't differ significantly merge and
pool their subtrees. The group that holds the rare branches, or all branches, is called ``*``; other groups
are ``*#1``, ``*#2`` and so on from the best to the worst, and a branch that is like no other keeps its name.
A whole path's template is rejected if its labelled pages are nearly all bad.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    translate,
    try_divide,
    try_element_at,
    when,
)

from featureloom.functions.values import named
from featureloom.llm.shards import scratch_tables
from featureloom.operators.ordering import union_batches
from featureloom.runtime import materialize

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"
COUNT_COLUMNS = ("pages", "labelled", "bad")
SUBTREE_KEYS = ["host", "template"]
LEVEL_KEYS = [*SUBTREE_KEYS, "depth"]

URL_PARTS_PATTERN = r"(?s)://([^/?#]*+)([^?#]*+)"
LONG_ID_PATTERN = (
    r"(?<![0-9A-Za-z])(?=[A-Fa-f-]{0,15}[0-9])[0-9A-Fa-f][0-9A-Fa-f-]{15,}+"
)


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        """Whether the rule covers a URL."""
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TreeSettings:
    """How templates are learned and judged.

    Siblings without labels or with fewer than ``min_pages`` pages count as one rare branch; an only child with
    that many keeps its name. Branches are sorted into ``bands`` by their share of bad labels, and a band merges
    with the group below it unless its typical branch differs from that by ``z`` standard errors.

    A template's purity is its share of bad labels after adding ``prior_weight`` labels at the corpus' rate, but no
    higher than even odds; from ``min_purity`` on it is rejected. The tree is as deep as the paths are.
    """

    min_pages: int = 5
    z: float = 3.0
    prior_weight: float = 2.0
    min_purity: float = 0.75
    bands: int = 20


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased; else empty."""
    host = regexp_extract(coalesce(url, lit("")), URL_PARTS_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return regexp_extract(coalesce(url, lit("")), URL_PARTS_PATTERN, 2)


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The ``name`` and ``verdict`` of the longest rule that fits; on ties, one that blocks."""
    ordered = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    )
    choices = [
        when(
            rule.fits(host, path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ordered
    ]
    return coalesce(*choices, lit(None).cast("struct<name: string, verdict: string>"))


def _path_segments(path: Column) -> Column:
    shape = regexp_replace(
        regexp_replace(path, LONG_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return array_remove(split(btrim(shape, lit("/")), "/+"), "")


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def _merge_bands(bands: Column, z: float) -> Column:
    """Ascending bands merged into groups, which have the same fields and the number of their highest ``band``.

    The two-proportion test counts a band as one branch of its mean size. Its branches were put together
    because of their rates, so with all their labels even pure chance would look significant.
    """

    def add(groups: Column, band: Column) -> Column:
        last = try_element_at(groups, lit(-1))
        sums = {
            name: last[name] + band[name]
            for name in ("branches", "labelled", "bad", "rare")
        }
        pooled = sums["bad"] / sums["labelled"]
        gap = band.bad / band.labelled - last.bad / last.labelled
        is_alike = gap * gap <= z * z * pooled * (1 - pooled) * (
            band.branches / band.labelled + 1 / last.labelled
        )
        merged = struct(
            band.band.alias("band"),
            *(total.alias(name) for name, total in sums.items()),
        )
        extended = array_append(F.slice(groups, 1, size(groups) - 1), merged)
        return when(is_alike, extended).otherwise(array_append(groups, band))

    none = array().cast(
        "array<struct<band: long, branches: long, labelled: long, bad: long, rare: long>>"
    )
    return aggregate(bands, none, add)


def _has_min_support(settings: TreeSettings) -> Column:
    return (col("pages") >= settings.min_pages) & (col("labelled") > 0)


def _bad_rate_band(settings: TreeSettings) -> Column:
    return floor(try_divide(settings.bands * col("bad"), "labelled"))


def _aggregate_levels(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """The ``groups`` at each level of each subtree, and the level's ``name`` if it doesn't fork into several.

    However many branches a level has, only its bands are gathered.
    """
    rest = *_sum_counts(), F.min("first").alias("first"), F.max("last").alias("last")
    named_branches = branches.withColumns(
        {"first": col("segment"), "last": col("segment")}
    )
    pooled = named_branches.groupBy(
        *LEVEL_KEYS, when(_has_min_support(settings), col("segment")).alias("own")
    ).agg(*rest)
    sizes = count("*").alias("branches"), count_if(isnull("own")).alias("rare")
    banded = pooled.groupBy(*LEVEL_KEYS, _bad_rate_band(settings).alias("band")).agg(
        *sizes, *rest
    )
    band = when(
        isnotnull("band"), struct("band", "branches", "labelled", "bad", "rare")
    )
    levels = banded.groupBy(*LEVEL_KEYS).agg(
        sort_array(collect_list(band)).alias("bands"), *rest
    )
    is_only_child = (col("first") == col("last")) & (col("pages") >= settings.min_pages)
    name = when(is_only_child, col("first")).otherwise(WILDCARD)
    return levels.select(
        *LEVEL_KEYS,
        name.alias("name"),
        _merge_bands(col("bands"), settings.z).alias("groups"),
    )


def _branch_name_at_split(settings: TreeSettings) -> Column:
    """The name of a branch whose level has several ``groups``."""
    below = size(
        F.filter("groups", lambda group: group.band < _bad_rate_band(settings))
    )
    own = get("groups", below)
    name = when(~_has_min_support(settings) | (own.rare > 0), WILDCARD).when(
        own.branches == 1, col("segment")
    )
    return name.otherwise(concat(lit(f"{WILDCARD}#"), below + 1))


def _descend(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Move each shape's ``rest`` to its ``template``, under generalised names, down to its subtree's first fork.

    Until labels part a subtree, all of its branches are pooled, so all levels down to there are judged at once.
    The number of steps thus follows the significant forks along a path, not its length or its other branches.
    """
    segments = shapes.select(
        *SUBTREE_KEYS, *COUNT_COLUMNS, posexplode("rest").alias("depth", "segment")
    )
    branches = materialize(segments.groupBy(*LEVEL_KEYS, "segment").agg(*_sum_counts()))
    fork = when(size("groups") > 1, col("depth"))
    stem = sort_array(collect_list(struct("depth", "name")))
    summary = (
        stem["name"].alias("stem"),
        F.min(fork).alias("depth"),
        min_by("groups", fork).alias("groups"),
    )
    subtrees = materialize(
        _aggregate_levels(branches, settings).groupBy(*SUBTREE_KEYS).agg(*summary)
    )
    forks = branches.join(subtrees.drop("stem"), LEVEL_KEYS).select(
        *LEVEL_KEYS, "segment", _branch_name_at_split(settings).alias("name")
    )

    taken = least("depth", size("rest"))
    reached = {"stem": F.slice("stem", 1, taken), "segment": get("rest", "depth")}
    named_shapes = shapes.join(subtrees.drop("groups"), SUBTREE_KEYS).withColumns(
        reached
    )
    template = concat_ws("/", "template", "stem", "name")
    rest = F.slice("rest", taken + 2, size("rest"))
    moved = {"template": template, "rest": rest}
    return (
        named_shapes.join(forks, [*LEVEL_KEYS, "segment"], "left")
        .withColumns(moved)
        .select(*shapes.columns)
    )


def learn_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """The ``template`` and its ``purity`` for each ``host`` and list of ``segments``, from the label ``is_bad``."""
    counts = (
        count("*").alias("pages"),
        count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    shapes = materialize(
        urls.groupBy("host", "segments").agg(*counts).withColumn("template", lit(""))
    )
    (bad_rate,) = shapes.agg(try_divide(F.sum("bad"), F.sum("labelled"))).first()
    shapes = shapes.withColumn("rest", col("segments"))
    finished = []
    # A Parquet table has its true size, where a checkpoint would multiply the joins' estimates from step to step.
    with scratch_tables(urls.sparkSession, "path-tree") as scratch:
        while not (deeper := shapes.where(size("rest") > 0)).isEmpty():
            finished.append(shapes.where(size("rest") == 0))
            shapes = scratch.write(f"step-{len(finished)}", _descend(deeper, settings))
        shapes = materialize(union_batches([*finished, shapes]).drop("rest"))

    weight = settings.prior_weight
    prior = min(bad_rate or 0.0, 0.5)
    purity = try_divide(F.sum("bad") + weight * prior, F.sum("labelled") + weight)
    templates = materialize(
        shapes.groupBy("host", "template").agg(purity.alias("purity"))
    )
    return materialize(
        shapes.join(templates, ["host", "template"]).drop(*COUNT_COLUMNS)
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
    *,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Allow or block every URL: by the longest rule that fits it, or else by the purity of its path's template.

    ``is_bad`` labels a page and is null where nothing is known. Returns per row ``page_id``, ``host``,
    ``path``, ``rule``, ``verdict``, ``template`` and ``purity``. The tree is learned from counts per host and
    path shape, and every join is with a stored table, so adaptive execution can split a large host.

    A URL that is null or lacks ``://`` has an empty host and path and is judged with its like. A template
    without labels is allowed. Every row is judged and counted, repeated or not, whatever its id. Other
    columns are ignored, and no rows give no rows.
    """
    url = named(url_col)
    parsed = pages.select(
        named(id_col).alias("page_id"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        is_bad.alias("is_bad"),
    )
    urls = materialize(parsed).withColumn("segments", _path_segments(col("path")))
    rule = _match_longest_rule(rules, col("host"), col("path"))
    learned = when(col("purity") >= settings.min_purity, BLOCK).otherwise(ALLOW)
    return urls.join(learn_templates(urls, settings), ["host", "segments"]).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], learned).alias("verdict"),
        "template",
        "purity",
    )
