"""Judging URLs by hand-kept rules and by path templates learned per host. Only built-in functions are used."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.names import quoted
from tripmart.scratch import materialize, release

ALLOW, BLOCK = "allow", "block"

_PARENT_KEYS = ["host", "template"]
_COUNT_COLUMNS = ["urls", "labelled", "bad"]

# Sibling branches are compared through this many bins of their bad share, however many siblings there are.
_BINS = 20

# Two groups of branches stay apart if their bad shares differ by more than this many standard errors.
_Z_SCORE_THRESHOLD = 2.58


class Rule(NamedTuple):
    """A verdict for the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The ``name`` and ``verdict`` of the longest rule that fits, or null. Ties: the longer host, then blocking."""
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    ordered = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    fits = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ordered
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<name: string, verdict: string>"))


def looks_like_junk(
    html: Column, min_letters: int = 200, min_letter_share: float = 0.65
) -> Column:
    """A weak label for pages that nobody has judged: too few letters in the visible text. Null without HTML."""
    visible = F.regexp_replace(
        html, r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*+>)", ""
    )
    letters = F.length(F.regexp_replace(visible, r"\P{L}+", ""))
    return letters < F.greatest(
        F.lit(min_letters), min_letter_share * F.length(visible)
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    id_col: str = "page_id",
    url_col: str = "url",
    min_support: int = 10,
    prior_weight: float = 5.0,
    block_from: float = 0.8,
    max_depth: int = 6,
) -> DataFrame:
    """Give each row ``page_id``, ``host``, ``path``, the ``rule`` that fits, ``verdict``, ``template`` and ``purity``.

    A rule decides where one fits, and also labels the row; other rows are labelled by ``is_bad`` unless
    it is null. Each host's paths form a tree. Numbers and long hexadecimal ids become placeholders,
    branches with fewer than ``min_support`` URLs fall together into ``/*``, and labelled siblings whose bad
    shares cannot be told apart are merged. ``purity`` is a template's bad share, drawn towards its
    parent's by ``prior_weight`` rows, and from ``block_from`` on its URLs are blocked. The first
    ``max_depth`` segments have a level each, and all the rest of a path is one more.

    A URL that is null or lacks ``://`` has an empty host and path, and is judged with the others of that
    kind. Every row is returned and counted, repeated or not. Other columns are ignored.
    """
    url = F.col(quoted(url_col))
    rule = match_rule(F.col("host"), F.col("path"), rules)
    urls = materialize(
        pages.select(F.col(quoted(id_col)), url_host(url), url_path(url), is_bad)
        .toDF("page_id", "host", "path", "is_bad")
        .withColumn("rule", rule)
        .withColumn("is_bad", F.coalesce(F.col("rule.verdict") == BLOCK, "is_bad"))
        .withColumn("shape", _normalize_path_segments(F.col("path"), max_depth))
    )
    leaves = _build_template_tree(urls, min_support, prior_weight)
    learned = F.when(F.col("purity") >= block_from, BLOCK).otherwise(ALLOW)
    return urls.join(leaves, ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", learned).alias("verdict"),
        "template",
        "purity",
    )


def _normalize_path_segments(path: Column, max_depth: int) -> Column:
    """The path's segments, each with its slash, with placeholders for what is plainly variable.

    Whatever follows the first ``max_depth`` is the last segment, so the tree stays shallow and sees whole paths.
    """
    without_ids = F.regexp_replace(
        path, r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{16,}+", "{id}"
    )
    return F.array_remove(
        F.split(F.regexp_replace(without_ids, "[0-9]+", "{n}"), "(?=/)", max_depth + 1),
        "",
    )


def _build_template_tree(
    urls: DataFrame, min_support: int, prior_weight: float
) -> DataFrame:
    """Walk all hosts' trees down together, a level at a time. Gives each shape its ``template`` and ``purity``."""
    counts = [
        F.count("*").alias("urls"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    ]
    whole = urls.agg(*counts, F.max(F.size("shape")).alias("depth")).first()
    corpus_share = F.lit(whole.bad / (whole.labelled + prior_weight + 1))
    hosts = (
        urls.groupBy("host")
        .agg(*counts)
        .select("host", _smoothed_purity(corpus_share, prior_weight).alias("purity"))
    )
    roots = materialize(hosts.withColumn("template", F.lit("")))
    leaves = materialize(urls.groupBy("host", "shape").agg(*counts).join(roots, "host"))
    release(roots)

    for level in range(whole.depth or 0):
        stepping = leaves.withColumn("segment", F.get("shape", level))
        branches = materialize(
            _sum_counts(stepping.dropna(subset="segment"), "segment")
        )
        nodes = materialize(_merge_branches(branches, min_support, prior_weight))
        deeper = materialize(
            stepping.join(nodes, [*_PARENT_KEYS, "segment"], "left").select(
                "host",
                "shape",
                *_COUNT_COLUMNS,
                F.concat_ws("", "template", "name").alias("template"),
                F.coalesce("node_purity", "purity").alias("purity"),
            )
        )
        release(leaves, branches, nodes)
        leaves = deeper
    return leaves


def _merge_branches(
    branches: DataFrame, min_support: int, prior_weight: float
) -> DataFrame:
    """For each ``segment`` below each parent, the ``name`` and ``node_purity`` of the node that takes it."""
    is_rare = F.col("urls") < min_support
    share_bin = F.when(
        F.col("labelled") >= min_support,
        F.floor(_BINS * F.col("bad") / F.col("labelled")),
    )
    binned = branches.withColumn("bin", F.when(is_rare, -1).otherwise(share_bin))
    extremes = [F.min("segment").alias("first"), F.max("segment").alias("last")]
    bins = _sum_counts(binned.dropna(subset="bin"), "bin", *extremes)

    rising = Window.partitionBy(*_PARENT_KEYS).orderBy("bin")
    bad, labelled = F.col("bad"), F.col("labelled")
    lower_bad = F.lag(bad).over(rising)
    lower_labelled = F.lag(labelled).over(rising)
    pooled = F.try_divide(bad + lower_bad, labelled + lower_labelled)
    variance = (
        pooled
        * (1 - pooled)
        * (F.try_divide(F.lit(1), labelled) + F.try_divide(F.lit(1), lower_labelled))
    )
    difference = F.try_divide(bad, labelled) - F.try_divide(lower_bad, lower_labelled)
    similar = (F.lag("bin").over(rising) >= 0) & (
        difference <= _Z_SCORE_THRESHOLD * F.sqrt(variance)
    )

    node = Window.partitionBy(*_PARENT_KEYS, "node")
    first = F.min("first").over(node)
    last = F.max("last").over(node)
    span = F.concat(
        F.lit("/{"),
        F.substr(first, F.lit(2)),
        F.lit(".."),
        F.substr(last, F.lit(2)),
        F.lit("}"),
    )
    merged = (
        bins.withColumn("opens", ~F.coalesce(similar, F.lit(False)))
        .withColumn("node", F.count_if("opens").over(rising))
        .withColumn(
            "name",
            F.when(F.col("bin") < 0, "/*").when(first == last, first).otherwise(span),
        )
        .withColumns(
            {"bad": F.sum(bad).over(node), "labelled": F.sum(labelled).over(node)}
        )
        .select(
            *_PARENT_KEYS,
            "bin",
            "name",
            _smoothed_purity(F.col("purity"), prior_weight).alias("node_purity"),
        )
    )
    # A frequent branch with too few labels to be compared is in no bin, and remains a node of its own.
    return binned.join(materialize(merged), [*_PARENT_KEYS, "bin"], "left").select(
        *_PARENT_KEYS,
        "segment",
        F.coalesce("name", "segment").alias("name"),
        F.coalesce(
            "node_purity", _smoothed_purity(F.col("purity"), prior_weight)
        ).alias("node_purity"),
    )


def _sum_counts(rows: DataFrame, key: str, *more: Column) -> DataFrame:
    """The counts by parent and ``key``, with the parent's purity."""
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return rows.groupBy(*_PARENT_KEYS, key).agg(
        *sums, F.max("purity").alias("purity"), *more
    )


def _smoothed_purity(prior: Column, weight: float) -> Column:
    return F.coalesce(
        F.try_divide(F.col("bad") + weight * prior, F.col("labelled") + weight), prior
    )
