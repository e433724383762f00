"""URL filtering with manual rules, falling back to a learned tree of path templates.

Each host's paths form a tree with one level per segment. Numbers and ids in a segment are replaced
with wildcards. Working top-down, a branch keeps its literal segment only if it is frequent and its
bad-page rate differs significantly from that of its siblings. All other branches are merged into
``/*``, along with their subtrees. If a chi-square test shows that the merged branches are still
heterogeneous, those with higher rates are merged into ``/{worse}`` instead, so that many small bad
sections are not diluted by good ones. A template is blocked if its smoothed bad-page rate is high.

The tree is a DataFrame that is refined level by level with aggregations and lookup joins, so a
host's URLs never have to be collected in one place.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from yieldlab.operators.lookups import join_lookup
from yieldlab.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Terms that are typical of gambling, pharmacy spam and adult pages.
SPAM_TERMS = (
    "bets",
    "casino",
    "jackpot",
    "payday",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# UUIDs and other long hexadecimal ids.
_HEX_ID_PATTERN = r"(?<![0-9A-Za-z])[0-9A-Fa-f]{8}[0-9A-Fa-f-]{8,}+(?![0-9A-Za-z])"
_COUNT_COLUMNS = ("urls", "labelled", "bad")
_PARENT_KEYS = ("host", "template")
_BRANCH_KEYS = (*_PARENT_KEYS, "segment")
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "template", "purity")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for the prefix ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )

    def precedence(self) -> tuple[int, int, bool]:
        return len(self.host + self.path), len(self.host), self.verdict == BLOCK


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring path templates."""

    # A segment with fewer URLs than this under its parent is treated as a variable.
    min_urls: int = 5
    # Standard errors by which a branch must differ from its siblings to avoid being merged.
    min_z: float = 3.0
    # Maximum tree depth. The last level treats the remainder of a deeper path as one segment.
    levels: int = 8
    # Smoothing prior: each template starts with ``prior_pages`` pseudo-counts at this bad-page rate.
    prior_purity: float = 0.1
    prior_pages: float = 2.0
    reject_purity: float = 0.6


def contains_any_term(html: Column, terms: Sequence[str] = SPAM_TERMS) -> Column:
    """Check whether a page contains any of the terms, as a weak label for unlabelled pages."""
    return html.rlike(rf"(?i)\b(?:{'|'.join(map(re.escape, terms))})\b")


def classify_urls(
    pages_df: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``is_bad`` is the page label, or null for unlabelled pages. The longest matching rule applies,
    with ties going to the longer host, then to a block. If no rule matches, the template is used.

    A null URL, or one without ``://``, has an empty host and path. Long URLs are not truncated.
    Duplicate rows are each counted and get the same verdict. Existing columns with the six output
    names are replaced, all others are preserved, and empty input produces empty output.
    """
    templates_df = build_path_templates(pages_df, is_bad, settings)
    urls_df = _parsed(
        pages_df.drop(*_OUTPUT_COLUMNS).select(struct("*").alias("row"), "url")
    )
    ranked_rules = sorted(rules, key=Rule.precedence, reverse=True)

    def get_first_match(values: Sequence[str], default: Column) -> Column:
        conditions = (rule.fits(col("host"), col("path")) for rule in ranked_rules)
        return coalesce(*map(when, conditions, values), default)

    template_verdict = when(col("purity") >= settings.reject_purity, BLOCK).otherwise(
        ALLOW
    )
    null_rule = lit(None).cast("string")
    return join_lookup(urls_df, templates_df, ["host", "shape"], "left").select(
        "row.*",
        "host",
        "path",
        get_first_match(
            [rule.host + rule.path for rule in ranked_rules], null_rule
        ).alias("rule"),
        get_first_match(
            [rule.verdict for rule in ranked_rules], template_verdict
        ).alias("verdict"),
        "template",
        "purity",
    )


def build_path_templates(
    pages_df: DataFrame, is_bad: Column, settings: TreeSettings
) -> DataFrame:
    """Return the ``template`` and its ``purity`` per ``host`` and normalized path (``shape``)."""
    leaves_df = materialize(
        _parsed(pages_df.select("url", is_bad.alias("is_bad")))
        .groupBy("host", "shape", lit("").alias("template"))
        .agg(
            count("*").alias("urls"),
            count("is_bad").alias("labelled"),
            count_if("is_bad").alias("bad"),
        )
    )
    segments = split("shape", "/", settings.levels + 1)
    (max_segments,) = leaves_df.agg(F.max(size(segments))).first()
    for level in range(1, max_segments or 0):
        segment = coalesce(concat(lit("/"), get(segments, level)), lit(""))
        leaves_df = materialize(
            _extend_templates(leaves_df.withColumn("segment", segment), settings)
        )

    purity = (F.sum("bad") + settings.prior_purity * settings.prior_pages) / (
        F.sum("labelled") + settings.prior_pages
    )
    templates_df = leaves_df.groupBy("host", "template").agg(purity.alias("purity"))
    return join_lookup(leaves_df, templates_df, ["host", "template"]).drop(
        *_COUNT_COLUMNS
    )


def _parsed(df: DataFrame) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    letters = "abcdefghijklmnopqrstuvwxyz"
    normalized_path = regexp_replace(
        regexp_replace("path", _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    url_columns = {"host": translate(host, letters.upper(), letters), "path": path}
    return df.withColumns(url_columns).withColumn("shape", normalized_path)


def _extend_templates(leaves_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each template with its ``segment``, or with the wildcard the segment merges into."""
    branches_df = leaves_df.groupBy(*_BRANCH_KEYS).agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    )
    parents_df = leaves_df.groupBy(*_PARENT_KEYS).agg(
        *(F.sum(column).alias(f"parent_{column}") for column in _COUNT_COLUMNS)
    )

    # Variance of a branch's bad-page count if the parent's bad pages were randomly distributed.
    parent_rate = try_divide("parent_bad", "parent_labelled")
    sibling_fraction = 1 - try_divide("labelled", "parent_labelled")
    variance = col("labelled") * parent_rate * (1 - parent_rate) * sibling_fraction
    z_score = try_divide(
        F.abs(col("bad") - col("labelled") * parent_rate), sqrt(variance)
    )
    is_distinct = (z_score >= settings.min_z) | (col("urls") == col("parent_urls"))
    is_literal = (col("segment") == "") | (
        (col("urls") >= settings.min_urls) & is_distinct
    )
    literal_segment = when(is_literal, col("segment")).alias("name")
    branches_df = materialize(
        join_lookup(branches_df, parents_df, _PARENT_KEYS).select(
            *_BRANCH_KEYS, *_COUNT_COLUMNS, literal_segment
        )
    )

    pools_df = _find_heterogeneous_pools(
        branches_df.filter(isnull("name")), settings.min_z
    )
    exceeds_pool_rate = col("bad") > col("labelled") * col("pool_rate")
    wildcard = when(
        exceeds_pool_rate & (col("urls") >= settings.min_urls), "/{worse}"
    ).otherwise("/*")
    next_segments_df = join_lookup(branches_df, pools_df, _PARENT_KEYS, "left").select(
        *_BRANCH_KEYS, coalesce("name", wildcard).alias("step")
    )
    return join_lookup(leaves_df, next_segments_df, _BRANCH_KEYS).select(
        "host", "shape", concat("template", "step").alias("template"), *_COUNT_COLUMNS
    )


def _find_heterogeneous_pools(branches_df: DataFrame, min_z: float) -> DataFrame:
    """Return the bad-page ``pool_rate`` of each parent whose branches differ significantly."""
    bad, labelled = col("bad"), col("labelled")
    rate = F.sum(bad) / F.sum(labelled)
    degrees_of_freedom = nullif(count("*") - 1, lit(0))
    chi_square = try_divide(
        F.sum(bad / labelled * bad) - F.sum(bad) * rate, rate * (1 - rate)
    )
    # The cube root of a chi-square variable is approximately normal (Wilson and Hilferty, 1931).
    variance = 2 / (9 * degrees_of_freedom)
    z_score = (cbrt(chi_square / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    pools = branches_df.filter(labelled > 0).groupBy(*_PARENT_KEYS)
    return (
        pools.agg(rate.alias("pool_rate"), z_score.alias("z"))
        .filter(col("z") >= min_z)
        .drop("z")
    )
