"""Allow or block pages by URL, using only built-in DataFrame operations.

A matching rule takes precedence over the host's reputation. Both are computed once per host, from
counts that are pre-aggregated before the shuffle, and attached to the pages in a single join.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.fields import ascii_lower
from coverlake.llm.host_reputation import (
    COMMON_SUFFIXES,
    score_hosts,
    expand_parent_domains,
)
from coverlake.operators.joins import join_null_safe, join_salted, materialize_lookup
from coverlake.sources.scratch import materialize

ALLOW = "allow"
BLOCK = "block"

# Words that mark a page as spam.
SPAM_WORDS = (
    "casino",
    "cialis",
    "jackpot",
    "payday",
    "pills",
    "porn",
    "spam",
    "viagra",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_MIN_TEXT_CHARS = 200
_MAX_SYMBOL_RATIO = 0.08


def is_low_quality_page(html: Column) -> Column:
    """Return a weak label for an unreviewed page: true if its text is short, symbol-heavy or spam."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*+>", " ")
    n_symbols = F.regexp_count(text, F.lit(r"[!#$%*|]"))
    is_spam = F.arrays_overlap(
        F.split(F.lower(text), r"[^a-z]+"), F.lit(list(SPAM_WORDS))
    )
    return (
        (F.length(text) < _MIN_TEXT_CHARS)
        | (n_symbols > _MAX_SYMBOL_RATIO * F.length(text))
        | is_spam
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame,
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    A rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on that host and its
    subdomains by path prefix. The longest rule wins, with ties going to the longer host and then to
    a block. Rules containing a null are ignored.

    ``outcomes`` labels each ``url`` with ``is_bad``; null means unknown, and duplicates are counted.
    A page with no matching rule is blocked if its host's share of bad pages exceeds
    ``max_bad_share`` at the given ``confidence``. The columns of :func:`score_hosts` are appended.
    Without outcomes, only rules can block. A ``url`` that is null or lacks ``://`` gets an empty
    host and path. Extra columns are ignored.
    """
    parsed_pages = pages.select("page_id", _host(), _url_part(2).alias("path"))
    observations = outcomes.select(_host(), "is_bad").unionByName(
        parsed_pages.select("host"), allowMissingColumns=True
    )
    counts = materialize(
        observations.groupBy("host", "is_bad")
        .count()
        .groupBy("host")
        .agg(
            _count_where(F.isnotnull("is_bad"), "pages"),
            _count_where(F.col("is_bad"), "bad"),
        )
    )
    hosts = score_hosts(counts, confidence, suffixes).join(
        _match_host_rules(counts, rules), "host", "left"
    )

    matching_rules = F.filter("rules", lambda rule: F.col("path").startswith(rule.path))
    reputation_verdict = F.when(
        F.col("bad_share_at_least") > max_bad_share, BLOCK
    ).otherwise(ALLOW)
    return (
        join_salted(parsed_pages, materialize(hosts), "host", spread_by="page_id")
        .withColumn("best", F.array_max(matching_rules))
        .select(
            *parsed_pages.columns,
            F.concat("best.parent", "best.path").alias("rule"),
            F.coalesce("best.verdict", reputation_verdict).alias("verdict"),
            "domain",
            "bad_share",
            "bad_share_at_least",
        )
    )


def _url_part(group_index: int) -> Column:
    return F.regexp_extract(F.nvl("url", F.lit("")), _URL_PATTERN, group_index)


def _host() -> Column:
    return ascii_lower(_url_part(1)).alias("host")


def _count_where(condition: Column, name: str) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)


def _match_host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains, as structs that sort by precedence."""
    valid_rules = rules.select(
        ascii_lower(F.col("host")).alias("parent"), "path", "verdict"
    ).dropna()
    precedence = F.length("parent") + F.length("path"), F.length("parent")
    parents = hosts.select(
        "host", F.explode(expand_parent_domains(F.col("host"))).alias("parent")
    )
    return (
        join_null_safe(parents, materialize_lookup(valid_rules), ["parent"])
        .groupBy("host")
        .agg(
            F.collect_set(F.struct(*precedence, "verdict", "parent", "path")).alias(
                "rules"
            )
        )
    )
