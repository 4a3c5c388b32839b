"""Pattern-based URL allowlisting and blocklisting, using only built-in DataFrame functions.

Testing every rule against every URL would require a cross join. Instead, each rule is indexed by one literal token
that any matching URL must contain, choosing the least frequent among the URLs. An equi-join on each URL's tokens
yields a small set of candidate rules, and only their regular expressions are evaluated.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    translate,
    when,
)

from classwright.llm.rows import quoted_col
from classwright.operators.groups import salted_join
from classwright.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = r"[A-Za-z0-9]+"
# Exclude alphanumeric runs next to a wildcard, since they may be only part of a URL's token.
_COMPLETE_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Added to every URL's tokens, and used as the index key for rules with no literal token.
_CATCH_ALL_TOKEN = ""
_RULE_OVERHEAD_BYTES = 128


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``.

    ``*`` matches any sequence of characters, and an empty host matches any host.
    """

    verdict: str
    host: str
    path: str = ""


def create_rules_df(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Create a DataFrame from a small list of rules. Large rule sets should be read from files instead."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_array = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_array))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url: str = "url",
    default: str = ALLOW,
    max_broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each row's ``page_id``, ``host`` and ``path``, with the longest matching ``rule`` and its ``verdict``.

    ``rules`` has the columns of :class:`Rule`. Ties on length go to block rules, then to the last rule in sort order.
    Rules whose verdict is neither allow nor block are ignored, and a rule's null host or path is treated as empty.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``. Both are empty
    if the URL is null or has no ``://``. URLs are never truncated for matching. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input gives an empty result.
    """
    host, path = (
        coalesce(regexp_extract(quoted_col(url), _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    parsed_df = pages.select(
        quoted_col(id_column).alias("page_id"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    distinct_urls_df = materialize(parsed_df.select("host", "path").distinct())

    candidates_df = find_candidate_rules(distinct_urls_df, rules, max_broadcast_bytes)
    matches_df = candidates_df.filter(regexp_like(concat("host", "path"), "pattern"))
    best_match = F.max(
        struct(length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    )
    best_matches_df = matches_df.groupBy("host", "path").agg(best_match.alias("winner"))
    joined_df = salted_join(
        parsed_df, best_matches_df, ["host", "path"], "page_id", "left"
    )
    verdict = coalesce("winner.verdict", lit(default))
    return joined_df.select(
        "page_id", "host", "path", "winner.rule", verdict.alias("verdict")
    )


def find_candidate_rules(
    urls: DataFrame, rules: DataFrame, max_broadcast_bytes: int = 32 << 20
) -> DataFrame:
    """Join each ``host`` and ``path`` to the rules indexed by one of its tokens."""
    compiled_df = materialize(_compile_rules(rules))
    rule_bytes = (
        octet_length("rule")
        + octet_length("pattern")
        + _RULE_OVERHEAD_BYTES * size("tokens")
    )
    can_broadcast = (
        compiled_df.agg(F.sum(rule_bytes)).first()[0] or 0
    ) <= max_broadcast_bytes
    url_tokens = array_append(
        _extract_tokens(col("host"), col("path"), _TOKEN), _CATCH_ALL_TOKEN
    )
    url_tokens_df = urls.select("host", "path", explode(url_tokens).alias("token"))

    rule_tokens_df = compiled_df.select(
        "rule", "verdict", "pattern", explode("tokens").alias("token")
    )
    filtered_df = (
        url_tokens_df.join(broadcast(rule_tokens_df), "token", "left_semi")
        if can_broadcast
        else url_tokens_df
    )
    token_counts_df = salted_join(
        rule_tokens_df, filtered_df.groupBy("token").count(), ["token"], "rule", "left"
    )
    rarest_token = F.min(struct(coalesce("count", lit(0)), -length("token"), "token"))[
        "token"
    ]
    index_df = token_counts_df.groupBy("rule", "verdict", "pattern").agg(
        rarest_token.alias("token")
    )
    if can_broadcast:
        return url_tokens_df.join(broadcast(index_df), "token")
    return salted_join(url_tokens_df, index_df, ["token"], struct("host", "path"))


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return each rule's text, verdict, regular expression and candidate index tokens."""
    host = _ascii_lower(coalesce("host", lit("")))
    path = coalesce("path", lit(""))
    host_re = when(host == "", "[^/]*").otherwise(
        concat(lit(r"(?:[^/]*\.)?"), _wildcard_to_regex(host, "[^/]*"))
    )
    pattern = concat(
        lit("(?s)^"), host_re, lit(r"(?=/|\z)"), _wildcard_to_regex(path, ".*")
    )
    tokens = _extract_tokens(host, concat(path, lit("*")), _COMPLETE_TOKEN)
    return rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        concat(host, path).alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        when(size(tokens) > 0, tokens)
        .otherwise(array(lit(_CATCH_ALL_TOKEN)))
        .alias("tokens"),
    )


def _extract_tokens(host: Column, path: Column, pattern: str) -> Column:
    """Return the distinct tokens, prefixed with ``.`` for host tokens and ``/`` for path tokens."""

    def extract_prefixed(text: Column, prefix: str) -> Column:
        return transform(
            regexp_extract_all(text, lit(pattern), 0),
            lambda token: concat(lit(prefix), token),
        )

    return array_union(extract_prefixed(host, "."), extract_prefixed(path, "/"))


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    return replace(
        regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0"),
        lit("*"),
        lit(wildcard_regex),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
