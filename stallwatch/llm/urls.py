"""Filter pages by URL using a small set of host and path rules, followed by a block list of any size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    trim,
    try_url_decode,
    when,
)

from stallwatch.llm.bloom import BloomFilter
from stallwatch.llm.expressions import ascii_lower, find_all_matches
from stallwatch.workspace import staged

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Host components that do not distinguish sites: user info, a leading "www.", a trailing dot and a default port.
_HOST_STRIP_PATTERN = r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443|:)?$"
# Query parameters used only for referral tracking.
_TRACKING_PARAMETER_PATTERN = r"^(?i:utm_\w*|gclid|fbclid|msclkid)(?:=|$)"


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and all its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def extract_host(url: Column) -> Column:
    """Extract the lowercase host, from the first `://` up to `/`, `?` or `#`.

    Returns an empty string if the URL is null or has no `://`.
    """
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, "www.", default port, fragment and tracking parameters. The path is decoded, and
    its empty and dot segments are resolved. The remaining query parameters are sorted.
    """

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    url = trim(url)
    host = regexp_replace(extract_host(url), _HOST_STRIP_PATTERN, "")
    # Escape plus signs first, because the decoder assumes form encoding and would turn them into spaces.
    path = coalesce(
        try_url_decode(replace(extract_path(url), lit("+"), lit("%2B"))),
        extract_path(url),
    )
    segments = aggregate(
        find_all_matches(path, "[^/]+"), array().cast("array<string>"), resolve_segment
    )
    parameters = F.filter(
        find_all_matches(_extract_url_part(url, 3), "[^&]+"),
        lambda parameter: ~parameter.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat_ws("/", host, segments), query))


def _best_matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule. Block rules take precedence on ties."""
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages_df: DataFrame,
    block_list_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = 16,
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule`, `verdict` and `listed` columns of `pages_df`.

    Both inputs must have a `url` column. A page is `listed` if its canonical URL matches that of a block list entry.
    The longest matching rule determines the verdict. If no rule matches, the page is blocked only if it is listed.

    A Bloom filter rules out almost all unlisted pages without a shuffle. Only candidate matches are shuffled for an
    exact hash join that removes false positives, so `bits_per_url` affects the cost but never the result.

    A URL that is null or has no `://` gets an empty host and path and is allowed; in the block list it is ignored.
    Duplicate pages are preserved, while block list entries are deduplicated. Block rules take precedence on ties.
    URLs are never truncated, and other page columns pass through. Either input may be empty.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A verdict is '{ALLOW}' or '{BLOCK}', not {sorted(invalid_verdicts)}."
        )
    url = col("url")
    blocked_urls_df = staged(
        block_list_df.select(canonical_url(url).alias("canonical")).distinct()
    ).dropna()
    parsed_df = pages_df.drop("host", "path", "rule", "verdict", "listed").select(
        struct("*").alias("page"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonical_url(url).alias("canonical"),
    )
    probed_df = BloomFilter.of(blocked_urls_df, "canonical", bits_per_url).probe(
        parsed_df, "canonical", "possible"
    )
    lookup_df = blocked_urls_df.withColumn("listed", lit(True)).hint("shuffle_hash")
    verified_df = probed_df.filter("possible").join(lookup_df, "canonical", "left")
    classified_df = verified_df.unionByName(
        probed_df.filter(~col("possible")), allowMissingColumns=True
    ).withColumns(
        {
            "listed": col("listed").isNotNull(),
            "rule": _best_matching_rule(col("host"), col("path"), rules),
        }
    )
    verdict = coalesce("rule.verdict", when(col("listed"), BLOCK).otherwise(ALLOW))
    return classified_df.select(
        "page.*",
        "host",
        "path",
        col("rule.name").alias("rule"),
        verdict.alias("verdict"),
        "listed",
    )
