"""URL-based allow and block filtering of pages in Spark SQL."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.functions.columns import evaluate_once, first_match
from beatlens.llm.bloom import BITS_PER_KEY, MAX_FILTER_BYTES, BlockedBloomFilter
from beatlens.llm.frames import unwrap_columns, wrap_columns
from beatlens.operators.joins import salted_join, union_tables
from beatlens.runtime import materialize_with_metrics

# Captures the host, path and query after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Stripped when normalizing a host: credentials, "www.", a trailing dot and default ports.
HOST_NOISE_PATTERN = r"^(.*@)?(www\.)?|\.?(:80|:443)?\z"
# Tracking and empty query parameters, which do not identify the page.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid|ref)?(=|\z)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host; empty if the URL is null or has no "://"."""
    return F.translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path without query or fragment; empty if the URL is null or has no "://"."""
    return _url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Normalizes the host, removes the scheme, fragment, tracking parameters and repeated or trailing
    slashes, and sorts the remaining query parameters.
    """
    host = F.nullif(F.regexp_replace(url_host(url), HOST_NOISE_PATTERN, ""), F.lit(""))
    path = F.regexp_replace(url_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        F.split(_url_part(url, 3), "&"), lambda p: ~p.rlike(TRACKING_PARAMETER_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(host, F.concat_ws("?", path, query))


def apply_url_rules(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_key: int = BITS_PER_KEY,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` to pages.

    The longest matching rule applies; ties prefer the longer host, then "block". If no rule
    matches, a page is blocked when its canonical ``url`` matches one in ``block_list``. Only pages
    that pass a Bloom filter of the list are shuffled, for a hash join that removes false positives.
    The filter is broadcast and capped at ``max_filter_bytes``; its size does not affect results.

    A URL that is null or has no "://" has an empty host and path, matches nothing and is allowed.
    Each page row is returned exactly once, regardless of duplicates or nulls in either table.
    """
    canonical = evaluate_once(canonical_url=canonical_url(F.col("url")))
    blocked_urls = block_list.select(canonical).dropna().distinct()
    blocked_urls, metrics = materialize_with_metrics(blocked_urls, count=F.count("*"))
    bloom = BlockedBloomFilter.build(
        blocked_urls, metrics["count"], bits_per_key, max_filter_bytes
    )

    canonicalized = wrap_columns(pages, url=F.col("url")).select("*", canonical)
    probed = bloom.probe(canonicalized, "canonical_url", "possible")
    flagged = blocked_urls.withColumn("listed", F.lit(True))
    joined = salted_join(
        probed.filter("possible"), flagged, ["canonical_url"], "left", "shuffle_hash"
    )

    ranked_rules = sorted(
        rules, key=lambda r: (len(r.name), len(r.host), r.verdict), reverse=True
    )
    cases = [(rule.fits(F.col("host"), F.col("path")), rule) for rule in ranked_rules]
    list_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    classified = (
        union_tables(joined, probed.filter("NOT possible"))
        .withColumn("listed", F.col("listed").isNotNull())
        .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
        .withColumn(
            "rule", first_match((cond, r.name) for cond, r in cases).cast("string")
        )
        .withColumn(
            "verdict",
            first_match(((cond, r.verdict) for cond, r in cases), list_verdict),
        )
    )
    return unwrap_columns(
        classified, "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def _url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, group_index)
