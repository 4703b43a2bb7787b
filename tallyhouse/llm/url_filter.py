"""Classify URLs using a small set of site rules and a block list of any size.

The list is summarized in a blocked Bloom filter of bounded size that fits in each task's memory.
URLs that miss the filter need no shuffle; only possible matches are joined with the full list.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bloom import FILTER_BYTES, BlockedBloomFilter
from tallyhouse.llm.frames import text_or_empty
from tallyhouse.llm.words import ascii_lower
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.scratch import stage

_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking parameters, which identify only the traffic source.
_TRACKING_PARAMETER = r"^(utm_[^=]*|gclid|fbclid|msclkid)(=|\z)"
_RESULT_COLUMNS = "host", "path", "canonical_url", "rule", "listed", "verdict"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` to ``/``, ``?`` or ``#``, else ''."""
    return ascii_lower(F.regexp_extract(url, _URL_PARTS, 1))


def extract_path(url: Column) -> Column:
    return F.regexp_extract(url, _URL_PARTS, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, fragment, tracking parameters, index page
    and redundant slashes, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        extract_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", ""
    )
    path = F.regexp_replace(
        F.regexp_replace(extract_path(url), "//+", "/"), r"/(index\.html?)?\z", ""
    )
    parameters = F.filter(
        F.split(F.regexp_extract(url, _URL_PARTS, 3), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[Rule] = (),
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``rule``, ``listed`` and ``verdict``.

    The longest matching rule applies, with block rules taking precedence on ties. If none matches,
    a page is blocked if and only if its canonical URL equals that of a ``url`` in ``block_list``.
    A URL that is null or lacks ``://`` gets an empty host and path and is allowed; such URLs are
    ignored in the block list. The result has one row per row of ``pages``, even if either input
    contains duplicates.
    """
    url = text_or_empty("url")
    canonical = canonicalize_url(url).alias("canonical_url")
    blocked_urls = stage(
        block_list.select(canonical).dropna().distinct(), "listed-urls"
    )
    bloom = BlockedBloomFilter(blocked_urls, "canonical_url", filter_bytes)

    url_cols = (
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonical,
    )
    probed = bloom.probe(pages.select(F.struct("*").alias("row"), *url_cols))
    entries = blocked_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    candidates = lookup(probed.filter("possible"), entries, "canonical_url")
    misses = probed.filter("NOT possible")
    result = candidates.unionByName(misses, allowMissingColumns=True).fillna(
        {"listed": False}
    )

    rule = _match_rule(rules)
    list_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    result = result.withColumns(
        {"rule": rule[0], "verdict": F.coalesce(rule[1], list_verdict)}
    )
    input_cols = [name for name in pages.columns if name.lower() not in _RESULT_COLUMNS]
    return result.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *_RESULT_COLUMNS
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return ``[name, verdict]`` of the highest-priority matching rule, or null if none matches."""
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    dotted_host = F.concat(F.lit("."), "host")
    cases = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(*cases, F.lit(None).cast("ARRAY<STRING>"))
