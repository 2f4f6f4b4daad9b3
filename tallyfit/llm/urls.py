"""Allow or block URLs using rules and a page blocklist, both of any size, without UDFs.

Each URL is expanded into the few canonical lookup keys that could match it. A blocked Bloom filter
of the listed entries discards nearly all of these keys map-side. The rest go through an exact
hash join, which removes the filter's false positives.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from tallyfit.llm.bloom import BlockedBloomFilter
from tallyfit.llm.corpus import expand_row_columns
from tallyfit.operators.joins import lookup
from tallyfit.sources.scratch import Measured, materialize

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = "^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    filter_bytes: int = 2**25,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    ``rules`` has ``rule``, a host and path prefix such as ``example.net/en/``, and ``verdict``,
    which blocks unless it is ``allow``. A rule matches its host and all subdomains when the path
    starts with its prefix. The longest rule takes precedence, and ties go to a blocking rule. An
    unmatched URL has a null ``rule`` and is blocked only if it is in the ``url`` column of
    ``blocklist``, compared by :func:`canonical_url`. ``filter_bytes`` caps the Bloom filter size
    and does not affect the result.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Rules and
    blocklist URLs without a host are ignored. Each row is evaluated on its full URL alone,
    regardless of the URL's length or frequency. Empty ``pages`` produce an empty result.
    """
    entries = _build_rule_lookup(rules, blocklist)
    bloom = BlockedBloomFilter.build(
        entries.frame, col("entry"), entries.rows, filter_bytes
    )
    url = col("url")
    parsed = pages.select(
        struct("*").alias("row"),
        url,
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    candidate_keys = _candidate_rule_keys(entries.frame)
    if blocklist is not None:
        candidate_keys = array_append(candidate_keys, _page_lookup_key(url))
    candidates = parsed.select(url, explode(candidate_keys).alias("entry")).filter(
        bloom.might_contain(col("entry"))
    )
    precedence = struct(F.length("rule").alias("length"), "verdict", "rule")
    hinted_entries = entries.narrowed_to(entries.frame.hint("shuffle_hash"))
    best_matches = materialize(
        lookup(
            candidates, entries if entries.fits_broadcast else hinted_entries, ["entry"]
        )
        .filter("verdict IS NOT NULL")
        .groupBy(url)
        .agg(F.max(precedence).alias("winner"))
    )
    output_cols = expand_row_columns(
        pages,
        host=col("host"),
        path=col("path"),
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", lit("allow")),
    )
    return _join_best_matches(parsed, best_matches, filter_bytes).select(*output_cols)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text from the first ``://`` to ``/``, ``?`` or ``#``, or ''."""
    return _ascii_lower(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def url_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``, or '' if there is none."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of a page, such as ``example.org/a?x=1&y=2``.

    Scheme, user, ``www.``, default port, final slashes, tracking parameters and fragment are
    dropped, and the other parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    params = split(regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    non_tracking_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = nullif(array_join(sort_array(non_tracking_params), "&"), lit(""))
    return concat_ws("?", concat(host, rtrim(url_path(url), lit("/"))), query)


def _join_best_matches(
    pages: DataFrame, best_matches: Measured, filter_bytes: int
) -> DataFrame:
    """Join matches on URL. If a shuffle is needed, a Bloom filter lets definite misses skip it."""
    if best_matches.fits_broadcast:
        return lookup(pages, best_matches, ["url"])
    url = col("url")
    bloom = BlockedBloomFilter.build(
        best_matches.frame, url, best_matches.rows, filter_bytes
    )
    joined = lookup(pages.filter(bloom.might_contain(url)), best_matches, ["url"])
    return joined.unionByName(
        pages.filter(~bloom.might_contain(url)), allowMissingColumns=True
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _page_lookup_key(url: Column) -> Column:
    """Build a blocklist key. No host starts with ``#``, so it cannot collide with a rule key."""
    return concat(lit("#"), canonical_url(url))


def _build_rule_lookup(rules: DataFrame, blocklist: DataFrame | None) -> Measured:
    """Build one row per ``entry`` with its ``verdict`` and ``rule`` (null for blocklist pages)."""
    host = substring_index("rule", "/", 1)
    rule = concat(_ascii_lower(host), substr("rule", F.length(host) + 1))
    verdict = when(col("verdict") == "allow", "allow").otherwise("block")
    entries = rules.filter(host.rlike("^[^#]")).select(
        rule.alias("entry"), rule.alias("rule"), verdict.alias("verdict")
    )
    if blocklist is not None:
        url = col("url")
        with_host = blocklist.filter(url_host(url) != "")
        entries = entries.union(
            with_host.select(_page_lookup_key(url), lit(None), lit("block"))
        )
    return materialize(
        entries.groupBy("entry", "rule").agg(F.max("verdict").alias("verdict"))
    )


def _candidate_rule_keys(entries: DataFrame) -> Column:
    """Build keys from ``host`` and ``path`` for the label counts and path lengths used by rules."""
    host = substring_index("rule", "/", 1)
    label_counts, path_lengths = entries.agg(
        collect_set(array_size(split(host, r"\."))),
        collect_set(F.length("rule") - F.length(host)),
    ).first()
    domains = transform(
        lit(sorted(label_counts)).cast("array<int>"),
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )
    prefix_lengths = F.filter(
        lit(sorted(path_lengths)).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )

    def build_domain_keys(domain: Column) -> Column:
        return transform(
            prefix_lengths, lambda length: concat(domain, left("path", length))
        )

    return flatten(transform(array_distinct(domains), build_domain_keys))
