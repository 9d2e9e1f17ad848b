"""Filter URLs by host/path rules and a URL blocklist, using only native Spark expressions.

Each URL is expanded into a few candidate join keys that could match a rule or blocklist entry. A
blocked Bloom filter drops nearly all non-matching keys map-side. An exact hash join then removes
the false positives, so the blocklist can be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    isnull,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from tillroll.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from tillroll.llm.documents import ascii_lower, let, text_or_empty
from tillroll.operators.joins import null_safe_join
from tillroll.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"
# Percent-encoded unreserved characters (letters, digits and "-._~"), which are safe to decode.
UNRESERVED_ESCAPE_PATTERN = r"%(?i:2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return each input row's id, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` (allow or block). A rule matches its host
    and all subdomains when its path is a prefix of the URL's path. The longest match wins, and block
    wins ties. If no rule matches, a page is blocked when ``blocklist`` has a ``url`` with the same
    canonical form (see :func:`canonicalize_url`), and allowed otherwise.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. URL length is
    unlimited. Rules without a host or verdict are ignored, and a rule without a path matches every
    path. Ids are passed through unchanged, and duplicate rows, rules and blocklist entries do not
    affect verdicts. Other columns are ignored, and any input may be empty.
    """
    lookup, metrics = materialize_with_metrics(
        _build_rule_lookup(rules)
        .unionByName(_build_blocklist_lookup(blocklist), allowMissingColumns=True)
        .distinct(),
        n_keys=count("*"),
        # The size of both sets is bounded by the length of the longest rule.
        n_labels=collect_set("n_labels"),
        path_lengths=collect_set("path_length"),
    )
    bloom = BlockedBloomFilter.of(lookup.select("key"), metrics["n_keys"], max_blocks)

    url = col("url")
    parsed = pages.select(
        col(id_col).alias("id"), text_or_empty(url_col).alias("url")
    ).withColumns(
        {
            "host": extract_host(url),
            "path": path(url),
            "canonical_url": canonicalize_url(url),
        }
    )
    probes = parsed.select(
        "url",
        explode(
            _candidate_join_keys(metrics["n_labels"], metrics["path_lengths"])
        ).alias("key"),
    )
    precedence = struct(length("rule").alias("length"), "verdict", "rule")
    matches = materialize(
        bloom.possible_hits(probes)
        .join(lookup.hint("shuffle_hash"), "key")
        .groupBy("url")
        .agg(F.max(precedence).alias("best"), bool_or(isnull("rule")).alias("listed"))
    )
    release_materialized(lookup, bloom.blocks)
    return null_safe_join(parsed, matches, ["url"], "left").select(
        col("id").alias(id_col),
        "host",
        "path",
        "best.rule",
        coalesce("best.verdict", lit("allow")).alias("verdict"),
        "canonical_url",
        coalesce("listed", lit(False)).alias("listed"),
    )


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to the next slash, query or fragment, lowercasing ASCII letters."""
    return ascii_lower(regexp_extract(url, URL_PARTS_PATTERN, 1))


def path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(url, URL_PARTS_PATTERN, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, default port, ``www.``, fragment, tracking parameters and empty path
    segments. Decodes unreserved characters, resolves dot segments and sorts the remaining parameters.
    """

    def resolve_segment(segments: Column, segment: Column) -> Column:
        parent = F.slice(segments, 1, greatest(size(segments) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(segments, segment))

    def normalize(url: Column) -> Column:
        host = regexp_replace(
            extract_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", ""
        )
        unresolved = array_remove(array_remove(split(path(url), "/"), ""), ".")
        resolved = aggregate(unresolved, array().cast("array<string>"), resolve_segment)
        segments = when(url.contains("/.."), resolved).otherwise(unresolved)
        params = split(regexp_extract(url, URL_PARTS_PATTERN, 3), "&")
        filtered_params = F.filter(
            params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN)
        )
        query = nullif(array_join(sort_array(filtered_params), "&"), lit(""))
        return concat(
            nullif(host, lit("")),
            lit("/"),
            concat_ws("?", array_join(segments, "/"), query),
        )

    return let(
        when(url.contains("%"), _decode_unreserved_escapes(url)).otherwise(url),
        normalize,
    )


def _decode_unreserved_escapes(url: Column) -> Column:
    escapes = regexp_extract_all(url, lit(UNRESERVED_ESCAPE_PATTERN), 0)
    characters = transform(
        escapes, lambda escape: unhex(substring(escape, 2, 2)).cast("string")
    )
    return array_join(
        zip_with(
            split(url, UNRESERVED_ESCAPE_PATTERN),
            characters,
            lambda a, b: concat_ws("", a, b),
        ),
        "",
    )


def _build_rule_lookup(rules: DataFrame) -> DataFrame:
    normalized = rules.select(
        ascii_lower(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    return normalized.filter("host != '' AND verdict IN ('allow', 'block')").select(
        _rule_key(col("host"), col("path")).alias("key"),
        concat("host", "path").alias("rule"),
        "verdict",
        size(split("host", r"\.")).alias("n_labels"),
        length("path").alias("path_length"),
    )


def _build_blocklist_lookup(blocklist: DataFrame) -> DataFrame:
    return blocklist.select(
        canonicalize_url(text_or_empty("url")).alias("key"),
        lit("block").alias("verdict"),
    ).dropna()


def _rule_key(rule_host: Column, rule_path: Column) -> Column:
    """Build a rule's join key. Hosts, paths and canonical URLs never contain ``#``, so keys cannot collide."""
    return concat(rule_host, lit("#"), rule_path)


def _candidate_join_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Return a page's canonical URL and a key per host suffix and path prefix pair, at the lengths rules use."""
    size_arrays = [
        array(*map(lit, sorted(sizes))).cast("array<int>")
        for sizes in (label_counts, path_lengths)
    ]
    host_suffixes = transform(
        size_arrays[0],
        lambda n: call_function("substring_index", col("host"), lit("."), -n),
    )
    keys = transform(
        host_suffixes,
        lambda suffix: transform(
            size_arrays[1], lambda n: _rule_key(suffix, left("path", n))
        ),
    )
    return array_compact(
        array_append(array_distinct(flatten(keys)), col("canonical_url"))
    )
