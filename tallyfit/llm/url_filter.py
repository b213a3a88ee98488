"""Classify URLs with host and path rules, and propagate the verdicts to their aliases."""

from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from tallyfit.llm.components import connected_components
from tallyfit.llm.words import decode_texts
from tallyfit.operators.joins import prepare_lookup_table
from tallyfit.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Query parameters that identify the traffic source and do not affect page content.
_TRACKING_PARAMS = r"(?<=[?&])(?:utm_\w+|gclid|fbclid)=[^&]*&?"

# Also match comments and scripts so that tags inside them are skipped.
_HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_LINK = r"""(?is)^link(?=.*\srel\s*=\s*["']?\s*canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_META_REFRESH = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,\s]url\s*=\s*["']?([^"'\s]+)"""


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify the URL of each page as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``reason`` and ``alias_group``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches by path prefix on
    its host and all subdomains. The longest matching rule applies, and ties resolve to allow.
    Rules with a null host or verdict are ignored, and a null path matches every path.

    URLs are aliases if they are in the same connected component. Edges come from canonical links
    and meta refreshes in ``html``, from ``(url, target)`` rows in ``redirects``, and from stripping
    tracking parameters. Scheme and fragment are ignored, and an alias need not appear in ``pages``.
    A URL that matches a rule takes that rule's verdict (``reason`` is ``rule``). Otherwise it
    inherits the verdict of an alias that matches a rule, with allow taking precedence over block
    (``alias``). If there is no such alias, it is allowed (``default``).

    Every input row produces one output row, including duplicates and rows with a null ID. A URL
    that is null or lacks ``://`` has an empty host and path and no aliases. The entire HTML
    document is scanned, and null HTML yields no links.
    """
    rules, max_host_labels = _prepare_rules(rules)
    tags = regexp_extract_all(col("html").cast("string"), lit(_HEAD_TAGS))
    urls = materialize(
        pages.select(
            "page_id",
            col("url").cast("string"),
            array_remove(transform(tags, _extract_link_target), "").alias("targets"),
        )
    )
    links = urls.select("url", explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(
            redirects.selectExpr("string(url)", "string(target)").dropna()
        )

    normalized_url = _normalize_url(col("url"))
    target_url = arrow_udf(_resolve_urls, "string")("url", "target")
    edges = materialize(
        links.select(
            normalized_url.alias("one"), _normalize_url(target_url).alias("other")
        )
    )
    vertices = edges.select(explode(array("one", "other")).alias("address"))
    addresses = vertices.union(urls.select(normalized_url)).filter(
        col("address").isNotNull()
    )
    address_rules = materialize(_with_longest_rule(addresses, rules, max_host_labels))

    tracking_edges = address_rules.select(
        "address", _strip_tracking_params(col("address"))
    )
    components = connected_components(edges.union(tracking_edges)).toDF(
        "address", "alias_group"
    )
    address_groups = address_rules.join(components.hint("merge"), "address", "left")
    address_groups = materialize(
        address_groups.withColumn("alias_group", coalesce("alias_group", "address"))
    )
    # "allow" sorts before "block", so taking the minimum per group gives it precedence.
    group_verdicts = address_groups.groupBy("alias_group").agg(
        F.min("verdict").alias("inherited"),
        count_if(col("rule").isNull()).alias("n_open"),
    )
    group_verdicts = prepare_lookup_table(
        group_verdicts.filter("n_open > 0 AND inherited IS NOT NULL")
    )

    page_verdicts = urls.withColumn("address", normalized_url).join(
        address_groups, "address", "left"
    )
    reason = when(col("rule").isNotNull(), "rule").when(
        col("inherited").isNotNull(), "alias"
    )
    return page_verdicts.join(group_verdicts, "alias_group", "left").select(
        "page_id",
        _extract_host(col("url")).alias("host"),
        _extract_url_part(col("url"), 2).alias("path"),
        "rule",
        coalesce("verdict", "inherited", lit(ALLOW)).alias("verdict"),
        reason.otherwise("default").alias("reason"),
        "alias_group",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _extract_host(url: Column) -> Column:
    return _ascii_lower(_extract_url_part(url, 1))


def _normalize_url(url: Column) -> Column:
    """Reduce a URL to its host, path and query, which form its key in the alias graph."""
    return when(
        url.contains("://"),
        concat(
            _extract_host(url), _extract_url_part(url, 2), _extract_url_part(url, 3)
        ),
    )


def _strip_tracking_params(address: Column) -> Column:
    query = regexp_replace(
        regexp_extract(address, r"(?s)\?.*", 0), _TRACKING_PARAMS, ""
    )
    return concat(substring_index(address, "?", 1), rtrim(query, lit("?&")))


def _extract_link_target(tag: Column) -> Column:
    return concat(
        regexp_extract(tag, _CANONICAL_LINK, 1), regexp_extract(tag, _META_REFRESH, 1)
    )


def _resolve_urls(urls: pa.Array, targets: pa.Array) -> pa.Array:
    def resolve_url(base_url: str, target: str) -> str | None:
        try:
            return urljoin(base_url, unescape(target) if ";" in target else target)
        except ValueError:
            return None

    return pa.array(
        map(resolve_url, decode_texts(urls), decode_texts(targets)), pa.string()
    )


def _prepare_rules(rules: DataFrame) -> tuple[DataFrame, int]:
    """Return the validated rules as a lookup table, and the maximum label count of their hosts."""
    rules = rules.dropna(subset=["verdict", "host"]).select(
        "verdict",
        _ascii_lower(col("host")).alias("rule_host"),
        coalesce("path", lit("")).alias("rule_path"),
    )
    rules = prepare_lookup_table(rules)
    invalid_verdict_col = when(~col("verdict").isin(ALLOW, BLOCK), col("verdict"))
    host_labels = split("rule_host", r"\.")
    max_host_labels, invalid_verdict = rules.agg(
        F.max(size(host_labels)), F.max(invalid_verdict_col)
    ).first()
    if invalid_verdict is not None:
        raise ValueError(
            f"a rule's verdict must be {ALLOW} or {BLOCK}, not {invalid_verdict!r}"
        )
    return rules, max_host_labels or 1


def _with_longest_rule(
    addresses: DataFrame, rules: DataFrame, max_host_labels: int
) -> DataFrame:
    """Join on host suffixes to find each distinct address's longest ``rule`` and ``verdict``."""
    url = concat(lit("://"), "address")
    url_parts = addresses.select(
        "address",
        _extract_host(url).alias("host"),
        _extract_url_part(url, 2).alias("path"),
    )
    suffixes = [substring_index("host", ".", -n) for n in range(1, max_host_labels + 1)]
    candidates = url_parts.withColumn(
        "suffix", explode(array_distinct(array(*suffixes)))
    )
    join_condition = (col("suffix") == col("rule_host")) & col("path").startswith(
        col("rule_path")
    )
    rule = concat("rule_host", "rule_path")
    sort_key = struct((-length(rule)).alias("brevity"), "verdict", rule.alias("rule"))
    best_match = F.min(when(col("verdict").isNotNull(), sort_key)).alias("best")
    matched = (
        candidates.join(rules, join_condition, "left")
        .groupBy("address")
        .agg(best_match)
    )
    return matched.select("address", "best.rule", "best.verdict")
