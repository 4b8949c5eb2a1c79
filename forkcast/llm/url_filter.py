"""URL allowlist and blocklist filtering that propagates blocks to a page's aliases.

Implemented entirely with built-in DataFrame functions.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.components import connected_components
from forkcast.llm.frames import checkpoint_and_cleanup, unwrap, wrap
from forkcast.llm.urls import (
    address,
    extract_declared_targets,
    extract_host,
    normalize_mirror_url,
    extract_path,
    resolve_url,
)
from forkcast.operators.joins import is_small, lookup_join

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``filter_urls`` from a short list of ``(verdict, host, path)`` tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def alias_edges(
    pages: DataFrame, url_col: str = "url", html_col: str = "html", mirrors: bool = True
) -> DataFrame:
    """Return a ``(source, target)`` edge for each page's canonical link and meta refresh redirect.

    With ``mirrors``, each page also gets an edge to its own normalized URL (see ``normalize_mirror_url``).
    Pages without an absolute URL produce no edges, and null HTML produces no canonical or refresh edges.
    """
    source = F.col("source")
    page_targets = pages.select(
        F.col(url_col).alias("source"),
        extract_declared_targets(F.col(html_col)).alias("targets"),
    )
    targets = (
        F.array_append("targets", normalize_mirror_url(source))
        if mirrors
        else F.col("targets")
    )
    edges = page_targets.where(source.contains("://")).select(
        source, F.explode(targets).alias("target")
    )
    return edges.where(F.col("target") != "").select(
        source, resolve_url(F.col("target"), source).alias("target")
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, edges: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` columns to each page.

    ``rules`` has a ``verdict``, a lowercase ``host`` and a ``path``. A rule matches pages on its host or any
    subdomain whose path starts with the rule's path. The longest match wins, and ties go to allow.

    ``edges`` has the ``source`` and ``target`` of redirects and canonical links, from ``alias_edges``, a crawl
    log or both. URLs connected in either direction are aliases. A page with no matching rule is blocked if a rule
    blocks any of its aliases, crawled or not, and ``blocked_alias`` is the lexicographically smallest such alias.
    Otherwise it is allowed. An explicitly allowed page is never blocked through an alias.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed. Duplicate
    rows get identical results, and empty input returns an empty DataFrame.
    """
    source = F.col("source")
    target = F.col("target")
    url = F.col("url")
    edges = checkpoint_and_cleanup(
        edges.select(source, target).where(address(source) != address(target)),
        "alias-edges",
    )
    all_urls = pages.select(F.col(url_col).alias("url")).union(
        edges.select(F.explode(F.array(source, target)))
    )
    rule_matches = checkpoint_and_cleanup(
        _match_url_rules(all_urls, rules), "ruled-urls"
    )

    components = connected_components(edges.select(address(source), address(target)))
    blocked_urls = rule_matches.where(~F.col("allowed")).select(
        url, address(url).alias("node")
    )
    blocked_components = (
        lookup_join(blocked_urls, components, "node", "url", "inner")
        .groupBy("component")
        .agg(F.min(url).alias("cause"))
    )
    blocked_nodes = lookup_join(
        components,
        checkpoint_and_cleanup(blocked_components, "blocked-components"),
        "component",
        "node",
        "inner",
    )

    keyed_pages = wrap(pages, url=F.col(url_col), node=address(F.col(url_col)))
    joined = _size_aware_join(
        _size_aware_join(keyed_pages, rule_matches, "url"),
        checkpoint_and_cleanup(blocked_nodes.select("node", "cause"), "aliases"),
        "node",
    )
    return unwrap(
        joined,
        host=extract_host(url),
        path=extract_path(url),
        rule=F.col("rule"),
        verdict=F.when(F.coalesce("allowed", F.col("cause").isNull()), ALLOW).otherwise(
            BLOCK
        ),
        blocked_alias=F.when(F.col("rule").isNull(), F.col("cause")),
    )


def _size_aware_join(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Broadcast join ``lookup_df`` if it is small; otherwise rely on AQE to handle skewed keys in ``df``."""
    return df.join(
        F.broadcast(lookup_df) if is_small(lookup_df) else lookup_df, on, how
    )


def _match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(url, rule, allowed)`` for each distinct URL that matches a rule, joining on host suffixes."""
    max_host_labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    parsed_urls = urls.select(
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("page_path"),
    )
    suffixes = F.array_distinct(
        F.array(
            *(F.substring_index("host", ".", -n) for n in range(1, max_host_labels + 1))
        )
    )
    candidates = parsed_urls.withColumn("host", F.explode(suffixes)).where(
        F.col("host") != ""
    )
    matches = _size_aware_join(
        candidates, rules.select("verdict", "host", "path"), "host", "inner"
    )
    rule = F.concat("host", "path")
    priority = F.struct(
        F.length(rule), (F.col("verdict") == ALLOW).alias("allowed"), rule.alias("rule")
    )
    matches = matches.where(
        F.col("page_path").startswith(F.col("path"))
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    return (
        matches.groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.allowed")
    )
