"""Column expressions for parsing and normalizing URLs, and for extracting canonical and redirect URLs from HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

_INERT_HTML = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical["'\s/>])[^<>]*>"""
_REFRESH_TAG = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh["'\s/>])[^<>]*>"""
_CANONICAL_TARGET = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]*)"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?\s*([^"'\s>]*)"""

# URL components that sites add without changing the page content.
_MIRROR_PREFIX = r"\A(?:www|m|amp)\.(?=.*\.)"
_INDEX_SUFFIX = r"/(?:index\.(?:html?|php))?\z"
_TRACKING_PARAMETER = r"(?<=[?&])(?:utm_\w+|fbclid|gclid)=[^&]*&?"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty if absent."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host to ``?``, ``#`` or the end of the URL."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def address(url: Column) -> Column:
    """Return a page key made of host, path and query, without scheme or fragment. Null if there is no host."""
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        F.nullif(extract_host(url), F.lit("")), path, _extract_url_part(url, 3)
    )


def normalize_mirror_url(url: Column) -> Column:
    """Strip any mobile or ``www`` prefix, trailing slash or index file, and tracking parameters from the URL."""
    query = F.regexp_replace(
        F.regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAMETER, ""),
        r"[?&]\z",
        "",
    )
    host = F.regexp_replace(extract_host(url), _MIRROR_PREFIX, "")
    path = F.regexp_replace(extract_path(url), _INDEX_SUFFIX, "")
    return F.concat(F.lit("https://"), host, path, query)


def extract_declared_targets(html: Column) -> Column:
    """Return the unresolved targets of the first canonical link and the first meta refresh; empty where absent.

    Tags inside comments and scripts are ignored.
    """
    cleaned_html = F.regexp_replace(html, _INERT_HTML, "")
    targets = (
        F.replace(
            F.regexp_extract(
                F.regexp_extract(cleaned_html, tag_pattern, 0), target_pattern, 1
            ),
            F.lit("&amp;"),
            F.lit("&"),
        )
        for tag_pattern, target_pattern in (
            (_CANONICAL_TAG, _CANONICAL_TARGET),
            (_REFRESH_TAG, _REFRESH_TARGET),
        )
    )
    return F.when(
        html.rlike("<(?i:link|meta)[^<>]*(?i:canonical|refresh)"), F.array(*targets)
    ).otherwise(F.array())


def resolve_url(link: Column, base_url: Column) -> Column:
    """Resolve ``link`` against ``base_url`` to an absolute URL."""
    scheme = F.substring_index(base_url, "://", 1)
    origin = F.concat(scheme, F.lit("://"), extract_host(base_url))
    leading_dots = r"\A(?:\.\.?/)*+"
    segments = F.split(extract_path(base_url), "/")
    depth = (
        F.size(segments)
        - 1
        - F.regexp_count(F.regexp_extract(link, leading_dots, 0), F.lit(r"\.\./"))
    )
    directory = F.array_join(F.slice(segments, 1, F.greatest(depth, F.lit(1))), "/")
    return (
        F.when(link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, extract_path(base_url), link))
        .when(link.startswith("#"), base_url)
        .otherwise(
            F.concat(
                origin, directory, F.lit("/"), F.regexp_replace(link, leading_dots, "")
            )
        )
    )
