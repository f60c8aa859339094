"""URL normalisation as Spark expressions, so the same address written in
different ways (host case, tracking parameters, fragments, trailing slashes)
becomes one key."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Query parameters with this prefix only track campaigns and are dropped.
TRACKING_PREFIX = "utm_"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url: Column | str) -> Column:
    return F.lower(F.try_parse_url(F.trim(_c(url)), F.lit("HOST")))


def normalize_url(url: Column | str) -> Column:
    """Trimmed URL with lower-case scheme and authority, no fragment, no
    ``utm_`` query parameters (others kept in order) and no trailing slash
    after a non-empty path; null unless an absolute http(s) URL with a host."""
    u = F.trim(_c(url))
    scheme = F.lower(F.try_parse_url(u, F.lit("PROTOCOL")))
    host = F.try_parse_url(u, F.lit("HOST"))
    auth = F.lower(F.try_parse_url(u, F.lit("AUTHORITY")))
    path = F.coalesce(F.try_parse_url(u, F.lit("PATH")), F.lit(""))
    path = F.when((F.length(path) > 1) & path.endswith("/"), F.regexp_replace(path, "/+$", "")).otherwise(path)
    query = F.try_parse_url(u, F.lit("QUERY"))
    kept = F.array_join(F.filter(F.split(query, "&"),
                                 lambda p: ~p.startswith(TRACKING_PREFIX) & (p != "")), "&")
    q = F.when(query.isNotNull() & (kept != ""), F.concat(F.lit("?"), kept)).otherwise(F.lit(""))
    ok = scheme.isin("http", "https") & host.isNotNull() & (host != "")
    return F.when(ok, F.concat(scheme, F.lit("://"), auth, path, q))
