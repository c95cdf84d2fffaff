"""Column expressions for URLs and for HTTP response status lines and headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    char,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    left,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

_URL_PATTERN = r"(?s)^(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid)(=|$)"
_HEADER_LINE_PATTERN = r"(?m)^([!#-'*+.0-9A-Z^-z|~-]+):[ \t]*([^\r\n]*?)[ \t]*\r?$"
_DATE_PATTERN = r"(\d\d)[ -]([A-Za-z]{3})[ -](?:\d\d)?(\d\d) (\d\d:\d\d:\d\d)"

# Headers that a 304 response must not update: hop-by-hop headers and those that describe the stored body.
PROTECTED_HEADERS = (
    "connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization proxy-connection "
    "te trailer transfer-encoding upgrade content-encoding content-length content-md5 content-range content-type"
).split()


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is null or blank.

    Lowercases the scheme and host. Removes angle brackets, a default port, the host's trailing dot, the
    fragment, tracking parameters and dot segments. Sorts query parameters, decodes percent-encoded unreserved
    characters and uppercases other escapes. ``http`` and ``https`` stay distinct.
    """
    trimmed = regexp_replace(url, r"^[\s<]+|[\s>]+$", "")
    scheme, authority, path, query = (
        regexp_extract(trimmed, _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = regexp_replace(
        lower(concat(scheme, lit("://"), authority)), r"\.(?=:\d*$|$)", ""
    )
    origin = regexp_replace(
        origin, r"^(http://.*):(?:80)?$|^(https://.*):(?:443)?$", "$1$2"
    )
    query_params = F.filter(
        split(_normalize_percent_encoding(query), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    base_url = concat(origin, _remove_dot_segments(_normalize_percent_encoding(path)))
    full_url = concat_ws(
        "?", base_url, nullif(array_join(sort_array(query_params), "&"), lit(""))
    )
    return when(authority != "", full_url).otherwise(nullif(trimmed, lit("")))


def parse_status_code(head: Column) -> Column:
    """Extract the status code from a response head, or null if it does not begin with a status line."""
    return regexp_extract(head, r"^HTTP/[\d.]+ +(\d{3})\b", 1).try_cast("int")


def parse_headers(head: Column) -> Column:
    """Parse headers into an ordered array of ``(name, value)``, lowercasing names and unfolding continuation lines."""
    unfolded = regexp_replace(coalesce(head, lit("")), r"\r?\n[ \t]+", " ")
    names, values = (
        regexp_extract_all(unfolded, lit(_HEADER_LINE_PATTERN), group)
        for group in (1, 2)
    )
    return zip_with(
        names,
        values,
        lambda name, value: struct(lower(name).alias("name"), value.alias("value")),
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of a header, or null if it is missing."""
    return get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def validators_match(stored_headers: Column, new_headers: Column) -> Column:
    """Check whether a 304 response validates a stored one (RFC 9111, 4.3.4); null if they share no validator.

    ETag takes precedence over Last-Modified, and a strong ETag in the 304 does not match a stored weak one.
    """
    stored_etag = get_header(stored_headers, "etag")
    new_etag = get_header(new_headers, "etag")
    etags_match = (new_etag == stored_etag) | (
        new_etag == concat(lit("W/"), stored_etag)
    )
    stored_date, new_date = (
        lower(
            regexp_replace(
                get_header(headers, "last-modified"),
                f"^.*?{_DATE_PATTERN}.*$",
                "$1 $2 $3 $4",
            )
        )
        for headers in (stored_headers, new_headers)
    )
    return coalesce(etags_match, stored_date == new_date)


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert the headers that a 304 response is allowed to update into the stored headers (RFC 9111, 3.2)."""
    connection_options = split(
        lower(coalesce(get_header(new_headers, "connection"), lit(""))), r"\s*,\s*"
    )
    excluded_names = concat(lit(PROTECTED_HEADERS), connection_options)
    updates = F.filter(
        new_headers, lambda header: ~array_contains(excluded_names, header["name"])
    )

    def apply_updates(allowed: Column) -> Column:
        return concat(
            F.filter(
                stored_headers,
                lambda header: ~array_contains(allowed["name"], header["name"]),
            ),
            allowed,
        )

    # Bind the updates to a lambda argument so they are evaluated once instead of once per stored header.
    return transform(array(updates), apply_updates)[0]


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        escape = upper(left(part, lit(3)))
        rest = substr(part, lit(4))
        character = char(conv(right(escape, lit(2)), 16, 10).cast("int"))
        decoded = when(character.rlike(r"[\w.~-]"), character).otherwise(escape)
        return when(part.rlike(r"^%\p{XDigit}{2}"), concat(decoded, rest)).otherwise(
            part
        )

    return array_join(transform(split(text, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, "/[^/]*$", "")
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    segments = split(
        regexp_replace(substr(path, lit(2)), r"(^|/)(\.\.?)$", "$1$2/"), "/"
    )
    return aggregate(segments, lit(""), resolve_segment)
