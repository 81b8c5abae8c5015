"""Column expressions for parsing and tokenizing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flintmill.functions.columns import ColumnOrName
from flintmill.llm.documents import null_to_empty

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _extract_url_part(url: ColumnOrName, group_idx: int) -> Column:
    return F.regexp_extract(null_to_empty(url), _URL_PATTERN, group_idx)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`.

    Only ASCII letters are lowercased. Returns an empty string if there is no host.
    """
    return _lower_ascii(_extract_url_part(url, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def url_section(url: ColumnOrName) -> Column:
    """Extract the top-level directory of the path; empty if there is none."""
    return F.regexp_extract(url_path(url), r"\A/([^/]*)/", 1)


def url_tokens(url: ColumnOrName) -> Column:
    """Return the full host and the distinct host, path and query words, prefixed by component."""

    def tokenize(prefix: str, text: Column, pattern: str = r"\p{L}+") -> Column:
        words = F.regexp_extract_all(_lower_ascii(text), F.lit(pattern), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    host, path, query = (_extract_url_part(url, group_idx) for group_idx in (1, 2, 3))
    site = tokenize("site", host, "(?s).+")
    return F.array_distinct(
        F.concat(
            site,
            tokenize("host", host),
            tokenize("path", path),
            tokenize("query", query),
        )
    )
