"""Column expressions for parsing and tokenizing URLs. Null URLs and those without ``://`` give empty results."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the host, from after the first ``://`` up to ``/``, ``?``, ``#`` or the end, lowercasing A-Z."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from after the host up to ``?``, ``#`` or the end."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct alphabetic tokens prefixed with their URL component, e.g. ``host:shop`` or ``path:en``."""

    def tokenize_part(prefix: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _URL_PATTERN, group
    )
