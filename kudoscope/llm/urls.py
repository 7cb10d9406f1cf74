"""Extract a URL's host and path. Both are empty if the URL is null or lacks `://`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kudoscope.llm.columns import ascii_lower, string_or_empty

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def extract_host(url: str) -> Column:
    """Return the text between the first `://` and the next `/`, `?` or `#`, ASCII-lowercased."""
    return ascii_lower(F.regexp_extract(string_or_empty(url), _HOST_AND_PATH, 1)).alias(
        "host"
    )


def extract_path(url: str) -> Column:
    """Return the path after the host, excluding the query string and fragment."""
    return F.regexp_extract(string_or_empty(url), _HOST_AND_PATH, 2).alias("path")
