"""Column expressions for note text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASHTAG = r"(?:^|[ \t\n\r\u3000])#([\p{L}\p{M}\p{Nd}_]+)"


def hashtags(text: Column | str) -> Column:
    """Extract distinct hashtags, stripping the `#` and lowercasing ASCII letters only.

    The `#` must start the text or follow whitespace, which excludes URL fragments.
    """
    tags = F.regexp_extract_all(text, F.lit(_HASHTAG), 1)
    upper = string.ascii_uppercase
    lower = string.ascii_lowercase
    return F.array_distinct(
        F.transform(tags, lambda tag: F.translate(tag, upper, lower))
    )
