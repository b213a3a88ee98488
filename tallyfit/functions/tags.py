"""Functions for parsing delimited tag strings."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all


def split_tags(tags: Column | str, separator: str = ";") -> Column:
    """Split a delimited string into an array of tags, trimming spaces and dropping empty tags.

    Order, duplicates, case and tabs are preserved. Null input returns null.
    """
    if len(separator) != 1:
        raise ValueError("the separator must be one character")
    escaped_sep = re.escape(separator)
    return regexp_extract_all(
        tags, lit(f"[^{escaped_sep} ](?:[^{escaped_sep}]*[^{escaped_sep} ])?"), 0
    )
