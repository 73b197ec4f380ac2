"""Text normalization that only affects ASCII characters, so results are locale-independent."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize(text: Column | str) -> Column:
    """Lowercase ASCII letters, collapse each run of ASCII whitespace to a single space, and trim."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lowercased, r"\s+", " "))


def message_signature(message: Column | str) -> Column:
    """Return the normalized first line of a message with numbers masked as '#', or an empty string for null."""
    first_line = F.substring_index(F.coalesce(message, F.lit("")), "\n", 1)
    return normalize(F.regexp_replace(first_line, "[0-9]+", "#"))
