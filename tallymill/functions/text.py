"""Tokenization, trimming and blank-text detection."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    when,
)

# The space character and all control characters below it (0x00-0x20).
PADDING = "".join(map(chr, range(0x21)))

# Character classes are enumerated because Java matches an explicit list four times as fast as a union of ranges.
_WORD_CHARACTERS = string.ascii_lowercase + string.digits
_ASCII_WHITE_SPACE = r" \t\n\x0B\f\r"


def strip_padding(text: Column) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return btrim(text, lit(PADDING))


def has_content(text: Column) -> Column:
    """Return whether the text contains any non-padding character. A non-breaking space counts as content."""
    return text.rlike(r"[^\x00-\x20]")


def split_at_spaces(line: Column) -> Column:
    """Split a line on runs of spaces, without normalizing the tokens. Tabs are not delimiters.

    An empty line or leading spaces produce one empty token. Trailing spaces produce none,
    so a line containing only spaces returns an empty array.
    """
    trimmed = rtrim(line)
    return when((trimmed == "") & (line != ""), array()).otherwise(split(trimmed, " +"))


def split_normalized(text: Column) -> Column:
    """Split text on ASCII whitespace into non-empty, lowercase tokens containing only a-z and 0-9.

    Other characters are removed, not treated as delimiters or ASCII-folded: "Café-Bar," becomes "cafbar".
    """
    cleaned = regexp_replace(
        lower(text), f"[^{_WORD_CHARACTERS}{_ASCII_WHITE_SPACE}]", ""
    )
    return regexp_extract_all(cleaned, lit(f"[{_WORD_CHARACTERS}]+"), 0)
