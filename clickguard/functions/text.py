"""Text cleanup for message payloads and log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of code point 32 or below at either end of a text: spaces, tabs,
# carriage returns and other control characters. F.trim only removes spaces.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def strip_control(col: Column | str) -> Column:
    """Remove characters of code point 32 or below from both ends of a text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_CONTROL, "")


def utf8_text(col: Column | str) -> Column:
    """Decode message bytes as UTF-8 text; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def message_text(col: Column | str) -> Column:
    """Payload bytes decoded as UTF-8 and stripped of edge control characters."""
    return strip_control(utf8_text(col))


def is_blank(text: Column) -> Column:
    """True for null or empty (already stripped) text."""
    return text.isNull() | (text == "")
