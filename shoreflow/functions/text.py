"""Column expressions for message text: decoding, tokenizing and stripping.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text the sensor poller publishes when it cannot reach a sensor.
CONNECTION_ERROR = "Error in Connection"

# Characters that separate tokens: Unicode white space plus the four ASCII
# information separators U+001C..U+001F, the same set Python's str.split() uses.
_SEPARATOR_CLASS = r"\s\x{1c}-\x{1f}"
TOKEN_PATTERN = r"(?U)[^" + _SEPARATOR_CLASS + r"]+"
_EDGE_SPACE_PATTERN = r"(?U)^[" + _SEPARATOR_CLASS + r"]+|[" + _SEPARATOR_CLASS + r"]+$"


def json_values(text: Column, fields: str, options: dict[str, str] | None = None) -> Column:
    """The JSON objects that ``text`` is a list of (comma-separated), as structs of ``fields``.

    A JSON reader stops after the first value it finds. As the only element of
    an array, a text fails to parse when anything follows the object.
    """
    options = {"allowSingleQuotes": "false", **(options or {})}
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"ARRAY<STRUCT<{fields}>>", options)


def in_braces(text: Column) -> Column:
    """True when the text begins with an opening brace and ends with a closing one, apart from JSON white space."""
    return text.rlike(r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*$")


def decode_utf8(value: Column) -> Column:
    """Bytes to text, each invalid UTF-8 sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    """True when the bytes are valid UTF-8, null for a null value."""
    return F.is_valid_utf8(value.cast("string"))


def tokens(text: Column) -> Column:
    """Maximal runs of non-separator characters; never yields an empty token."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def token_at(token_array: Column, position: int) -> Column:
    """Token at a zero-based position, or null when the line is shorter."""
    return F.get(token_array, position)


def strip_unicode_space(text: Column) -> Column:
    """Remove leading and trailing separators (Unicode white space, U+001C..U+001F)."""
    return F.regexp_replace(text, _EDGE_SPACE_PATTERN, "")


def is_connection_error(value: Column) -> Column:
    """True when the payload bytes spell exactly the poller's failure sentinel."""
    return value == F.lit(CONNECTION_ERROR.encode("utf-8"))
