"""Text normalisation for exported result lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON array of strings: optional JSON white space, '[', zero or more JSON
# string literals separated by commas, ']', optional white space.
# Repeats are possessive: a matcher that could step back keeps a stack frame per character.
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_WS = r"[ \t\n\r]*"
JSON_STRING_ARRAY = (
    rf"^{_WS}\[{_WS}(?:{_JSON_STRING}{_WS}(?:,{_WS}{_JSON_STRING}{_WS})*+)?\]{_WS}\z"
)

TIE_SEPARATOR = "; "

# Cheap anchored test that lets most values skip the full list pattern.
LIST_START = rf"^{_WS}\["


def parse_year(text: Column) -> Column:
    """Year text to int: spaces trimmed, digits only, anything else null."""
    t = F.trim(text)
    return F.when(t.rlike("^[0-9]+\\z"), t.try_cast("int"))


def normalise_slot(text: Column) -> Column:
    """A medal-slot field as the medals table stores it.

    Null and ``''`` become null; a JSON array of strings becomes its elements
    joined with ``'; '`` (escapes decoded); any other text is kept exactly.
    """
    as_list = F.array_join(F.from_json(text, "array<string>"), TIE_SEPARATOR)
    return (
        F.when(text.isNull() | (text == ""), F.lit(None).cast("string"))
        .when(~text.rlike(LIST_START), text)
        .when(text.rlike(JSON_STRING_ARRAY), as_list)
        .otherwise(text)
    )


def host_of(page_key: Column) -> Column:
    """The host part of a page key or cache path: the text before the first '/'."""
    return F.substring_index(page_key, "/", 1)


def host_of_url(url: Column) -> Column:
    """The text between '://' and the next '/'."""
    return F.regexp_extract(url, "://([^/]*)", 1)


def tied_names(slot: Column) -> Column:
    """The names in a slot: ``A; B`` or the list text ``['A', 'B']``."""
    listed = F.split(F.substring(slot, F.lit(3), F.length(slot) - 4), r"['\"], ['\"]")
    return F.when(slot.rlike(r"^\[['\"].*['\"]\]\z"), listed).otherwise(F.split(slot, TIE_SEPARATOR))


# One string of the exporter's own list text: single or double quotes, a backslash before literal characters.
_LISTED = r"""(?:'(?:[^'\\]|\\[\s\S])*+'|"(?:[^"\\]|\\[\s\S])*+")"""


def slot_names(slot: Column) -> Column:
    """All names in a medal slot, whatever its spelling; an empty list for null and ``''``.

    Reads a JSON array of strings, list text such as ``['A', "O'B"]``, and ``A; B``.
    """
    quoted = F.regexp_extract_all(slot, F.lit(_LISTED), F.lit(0))
    listed = F.transform(quoted, lambda x: F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), r"\\([\s\S])", "$1"))
    return (
        F.when(slot.isNull() | (slot == ""), F.array().cast("array<string>"))
        .when(~slot.rlike(LIST_START), F.split(slot, TIE_SEPARATOR))
        .when(slot.rlike(JSON_STRING_ARRAY), F.from_json(slot, "array<string>"))
        .when(slot.rlike(rf"^\[{_LISTED}(?:, {_LISTED})*+\]\z"), listed)
        .otherwise(F.split(slot, TIE_SEPARATOR))
    )
