"""Regexes for valid app messages that can be edited as strings, without a JSON round trip.

These patterns only select a fast path. Messages that do not match fall back to full parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.documents import JSON_KEYS

_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_SCALAR_PATTERN = rf"(?:{_STRING_PATTERN}|[\w.+-]++)"


def _build_is_new_pattern(whitespace: str) -> str:
    preceding_members = rf'(?:(?!"is_new"){_STRING_PATTERN}:{whitespace}{_SCALAR_PATTERN},{whitespace})*+'
    return rf'\A\{{("common":{whitespace}\{{{preceding_members}"is_new":){whitespace}{_SCALAR_PATTERN}'


# Matches JSON that starts with `common`, through its `is_new` value, if no nested value precedes it.
IS_NEW_PATTERN = _build_is_new_pattern(" ?+")
COMPACT_IS_NEW_PATTERN = _build_is_new_pattern("")

# Other numbers, such as 1.50 or 1e3, are excluded because parsing changes their formatting.
_LITERAL_PATTERN = r"-?+[1-9]\d{0,17}+|0|null|true|false"
_SIMPLE_VALUE_PATTERN = rf"(?:{_STRING_PATTERN}|{_LITERAL_PATTERN})"
_DISPLAY_KEYS = [
    JSON_KEYS.get(name, name)
    for name in schemas.PAGE_EVENT["displays"].dataType.elementType.names
]


def _build_list_pattern(item: str) -> str:
    return rf"{item}(?:, ?+{item})*+"


def _build_member_pattern(value_pattern: str, *excluded_keys: str) -> str:
    negative_lookahead = f'(?!(?:{"|".join(excluded_keys)})")' if excluded_keys else ""
    return rf'"{negative_lookahead}[^"\\]*+": ?+{value_pattern}'


def _build_simple_message_pattern() -> str:
    reserved_keys = ("is_new", "ts", "page_id", JSON_KEYS["seq"], JSON_KEYS["slot"])
    common_member = _build_member_pattern(
        _SIMPLE_VALUE_PATTERN, *reserved_keys, *_DISPLAY_KEYS
    )
    common = rf'"common": ?+\{{((?:{common_member}, ?+)*+)"is_new": ?+{_SIMPLE_VALUE_PATTERN}((?:, ?+{common_member})*+)\}}'
    page_member = _build_member_pattern(_SIMPLE_VALUE_PATTERN, "page_id")
    page = rf'"page": ?+\{{(?:{page_member}, ?+)*+"page_id": ?+({_STRING_PATTERN})(?:, ?+{page_member})*+\}}'
    # Disallow closing braces in string values so that the array can be split on its braces.
    display_member = rf'"(?:{"|".join(_DISPLAY_KEYS)})": ?+(?:"(?:[^"\\}}]++|\\.)*+"|{_LITERAL_PATTERN})'
    displays = rf'"displays": ?+\[\{{({display_member}(?:(?:, ?+|{DISPLAY_DELIMITER_PATTERN}){display_member})*+)\}}\]'
    flat_value = rf"(?:{_SIMPLE_VALUE_PATTERN}|\{{(?:{_build_list_pattern(_build_member_pattern(_SIMPLE_VALUE_PATTERN))})?+\}})"
    other_member = _build_member_pattern(
        rf"(?:{flat_value}|\[(?:{_build_list_pattern(flat_value)})?+\])",
        "common",
        "page",
        "displays",
    )
    return rf"\A\{{{common}(?:, ?+(?:{page}|{displays}|{other_member}))*+\}}\z"


DISPLAY_DELIMITER_PATTERN = r"\}, ?+\{"
# Matches a message of flat objects and simple values that starts with `common` and has no
# collisions between `common` keys, display keys and the keys added to a display record.
PLAIN_MESSAGE = _build_simple_message_pattern()
# Valid JSON cannot contain this character unescaped.
_SEPARATOR = "\x1f"


def split_simple_message(message: str) -> Column:
    """Split a message matching `PLAIN_MESSAGE` into four strings; leave other messages unsplit.

    The strings are the members of `common` before `is_new`, the members after it, the quoted page
    ID, and the displays without their first and last brace. Missing parts are empty strings.
    """
    replacement = _SEPARATOR.join(["$1", "$2", "$3", "$4"])
    return F.split(F.regexp_replace(message, PLAIN_MESSAGE, replacement), _SEPARATOR)
