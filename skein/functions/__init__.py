"""Column functions: each takes and returns a ``Column`` and runs JVM-side."""

from skein.functions.columns import (
    array_element,
    array_field,
    array_item,
    cast_long,
    cast_string,
    day_of,
    hour_of,
    parse_instant,
    parse_post_json,
    url_host,
    contains_word,
)

__all__ = [
    "array_element",
    "array_field",
    "array_item",
    "cast_long",
    "cast_string",
    "contains_word",
    "day_of",
    "hour_of",
    "parse_instant",
    "parse_post_json",
    "url_host",
]
