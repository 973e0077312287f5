"""Strict parsing of JSON arrays of objects, preserving all values as strings."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches a single-word key, including any escapes, followed by a JSON number.
_KEYED_NUMBER = (
    r'("[\w\\]++(?<!\\)"\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'
)
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse_body(body: Column, preprocess: Callable[[Column], Column]) -> Column:
    """Preprocess and parse a JSON body for :func:`extract_objects`.

    Store the result in a column to avoid parsing it more than once.

    Spark ignores trailing content after the first JSON value. To detect it, the body is wrapped in
    two sentinels containing its hash. The closing sentinel is only reached if the body is exactly
    one value.
    """
    sentinel = F.concat(
        F.lit('[{"seal":'), F.xxhash64(body).cast("string"), F.lit("}]")
    )
    wrapped = F.concat(
        F.lit("["),
        sentinel,
        F.lit(","),
        preprocess(body),
        F.lit(","),
        sentinel,
        F.lit("]"),
    )
    return F.from_json(wrapped, "array<array<map<string,string>>>", _STANDARD_JSON)


def extract_objects(parsed: Column) -> Column:
    """Return a parsed body's objects as maps, or null if it isn't a valid JSON array of objects."""
    start_sentinel, objects, end_sentinel = (F.get(parsed, index) for index in range(3))
    sentinels_match = F.get(start_sentinel, 0)["seal"] == F.get(end_sentinel, 0)["seal"]
    return F.when(
        sentinels_match & F.forall(objects, lambda entry: entry.isNotNull()),
        F.transform(objects, _deduplicate_map_keys),
    )


def quote_numbers(body: Column) -> Column:
    """Quote the numeric values of single-word keys so the parser does not reformat them."""
    return F.regexp_replace(body, _KEYED_NUMBER, '$1"$2"')


def mark_strings(body: Column) -> Column:
    """Prefix keys and strings with a marker so :func:`json_type` can tell ``"1"`` from ``1``."""
    return F.regexp_replace(body, _STRING_TOKEN, f'"{_STRING_MARKER}$1"')


def strip_string_marker(text: Column) -> Column:
    """Remove the prefix that :func:`mark_strings` added to a key or string."""
    return F.substr(text, F.lit(len(_STRING_MARKER) + 1))


def json_type(value: Column) -> Column:
    """Return the JSON type of a value from a body preprocessed with :func:`mark_strings`."""
    type_cases = [
        F.when(value.startswith(prefix), name)
        for prefix, name in _TYPE_BY_FIRST_CHARACTER.items()
    ]
    return F.coalesce(F.when(value.isNull(), "null"), *type_cases, F.lit("number"))


def _deduplicate_map_keys(entries: Column) -> Column:
    keys, size = F.map_keys(entries), F.size(entries)
    last_entries = F.filter(
        F.map_entries(entries),
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, size), entry["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == size, entries).otherwise(
        F.map_from_entries(last_entries)
    )
