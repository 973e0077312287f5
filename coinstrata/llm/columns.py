"""Text column expressions that use only built-in Spark functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # For pure ASCII, ``lower`` gives the same result as ``translate`` and is much faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def fingerprint(text: Column) -> tuple[Column, Column]:
    """Return a 128-bit hash as the columns ``hash_high`` and ``hash_low``.

    The collision probability is negligible even for a trillion texts.
    """
    return F.xxhash64(text).alias("hash_high"), F.xxhash64(F.lit(1), text).alias(
        "hash_low"
    )


def null_safe_key(value: Column) -> Column:
    """Encode ``value`` as a non-null string key that preserves null-safe equality."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and reuse the result throughout ``body``.

    Without this binding, an expression inside a lambda is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
