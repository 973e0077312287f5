"""Timestamp parsing and UTC date conversions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Fast path for the source's usual timestamp format: LIKE is much cheaper than the full regex.
_COMMON_TIMESTAMP_PATTERN = "2___-__-__T__:__:__.___Z"
_ISO_8601 = (
    r"\A *(?!0000)(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[Tt ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](?<fraction>\d+))?)?)?"
    r"(?:[Zz]|(?<offset>[+-]\d\d(?::?\d\d)?))?)? *\z"
)


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if malformed.

    The format is validated before casting, because a plain cast would default to the session time
    zone and accept a bare year or time of day.
    """
    normalized = F.regexp_replace(
        text, _ISO_8601, "$1-$2-$3T$4:$5:$6.${fraction}0${offset}"
    )
    zero_filled = F.regexp_replace(normalized, r"(?<=[T:])(?=[:.])", "00")
    with_timezone = F.regexp_replace(zero_filled, r"\.\d+\z", "$0Z")
    # Require a digit before the final Z, which could otherwise end a zone name the cast accepts.
    is_common_format = text.like(_COMMON_TIMESTAMP_PATTERN) & F.lit(
        string.digits
    ).contains(F.substring(text, 23, 1))
    timestamp_text = F.when(is_common_format, text).when(
        text.rlike(_ISO_8601), with_timezone
    )
    return timestamp_text.try_cast("timestamp")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)
