"""Event-time parsing and formatting.

Producers send whole-second ISO-8601 times with an explicit offset. The
version of an event is the epoch-millisecond value of that instant.
"""

from pyspark.sql import Column, functions as F

# Exactly yyyy-MM-ddTHH:mm:ss followed by 'Z' or a +HH:MM / -HH:MM offset.
# \A and \z anchor the whole string (Java's '$' would also accept a trailing newline).
ISO_SECONDS_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})\z"
_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def epoch_millis_from_iso(ts: Column) -> Column:
    """Epoch milliseconds of a strict ISO timestamp string, honouring its offset.

    NULL for anything else: fractions, missing offsets, impossible dates,
    words, numbers, other layouts, surrounding white space. The shape is
    checked by a regular expression first so that the lenient parser never
    sees a lowercase 'z' or an extended year; ``try_to_timestamp`` then
    rejects impossible calendar dates without failing the job under ANSI mode.
    """
    parsed = F.try_to_timestamp(ts, F.lit(_PARSE_FORMAT))
    return F.when(ts.rlike(ISO_SECONDS_PATTERN), F.unix_millis(parsed)).cast("bigint")


def millis_to_timestamp(ms: Column) -> Column:
    """The instant of an epoch-millisecond value (NULL stays NULL)."""
    return F.timestamp_millis(ms)


def format_iso_utc(ts: Column) -> Column:
    """Whole UTC seconds in the producers' wire form, e.g. 2024-01-01T00:00:07+00:00.

    The session time zone must be UTC (see ``shoptrail.session.use_utc``).
    """
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))
