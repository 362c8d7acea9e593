"""Column expressions used inside the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from shoptrail.functions.ip import ipv4_number, is_ipv4
from shoptrail.functions.payload import decode_payload, encode_payload, parse_payload, is_malformed
from shoptrail.functions.text import clean_string, page_path, WHITESPACE
from shoptrail.functions.time import (
    epoch_millis_from_iso,
    format_iso_utc,
    millis_to_timestamp,
    ISO_SECONDS_PATTERN,
)

__all__ = [
    "ipv4_number",
    "is_ipv4",
    "decode_payload",
    "encode_payload",
    "parse_payload",
    "is_malformed",
    "clean_string",
    "page_path",
    "WHITESPACE",
    "epoch_millis_from_iso",
    "format_iso_utc",
    "millis_to_timestamp",
    "ISO_SECONDS_PATTERN",
]
