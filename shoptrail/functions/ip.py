"""IPv4 addresses as numbers, for range lookups."""

from pyspark.sql import Column, functions as F

from shoptrail.functions.text import WHITESPACE

# Four dot-separated decimal numbers of one to three digits.
_DOTTED_QUAD = r"\A([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_number(addr: Column) -> Column:
    """a.b.c.d -> a*2^24 + b*2^16 + c*2^8 + d, after trimming white space.

    NULL unless the address is exactly four decimal parts, each 0-255
    (IPv6, empty, three or five parts, letters and 999.1.1.1 give NULL).
    """
    t = F.btrim(addr, F.lit(WHITESPACE))
    parts = [F.regexp_extract(t, _DOTTED_QUAD, i).cast("bigint") for i in range(1, 5)]
    in_range = parts[0] <= 255
    for p in parts[1:]:
        in_range = in_range & (p <= 255)
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(t.rlike(_DOTTED_QUAD) & in_range, number)


def is_ipv4(addr: Column) -> Column:
    """True when ``ipv4_number`` can read the address (NULL input gives false)."""
    return ipv4_number(addr).isNotNull()
