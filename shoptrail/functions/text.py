"""String tidying shared by cleansing and enrichment."""

from pyspark.sql import Column, functions as F

# Characters trimmed from payload strings: space, tab, carriage return, line feed.
WHITESPACE = " \t\r\n"


def clean_string(c: Column) -> Column:
    """Trim surrounding white space; a string that is then empty becomes NULL."""
    trimmed = F.btrim(c, F.lit(WHITESPACE))
    return F.when(trimmed != F.lit(""), trimmed)


def page_path(url: Column) -> Column:
    """The URL with everything from the first '?' removed (case kept)."""
    return F.split_part(url, F.lit("?"), F.lit(1))
