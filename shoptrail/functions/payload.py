"""Wire format: UTF-8 JSON objects carried as message bytes."""

from pyspark.sql import Column, functions as F, types as T

from shoptrail.schemas import payload_schema

END_FIELD = "_end_of_payload"

# Strict JSON: no single quotes, comments, unquoted names or NaN literals.
_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def decode_payload(value: Column) -> Column:
    """Message bytes as text. A plain cast never fails on bad UTF-8 (``decode`` would)."""
    return value.cast("string")


def parse_payload(text: Column, fields=None) -> Column:
    """Parse text into an array: a struct of string fields, then an end mark.

    The text is read as the first element of an array whose last element is
    the mark, so anything after the first object shows. The mark holds a
    digest of the text, which no text can hold itself. Field names match
    exactly and case-sensitively; numbers and objects in string fields come
    back as JSON text; extra fields are ignored.
    """
    schema = T.StructType([*payload_schema(fields).fields, T.StructField(END_FIELD, T.StringType(), True)])
    closed = F.concat(F.lit("["), text, F.lit(f',{{"{END_FIELD}":"'), F.sha2(text, 256), F.lit('"}]'))
    return F.from_json(closed, T.ArrayType(schema), _STRICT_JSON)


def is_malformed(text: Column, parsed: Column) -> Column:
    """True unless the text is valid UTF-8 holding exactly one JSON object.

    Covers NULL, empty and blank values, truncated or non-JSON text, literal
    null, arrays, invalid UTF-8, and anything before or after the object.
    """
    one_object = (F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & (F.get(parsed, F.lit(1))[END_FIELD] == F.sha2(text, 256))
    starts = F.btrim(text, F.lit(" \t\r\n")).startswith("{")
    return ~F.coalesce(one_object & starts & F.is_valid_utf8(text), F.lit(False))


def encode_payload(fields, names=None) -> Column:
    """A struct of columns as UTF-8 JSON bytes; NULL fields are written as JSON null."""
    names = names or [None] * len(fields)
    cols = [c.alias(n) if n else c for c, n in zip(fields, names)]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary")
