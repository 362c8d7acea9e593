"""Additive schema evolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shoptrail.functions.payload import is_malformed, parse_payload
from shoptrail.operators.ingest import decode_envelope
from shoptrail.schemas import PAYLOAD_FIELDS


def align_schema(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union ``old`` and ``new`` by name under the wider schema.

    Columns missing on one side are NULL of the other side's type, with old
    columns first. A column present on both sides with different types is an
    error, never a silent cast.
    """
    old_types = {f.name: f.dataType for f in old.schema.fields}
    new_types = {f.name: f.dataType for f in new.schema.fields}
    clashes = [n for n in old_types if n in new_types and old_types[n] != new_types[n]]
    if clashes:
        detail = ", ".join(f"{n}: {old_types[n].simpleString()} vs {new_types[n].simpleString()}" for n in clashes)
        raise TypeError(f"column type changed between schema versions: {detail}")
    order = list(old.columns) + [n for n in new.columns if n not in old_types]

    def widen(df: DataFrame, types) -> DataFrame:
        return df.select(*[F.col(n) if n in types else F.lit(None).cast(({**old_types, **new_types})[n]).alias(n) for n in order])

    return widen(old, old_types).unionByName(widen(new, new_types))


#: Value types by the beginning of the name that Spark gives a variant's type.
VALUE_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def payload_field_types(records: DataFrame) -> DataFrame:
    """Which top-level fields payloads carry, of which JSON types, how often and since when.

    One row for each name as sent and type of value: ``declared`` says whether ingestion reads the
    field, ``records`` counts the topic records with it, ``first_seen`` and ``last_seen`` are record
    times. Malformed payloads don't count. Of a name that an object repeats, the first value counts.
    """
    # Repeated names inside nested objects must not make their payload unreadable.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    envelopes = decode_envelope(records)
    sound = ~is_malformed(F.col("json_data"), parse_payload(F.col("json_data")))
    fields = F.map_entries(F.from_json("json_data", "map<string, variant>"))
    named = envelopes.where(sound).select("kafka_ingestion_timestamp", fields.alias("fields"))
    once = F.filter("fields", lambda x, i: F.array_position("fields.key", x["key"]) == i + 1)
    typed = F.transform(once, lambda x: F.struct(x["key"].alias("field"), _value_type(x["value"]).alias("value_type")))
    each = named.select("kafka_ingestion_timestamp", F.explode(typed).alias("found"))
    return each.groupBy("found.field", "found.value_type").agg(
        F.col("field").isin(*PAYLOAD_FIELDS).alias("declared"),
        F.count(F.lit(1)).alias("records"),
        F.min("kafka_ingestion_timestamp").alias("first_seen"),
        F.max("kafka_ingestion_timestamp").alias("last_seen"),
    )


def _value_type(value: Column) -> Column:
    described = F.schema_of_variant(value)
    kind = F.when(value.isNull(), F.lit("null"))
    for start, name in VALUE_TYPES.items():
        kind = kind.when(described.startswith(start), F.lit(name))
    return kind.otherwise(F.lit("number"))
