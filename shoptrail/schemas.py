"""Column names and Spark schemas shared by every layer."""

from pyspark.sql import types as T

# The seven payload fields every producer sends, in wire order.
PAYLOAD_FIELDS = [
    "event_id",
    "ip_address",
    "user_id",
    "action",
    "timestamp",
    "page_url",
    "session_id",
]

# Fields added by the newer app; older payloads simply lack them.
EVOLVED_FIELDS = ["referrer", "device", "app_version"]

# The four actions the shop emits.
ACTIONS = ["view", "add_to_cart", "purchase", "support"]

RECORD_COLUMNS = ["kafka_ingestion_timestamp", "kafka_offset", "timestamp_ms", "kafka_partition"]

# Bronze table columns, in stored order.
BRONZE_COLUMNS = PAYLOAD_FIELDS + RECORD_COLUMNS

# Silver adds typed time, UTC date and location.
SILVER_COLUMNS = BRONZE_COLUMNS + ["event_ts", "event_date", "country", "city"]

UNKNOWN = "unknown"

TOPIC = "clickstream_events"
GOLD_TOPIC = "clickstream_gold_events"


def payload_schema(fields=None) -> T.StructType:
    """All payload fields are nullable strings; the schema is declared, never inferred."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in (fields or PAYLOAD_FIELDS)])


# What a topic reader hands over (the message-queue record layout).
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

BRONZE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), True) for f in PAYLOAD_FIELDS]
    + [
        T.StructField("kafka_ingestion_timestamp", T.TimestampType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("timestamp_ms", T.LongType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
    ]
)

SILVER_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields
    + [
        T.StructField("event_ts", T.TimestampType(), True),
        T.StructField("event_date", T.DateType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
    ]
)
