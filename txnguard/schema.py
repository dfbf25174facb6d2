"""Field list, allowed values, reason codes and Spark schemas of a transaction event.

Everything else in the package derives its columns, rules and messages from
this one description, so batch and stream paths cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields every event must carry, in the order the missing-field rule
# reports them.
REQUIRED_FIELDS = ("event_id", "event_type", "event_ts", "source", "account_id", "amount", "status")

# All eight payload fields, in wire order (the version first).
PAYLOAD_FIELDS = ("schema_version",) + REQUIRED_FIELDS

# Allowed values, in their declared order. Values contain spaces, not underscores.
EVENT_TYPES = ("deposit", "withdrawal", "transfer", "purchase", "fee charge", "reversal")
STATUSES = ("PENDING", "POSTED", "FAILED", "REVERSED")
SOURCES = (
    "mobile app",
    "web banking",
    "atm",
    "teller",
    "point of sale",
    "api",
    "wire transfer",
    "check",
    "third party",
)

# Reason codes, in rule priority order (amount comes before the categories).
MISSING_REQUIRED_FIELD = "MISSING_REQUIRED_FIELD"
INVALID_EVENT_ID = "INVALID_EVENT_ID"
INVALID_EVENT_TS = "INVALID_EVENT_TS"
INVALID_AMOUNT = "INVALID_AMOUNT"
INVALID_EVENT_TYPE = "INVALID_EVENT_TYPE"
INVALID_SOURCE = "INVALID_SOURCE"
INVALID_STATUS = "INVALID_STATUS"
DUPLICATE_EVENT_ID = "DUPLICATE_EVENT_ID"
REASON_CODES = (
    MISSING_REQUIRED_FIELD,
    INVALID_EVENT_ID,
    INVALID_EVENT_TS,
    INVALID_AMOUNT,
    INVALID_EVENT_TYPE,
    INVALID_SOURCE,
    INVALID_STATUS,
    DUPLICATE_EVENT_ID,
)

# Columns the gate adds; an input that already carries one is refused.
RESERVED_COLUMNS = ("reason_code", "reason_detail", "_duplicate_rank")

# Output amount type of accepted rows.
AMOUNT_PRECISION = 10
AMOUNT_SCALE = 2
AMOUNT_TYPE = T.DecimalType(AMOUNT_PRECISION, AMOUNT_SCALE)
TOTAL_TYPE = T.DecimalType(20, 2)

# Message frame as delivered by a topic reader.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Typed payload schema used when landing messages.
TYPED_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("schema_version", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("status", T.StringType()),
    ]
)

# Same fields, all text: keeps the evidence typed decoding destroys.
STRING_PAYLOAD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in PAYLOAD_FIELDS])

# The event time as a JSON value, so that numbers and texts can be told apart; the rest as text.
TEXT_AND_TIME_SCHEMA = T.StructType(
    [T.StructField(f, T.VariantType() if f == "event_ts" else T.StringType()) for f in PAYLOAD_FIELDS]
)

# Same fields as JSON values, so token types (string, number, ...) stay visible.
VARIANT_PAYLOAD_SCHEMA = T.StructType([T.StructField(f, T.VariantType()) for f in PAYLOAD_FIELDS])

# Broker position columns added to every landed row.
POSITION_COLUMNS = ("kafka_timestamp", "kafka_partition", "kafka_offset")

LANDED_SCHEMA = T.StructType(
    list(TYPED_PAYLOAD_SCHEMA.fields)
    + [
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
    ]
)
