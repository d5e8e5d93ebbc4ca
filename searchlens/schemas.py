"""Fixed schemas of the wire format, the event payloads and the lookup tables.

Schemas are always applied on read, never inferred: inference scans the data,
and a dirty record could change a column's type from one run to the next.
"""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Event type names as they appear in the envelope's eventType field.
SEARCH = "ProductSearch"
RESULT = "ProductResult"
VIEW = "ProductView"
CLICK = "ProductClick"
CART = "ProductAddtoCart"
PURCHASE = "ProductPurchase"
INTERACTION_TYPES = (VIEW, CLICK, CART, PURCHASE)
EVENT_TYPES = (SEARCH, RESULT) + INTERACTION_TYPES
# The older web client never sent cart events.
LEGACY_EVENT_TYPES = (SEARCH, RESULT, VIEW, CLICK, PURCHASE)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# A record as read from the topic (Kafka source layout).
TOPIC_RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# The JSON envelope carried in a record's value. payload is itself JSON text.
ENVELOPE = StructType(_strings("key", "eventType", "payload", "recordedAt"))

# Every payload field of every event type. One parse with this schema serves all
# types; Catalyst prunes it to the fields a query reads. Integers are accepted only
# as JSON integers: "7", 7.0 or 1e2 give NULL for that field alone.
PAYLOAD = StructType(
    _strings("id", "searchId", "productId")
    + [StructField("rank", IntegerType()), StructField("results", IntegerType())]
    + _strings("recordedAt", "userId", "pageType", "appVersion", "query", "filters")
)

# Fields of each typed event, in output order (recordedAt becomes a TIMESTAMP).
SEARCH_FIELDS = ("id", "results", "recordedAt", "userId", "pageType", "appVersion", "query", "filters")
RESULT_FIELDS = ("id", "searchId", "productId", "rank", "recordedAt", "userId", "pageType", "appVersion")
INTERACTION_FIELDS = ("id", "searchId", "productId", "recordedAt", "userId")

# Flat legacy line: the payload fields inline, tagged with "type".
FLAT_RECORD = StructType([StructField("type", StringType())] + list(PAYLOAD.fields))

LEGACY_LINE = StructType(
    [
        StructField("value", StringType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
    ]
)

SHOPPER_PROFILE = StructType(
    [
        StructField("user_id", StringType()),
        StructField("country", StringType()),
        StructField("signed_up_at", TimestampType()),
        StructField("updated_at", TimestampType()),
    ]
)

RANKER_RELEASE = StructType(
    [
        StructField("app_version", StringType()),
        StructField("ranker", StringType()),
        StructField("released_at", TimestampType()),
        StructField("retired_at", TimestampType()),
        StructField("notes", StringType()),
    ]
)
