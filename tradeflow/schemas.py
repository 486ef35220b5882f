"""Declared schemas of the feeds, the exports and the published documents.

Schemas are never inferred: every JSON payload is parsed against one of the
``StructType`` values below.  Ids are 64-bit throughout, even where the source
database declares ``INT``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic names of the captured tables and of the transaction marker topic.
HEADER_TOPIC = "etrm.public.trade_header"
LEG_TOPIC = "etrm.public.trade_leg"
TXN_TOPIC = "etrm.transaction"

# Captured trade tables as they are named in transaction markers.
HEADER_COLLECTION = "public.trade_header"
LEG_COLLECTION = "public.trade_leg"
TRADE_COLLECTIONS = (HEADER_COLLECTION, LEG_COLLECTION)

# Columns of every Kafka-shaped feed table (the columns of Spark's Kafka source).
FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Capture metadata added to every flattened change row.
METADATA_FIELDS = [
    T.StructField("__op", T.StringType()),
    T.StructField("__source_txId", T.LongType()),
    T.StructField("__source_table", T.StringType()),
    T.StructField("__source_ts_ms", T.LongType()),
    T.StructField("__deleted", T.StringType()),
]
METADATA_NAMES = [f.name for f in METADATA_FIELDS]

# trade_header columns as they travel in a change value: dates as epoch days,
# the execution time as epoch microseconds.
HEADER_WIRE_FIELDS = [
    T.StructField("trade_id", T.LongType()),
    T.StructField("start_date", T.IntegerType()),
    T.StructField("end_date", T.IntegerType()),
    T.StructField("execution_timestamp", T.LongType()),
    T.StructField("trade_type_id", T.IntegerType()),
]
HEADER_COLUMNS = [f.name for f in HEADER_WIRE_FIELDS]

# trade_leg columns as they travel in a change value; decimals arrive as
# strings such as "40.61" and are read exactly into DECIMAL(10,2).
LEG_WIRE_FIELDS = [
    T.StructField("trade_leg_id", T.LongType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("payer_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("commodity_id", T.IntegerType()),
    T.StructField("location_id", T.IntegerType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("price_currency_id", T.IntegerType()),
    T.StructField("quantity", T.DecimalType(10, 2)),
    T.StructField("quantity_uom_id", T.IntegerType()),
]
LEG_COLUMNS = [f.name for f in LEG_WIRE_FIELDS]
LEG_STRUCT = T.StructType(LEG_WIRE_FIELDS)

HEADER_VALUE_SCHEMA = T.StructType(HEADER_WIRE_FIELDS + METADATA_FIELDS)
LEG_VALUE_SCHEMA = T.StructType(LEG_WIRE_FIELDS + METADATA_FIELDS)
HEADER_KEY_SCHEMA = T.StructType([T.StructField("trade_id", T.LongType())])
LEG_KEY_SCHEMA = T.StructType([T.StructField("trade_leg_id", T.LongType())])

# Per-table events of one transaction as listed in an END marker.
DATA_COLLECTION = T.StructType(
    [
        T.StructField("data_collection", T.StringType()),
        T.StructField("event_count", T.IntegerType()),
    ]
)
MARKER_VALUE_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("event_count", T.IntegerType()),
        T.StructField("data_collections", T.ArrayType(DATA_COLLECTION)),
        T.StructField("ts_ms", T.LongType()),
    ]
)

# Source block of a raw change envelope.
ENVELOPE_SOURCE = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("sequence", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("txId", T.LongType()),
        T.StructField("lsn", T.LongType()),
        T.StructField("xmin", T.LongType()),
    ]
)

# Canonical (published) leg and trade documents, camelCase.
TRADE_LEG_DOC = T.StructType(
    [
        T.StructField("tradeLegId", T.LongType()),
        T.StructField("tradeId", T.LongType()),
        T.StructField("payerId", T.LongType()),
        T.StructField("receiverId", T.LongType()),
        T.StructField("commodityId", T.IntegerType()),
        T.StructField("locationId", T.IntegerType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("priceCurrencyId", T.IntegerType()),
        T.StructField("quantity", T.DecimalType(10, 2)),
        T.StructField("quantityUomId", T.IntegerType()),
    ]
)
TRADE_DOC_FIELDS = [
    T.StructField("tradeId", T.LongType()),
    T.StructField("startDate", T.DateType()),
    T.StructField("endDate", T.DateType()),
    T.StructField("executionTimestamp", T.TimestampType()),
    T.StructField("tradeTypeId", T.IntegerType()),
    T.StructField("tradeLegs", T.ArrayType(TRADE_LEG_DOC)),
]
TRADE_DOC = T.StructType(TRADE_DOC_FIELDS)
TRADE_COLUMNS = [f.name for f in TRADE_DOC_FIELDS]

# Exported tables: the declared primary keys, NOT NULL columns and references.
HEADER_EXPORT_NOT_NULL = ["trade_id", "start_date", "end_date", "execution_timestamp", "trade_type_id"]
LEG_EXPORT_NOT_NULL = ["trade_leg_id", "trade_id", "payer_id", "receiver_id", "commodity_id", "location_id"]
