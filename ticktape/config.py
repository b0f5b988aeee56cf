"""Names, schemas and defaults shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Evaluation instant used by the reports when the caller gives none: the end of
# the March 2026 capture window of the feed these tables hold.
DEFAULT_AS_OF = "2026-04-01 00:00:00"

# Column order of the stored tick table.
TICK_COLUMNS = [
    "sequence", "trade_id", "price", "last_size", "time", "product_id", "side",
    "open_24h", "volume_24h", "low_24h", "high_24h", "volume_30d",
    "best_bid", "best_bid_size", "best_ask", "best_ask_size",
]

# Integer, decimal and string fields of a ticker message.
INTEGER_FIELDS = ["sequence", "trade_id"]
DECIMAL_FIELDS = [
    "price", "last_size", "open_24h", "volume_24h", "low_24h", "high_24h",
    "volume_30d", "best_bid", "best_bid_size", "best_ask", "best_ask_size",
]
STRING_FIELDS = ["product_id", "side"]

TICK_SCHEMA = T.StructType(
    [T.StructField("sequence", T.LongType()), T.StructField("trade_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in ("price", "last_size")]
    + [T.StructField("time", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in ("product_id", "side")]
    + [T.StructField(c, T.DoubleType()) for c in TICK_COLUMNS[7:]]
)

# Staged trades: two columns renamed and the top of book reordered.
STAGED_COLUMNS = [
    ("sequence", "sequence_id"), ("trade_id", "trade_id"), ("price", "price"),
    ("last_size", "last_size"), ("time", "trade_time"), ("product_id", "product_id"),
    ("side", "side"), ("open_24h", "open_24h"), ("volume_24h", "volume_24h"),
    ("low_24h", "low_24h"), ("high_24h", "high_24h"), ("volume_30d", "volume_30d"),
    ("best_bid", "best_bid"), ("best_ask", "best_ask"),
    ("best_bid_size", "best_bid_size"), ("best_ask_size", "best_ask_size"),
]

FRAME_SCHEMA = T.StructType([
    T.StructField("frame_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("landed_file", T.StringType()),
    T.StructField("value", T.StringType()),
])

PARTIAL_SCHEMA = T.StructType([
    T.StructField("minute", T.TimestampType()),
    T.StructField("total_volume", T.DoubleType()),
    T.StructField("total_volume_price", T.DoubleType()),
    T.StructField("num_trades", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

SUBSCRIPTION_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("channel", T.StringType()),
])

# Message types each subscription channel delivers.
CHANNEL_TYPES = {
    "ticker": ["ticker"],
    "heartbeat": ["heartbeat"],
    "level2": ["snapshot", "l2update"],
}

# Side values a trade may carry.
ACCEPTED_SIDES = ["buy", "sell"]

MINUTE = 60
FIVE_MINUTES = 300
HOUR = 3600
DAY = 86400
