"""Declared schemas of landed polls and of the state tables.

Every table is read with one of these schemas, never an inferred one, so a
renamed or retyped column fails the read instead of silently changing results.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Counts are exact decimals so that equality in history keys is exact.
NUM = DecimalType(38, 6)

MEASURES = ["cases", "deaths", "recovered", "severe", "tested", "active"]

# A daily key: one cell of one feed's sheet.
DAILY_KEY = ["feed_id", "rec_dt", "rec_territory"]
# One poll of one feed.
POLL = ["feed_id", "poll_ts"]
# One landed response.
LANDING_KEY = ["feed_id", "poll_ts", "tab"]

LANDED_POLL = StructType(
    [
        StructField("feed_id", StringType()),
        StructField("poll_ts", TimestampType()),
        StructField("tab", StringType()),
        StructField("values", ArrayType(ArrayType(StringType()))),
        StructField("landed_ts", TimestampType()),
    ]
)

FEEDS = StructType(
    [
        StructField("feed_id", StringType()),
        StructField("title", StringType()),
        StructField("daily_range", StringType()),
        StructField("summary_range", StringType()),
        StructField("poll_interval_sec", IntegerType()),
        StructField("created_ts", TimestampType()),
        StructField("status_header", StringType()),
        StructField("status_footer", StringType()),
    ]
)

ALERT_LOG = StructType(
    [
        StructField("id", LongType()),
        StructField("feed_id", StringType()),
        StructField("ts", TimestampType()),
        StructField("rec_dt", DateType()),
        StructField("rec_territory", StringType()),
        StructField("rec_value", NUM),
    ]
)

DAILY_HISTORY = ALERT_LOG

SUMMARY_HISTORY = StructType(
    [
        StructField("id", LongType()),
        StructField("feed_id", StringType()),
        StructField("ts", TimestampType()),
        StructField("rec_territory", StringType()),
    ]
    + [StructField(m, NUM) for m in MEASURES]
)

DAILY_SNAPSHOT = StructType(
    [
        StructField("feed_id", StringType()),
        StructField("poll_ts", TimestampType()),
        StructField("rec_dt", DateType()),
        StructField("rec_territory", StringType()),
        StructField("rec_value", NUM),
    ]
)

SUMMARY_SNAPSHOT = StructType(
    [
        StructField("feed_id", StringType()),
        StructField("poll_ts", TimestampType()),
        StructField("rec_territory", StringType()),
    ]
    + [StructField(m, NUM) for m in MEASURES]
)

COUNTRY_ALIASES = StructType(
    [StructField("alias_key", StringType()), StructField("iso2", StringType())]
)

CHANNELS = StructType(
    [
        StructField("channel", StringType()),
        StructField("enabled", BooleanType()),
        StructField("media", StringType()),
    ]
)

OUTBOX = StructType(
    [
        StructField("feed_id", StringType()),
        StructField("poll_ts", TimestampType()),
        StructField("rec_dt", DateType()),
        StructField("rec_territory", StringType()),
        StructField("channel", StringType()),
        StructField("payload", StringType()),
        StructField("media", StringType()),
    ]
)

HEADER_REJECTS = StructType(
    [
        StructField("feed_id", StringType()),
        StructField("poll_ts", TimestampType()),
        StructField("column_idx", IntegerType()),
        StructField("label", StringType()),
        StructField("lost_rows", LongType()),
    ]
)

UNREAD_COUNTS = StructType(
    [
        StructField("feed_id", StringType()),
        StructField("tab", StringType()),
        StructField("rec_territory", StringType()),
        StructField("field", StringType()),
        StructField("cell", StringType()),
        StructField("n_polls", LongType()),
        StructField("first_poll_ts", TimestampType()),
        StructField("last_poll_ts", TimestampType()),
    ]
)

# Schemas of the tables a deployment reads by name.
TABLE_SCHEMAS = {
    "sheet_polls": LANDED_POLL,
    "feeds": FEEDS,
    "alert_log": ALERT_LOG,
    "daily_history": DAILY_HISTORY,
    "summary_history": SUMMARY_HISTORY,
    "country_aliases": COUNTRY_ALIASES,
    "channels": CHANNELS,
}
