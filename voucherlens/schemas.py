"""Column names and Spark schemas shared by every stage."""

from __future__ import annotations

from pyspark.sql import types as T

TIMESTAMP = "timestamp"
COUNTRY = "country_code"
LAST_ORDER = "last_order_ts"
FIRST_ORDER = "first_order_ts"
TOTAL_ORDERS = "total_orders"
AMOUNT = "voucher_amount"
FREQUENCY = "frequency_segment"
RECENCY = "recency_segment"

#: The six columns of an assignment, in the order the export delivers them.
ASSIGNMENT_COLUMNS = [TIMESTAMP, COUNTRY, LAST_ORDER, FIRST_ORDER, TOTAL_ORDERS, AMOUNT]
#: The two segment names a request may ask for, and the label columns they use.
SEGMENT_NAMES = (FREQUENCY, RECENCY)
#: The eight columns of the segmented history, in warehouse order.
SEGMENTED_COLUMNS = ASSIGNMENT_COLUMNS + [FREQUENCY, RECENCY]

RAW_ASSIGNMENT_SCHEMA = T.StructType(
    [
        T.StructField(TIMESTAMP, T.StringType()),
        T.StructField(COUNTRY, T.StringType()),
        T.StructField(LAST_ORDER, T.StringType()),
        T.StructField(FIRST_ORDER, T.TimestampType()),
        T.StructField(TOTAL_ORDERS, T.StringType()),
        T.StructField(AMOUNT, T.DoubleType()),
    ]
)

LATE_DELIVERY_SCHEMA = T.StructType(
    RAW_ASSIGNMENT_SCHEMA.fields
    + [
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("batch_label", T.StringType()),
    ]
)

TYPED_ASSIGNMENT_SCHEMA = T.StructType(
    [
        T.StructField(TIMESTAMP, T.TimestampType()),
        T.StructField(COUNTRY, T.StringType()),
        T.StructField(LAST_ORDER, T.TimestampType()),
        T.StructField(FIRST_ORDER, T.TimestampType()),
        T.StructField(TOTAL_ORDERS, T.IntegerType()),
        T.StructField(AMOUNT, T.IntegerType()),
    ]
)

SEGMENTED_SCHEMA = T.StructType(
    TYPED_ASSIGNMENT_SCHEMA.fields
    + [
        T.StructField(FREQUENCY, T.StringType()),
        T.StructField(RECENCY, T.StringType()),
    ]
)

REQUEST_COLUMNS = ["customer_id", COUNTRY, LAST_ORDER, FIRST_ORDER, TOTAL_ORDERS, "segment_name"]

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField(COUNTRY, T.StringType()),
        T.StructField(LAST_ORDER, T.StringType()),
        T.StructField(FIRST_ORDER, T.StringType()),
        T.StructField(TOTAL_ORDERS, T.LongType()),
        T.StructField("segment_name", T.StringType()),
    ]
)

BAND_SCHEMA = T.StructType(
    [
        T.StructField("scheme", T.StringType()),
        T.StructField("segment_name", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("lower_bound", T.IntegerType()),
        T.StructField("upper_bound", T.IntegerType()),
    ]
)
