"""Declared schemas of the raw inputs.  Columns bind by name for Parquet, by position for CSV."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
COORD = DecimalType(9, 6)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BUYER_ROWS = _schema(
    ("customer_id", StringType()), ("customer_unique_id", StringType()),
    ("zip_code", StringType()), ("city", StringType()), ("state", StringType()),
)

PRODUCT_ROWS = _schema(
    ("product_id", StringType()), ("category_portuguese", StringType()),
    ("name_length", IntegerType()), ("description_length", IntegerType()),
    ("photos_qty", IntegerType()), ("weight_g", IntegerType()), ("length_cm", IntegerType()),
    ("height_cm", IntegerType()), ("width_cm", IntegerType()),
)

CATEGORY_NAMES = _schema(("category_portuguese", StringType()), ("category_english", StringType()))

GEO_POINTS = _schema(
    ("line_no", LongType()), ("zip_code", StringType()), ("lat", COORD), ("lng", COORD),
    ("city", StringType()), ("state", StringType()),
)

PURCHASES = _schema(
    ("order_id", StringType()), ("customer_id", StringType()), ("order_status", StringType()),
    ("purchase_timestamp", TimestampNTZType()), ("approved_at", TimestampNTZType()),
    ("delivered_carrier_date", TimestampNTZType()), ("delivered_customer_date", TimestampNTZType()),
    ("estimated_delivery_date", TimestampNTZType()),
)

PURCHASE_LINES = _schema(
    ("order_id", StringType()), ("order_item_id", IntegerType()), ("product_id", StringType()),
    ("seller_id", StringType()), ("shipping_date", TimestampNTZType()),
    ("price", MONEY), ("freight_value", MONEY),
)

PAYMENTS = _schema(
    ("order_id", StringType()), ("payment_no", IntegerType()), ("payment_type", StringType()),
    ("installments", IntegerType()), ("payment_value", MONEY),
)

#: The inputs of the warehouse.
SCHEMAS = {
    "buyer_rows": BUYER_ROWS,
    "product_rows": PRODUCT_ROWS,
    "category_names": CATEGORY_NAMES,
    "geo_points": GEO_POINTS,
    "purchases": PURCHASES,
    "purchase_lines": PURCHASE_LINES,
}

#: Inputs that reports read beside the warehouse.
REPORT_SCHEMAS = {"payments": PAYMENTS}

# Longest text each warehouse column may hold, in characters.
TEXT_LIMITS = {
    "customer_id": 50, "customer_unique_id": 50, "product_id": 50, "zip_code": 20,
    "city": 100, "category_english": 100, "state": 50, "month_name": 20, "order_status": 20,
}
