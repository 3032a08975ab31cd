"""Declared schema of the landing table (one row per exported order line)."""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 landing columns in export order, with their Spark types.
LANDING_FIELDS: list[tuple[str, T.DataType]] = [
    ("row_id", T.LongType()),
    ("order_id", T.StringType()),
    ("order_date", T.DateType()),
    ("ship_date", T.DateType()),
    ("ship_mode", T.StringType()),
    ("customer_id", T.StringType()),
    ("customer_name", T.StringType()),
    ("segment", T.StringType()),
    ("postal_code", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("country", T.StringType()),
    ("market", T.StringType()),
    ("product_id", T.StringType()),
    ("category", T.StringType()),
    ("sub_category", T.StringType()),
    ("product_name", T.StringType()),
    ("sales", T.DecimalType(10, 2)),
    ("quantity", T.IntegerType()),
    ("discount", T.DecimalType(4, 2)),
    ("profit", T.DecimalType(10, 2)),
    ("shipping_cost", T.DecimalType(10, 3)),
    ("order_priority", T.StringType()),
]

LANDING_COLUMNS: list[str] = [name for name, _ in LANDING_FIELDS]

LANDING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LANDING_FIELDS])

# After conforming, money is stored with two decimals.
CONFORMED_SCHEMA = T.StructType(
    [
        T.StructField(n, T.DecimalType(10, 2) if n == "shipping_cost" else t, True)
        for n, t in LANDING_FIELDS
    ]
)

# Columns that must be present for a line to be stored.
REQUIRED_COLUMNS = ["row_id", "order_id", "order_date", "customer_id", "product_id"]

# Widths (in characters) of the text columns; every other text column is 255.
TEXT_WIDTHS = {"customer_id": 20, "postal_code": 20, "segment": 200}
DEFAULT_TEXT_WIDTH = 255

TEXT_COLUMNS = [n for n, t in LANDING_FIELDS if isinstance(t, T.StringType)]

GEO_COLUMNS = ["market", "country", "state", "city"]
PRODUCT_COLUMNS = ["category", "sub_category", "product_name"]
ADDRESS_COLUMNS = ["postal_code", "city", "state", "country", "market"]

# Audit columns carried by versioned tables.
AUDIT_COLUMNS = ["active", "last_update_date", "action"]

# Default load time stamped on first versions and hierarchy rows.
DEFAULT_AS_OF = "2017-06-01 00:00:00"


def text_width(column: str) -> int:
    return TEXT_WIDTHS.get(column, DEFAULT_TEXT_WIDTH)
