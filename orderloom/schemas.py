"""Declared schemas of the shop's files and tables."""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Order fields as (JSON field name, DataFrame column name, data type).
ORDER_FIELDS = (
    ("OrderID", "order_id", StringType()),
    ("CustomerID", "customer_id", StringType()),
    ("Products", "products", ArrayType(StringType())),
    ("Quantities", "quantities", ArrayType(IntegerType())),
    ("PriceMap", "price_map", MapType(StringType(), IntegerType())),
    ("OrderDate", "order_date", StringType()),
)

# Product catalog fields as (CSV header name, DataFrame column name).
PRODUCT_FIELDS = (
    ("ProductID", "product_id"),
    ("ProductName", "product_name"),
    ("Category", "category"),
)

ORDER_JSON_SCHEMA = StructType(
    [StructField(name, data_type) for name, _, data_type in ORDER_FIELDS]
)
ORDER_COLUMNS = tuple(column for _, column, _ in ORDER_FIELDS)

ORDER = ", ".join(
    f"{column} {data_type.simpleString()}" for _, column, data_type in ORDER_FIELDS
)
PRODUCT_SCHEMA = ", ".join(f"{column} string" for _, column in PRODUCT_FIELDS)
REVISION_SCHEMA = "revision_id bigint, revised_at timestamp_ntz"
UPLOAD_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, body string"
)

SHOP_TABLE_SCHEMAS = {
    "nested_orders": f"{ORDER}, received_at timestamp_ntz",
    "order_files": UPLOAD_SCHEMA,
    "order_feed": "line_id bigint, received_at timestamp_ntz, payload string",
    "order_revisions": f"{REVISION_SCHEMA}, {ORDER}",
    "product_catalog": PRODUCT_SCHEMA,
    "product_files": UPLOAD_SCHEMA,
    "product_revisions": f"{REVISION_SCHEMA}, {PRODUCT_SCHEMA}",
    "shoppers": "customer_id string, shopper_name string, shopper_location string",
    "shopper_files": UPLOAD_SCHEMA,
}
