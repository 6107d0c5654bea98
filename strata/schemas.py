"""Column lists and schemas of the layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The eighteen columns of a sales export, in export order, as the export names them.
EXPORT_HEADER = [
    "Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID",
    "Customer Name", "Segment", "Country", "City", "State", "Postal Code",
    "Region", "Product ID", "Category", "Sub-Category", "Product Name", "Sales",
]

# The same columns after name normalisation.
EXPORT_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code",
    "region", "product_id", "category", "sub_category", "product_name", "sales",
]

# Columns a landed table carries about the file a row came from.
LANDING_AUDIT = ["source_file", "landed_at"]

# Audit columns every layer stamps on its rows.
FILE_PATH = "file_path"
EXECUTION_DATETIME = "execution_datetime"
AUDIT_COLUMNS = [FILE_PATH, EXECUTION_DATETIME]

# Date partition keys, taken from the order date text.
PARTITION_KEYS = ["year", "month", "day"]

# The shipment tuple that identifies a row of the golden sales table.
SHIPMENT_KEY = [
    "order_id", "order_date", "shipment_date", "shipment_mode", "city",
    "year", "month", "day",
]

GOLD_SALES_COLUMNS = [
    "order_id", "order_date", "shipment_date", "shipment_mode", "city",
    FILE_PATH, EXECUTION_DATETIME, "year", "month", "day",
]

CUSTOMER_GROUP = ["customer_id", "customer_name", "segment", "country"]

S = T.StringType()

LANDING_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, S) for c in EXPORT_COLUMNS[1:]]
    + [T.StructField("source_file", S), T.StructField("landed_at", T.TimestampType())]
)

BRONZE_SCHEMA = T.StructType(
    LANDING_SCHEMA.fields
    + [
        T.StructField(FILE_PATH, S),
        T.StructField(EXECUTION_DATETIME, T.TimestampType()),
    ]
    + [T.StructField(k, S) for k in PARTITION_KEYS]
)


def _silver_type(name: str) -> T.DataType:
    if name == "row_id":
        return T.LongType()
    if name in ("order_date", "ship_date"):
        return T.DateType()
    if name == "sales":
        return T.DoubleType()
    return S


SILVER_SCHEMA = T.StructType(
    [T.StructField(c, _silver_type(c)) for c in EXPORT_COLUMNS]
    + [
        T.StructField(FILE_PATH, S),
        T.StructField(EXECUTION_DATETIME, T.TimestampType()),
    ]
    + [T.StructField(k, S) for k in PARTITION_KEYS]
)

GOLD_SALES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", S),
        T.StructField("order_date", T.DateType()),
        T.StructField("shipment_date", T.DateType()),
        T.StructField("shipment_mode", S),
        T.StructField("city", S),
        T.StructField(FILE_PATH, S),
        T.StructField(EXECUTION_DATETIME, T.TimestampType()),
    ]
    + [T.StructField(k, S) for k in PARTITION_KEYS]
)

CUSTOMER_SUMMARY_COLUMNS = [
    "customer_id", "customer_first_name", "customer_last_name", "customer_segment",
    "country", "quantity_of_orders_last_5_days", "quantity_of_orders_last_15_days",
    "quantity_of_orders_last_30_days", "total_quantity_of_orders", FILE_PATH,
    EXECUTION_DATETIME,
]

CUSTOMER_SCHEMA = T.StructType(
    [T.StructField(c, S) for c in CUSTOMER_SUMMARY_COLUMNS[:5]]
    + [T.StructField(c, T.LongType()) for c in CUSTOMER_SUMMARY_COLUMNS[5:9]]
    + [T.StructField(FILE_PATH, S), T.StructField(EXECUTION_DATETIME, T.TimestampType())]
)
