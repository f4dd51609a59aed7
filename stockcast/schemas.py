"""Declared schemas and column lists shared by the jobs."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw daily sales as delivered by the landing extracts. Ids stay text so that
# codes such as '007' keep their leading zeros.
LANDING_SCHEMA = StructType(
    [
        StructField("sale_date", StringType()),
        StructField("store_id", StringType()),
        StructField("product_id", StringType()),
        StructField("units", IntegerType()),
        StructField("unit_price", DoubleType()),
        StructField("on_promo", IntegerType()),
        StructField("category", StringType()),
        StructField("revenue", DoubleType()),
        StructField("extract_file", StringType()),
    ]
)

LANDING_COLUMNS = tuple(f.name for f in LANDING_SCHEMA.fields)

# Bronze is the landing row plus two audit columns.
BRONZE_SCHEMA = StructType(
    LANDING_SCHEMA.fields
    + [StructField("ingested_at", TimestampType()), StructField("source_file", StringType())]
)

BRONZE_COLUMNS = tuple(f.name for f in BRONZE_SCHEMA.fields)

# Silver has the same columns as bronze, with the sales date typed.
SILVER_SCHEMA = StructType(
    [StructField("sale_date", DateType())] + BRONZE_SCHEMA.fields[1:]
)

QUARANTINE_SCHEMA = StructType(BRONZE_SCHEMA.fields + [StructField("reason", StringType())])

# A time series is one store and product, ordered by the sales date.
SERIES_KEYS = ("store_id", "product_id")

# Model inputs, in the order the demand model sees them.
FEATURE_COLUMNS = (
    "unit_price",
    "on_promo",
    "lag_1",
    "lag_7",
    "moving_avg_7",
    "day_of_week",
    "month",
)

# Stockout-risk serving table, in its column order.
RISK_SERVING_SCHEMA = StructType(
    [
        StructField("risk_date", DateType()),
        StructField("product_id", StringType()),
        StructField("store_id", StringType()),
        StructField("stockout_probability", DecimalType(5, 4)),
        StructField("demand_p50", DecimalType(10, 4)),
        StructField("demand_p95", DecimalType(10, 4)),
        StructField("expected_stock", DecimalType(10, 4)),
        StructField("processed_at", TimestampType()),
    ]
)

# Demand-forecast serving table, in its column order.
FORECAST_SERVING_SCHEMA = StructType(
    [
        StructField("forecast_date", DateType()),
        StructField("product_id", StringType()),
        StructField("store_id", StringType()),
        StructField("predicted_demand", DecimalType(10, 4)),
        StructField("processed_at", TimestampType()),
    ]
)
