"""Sales and risk reports, dashboard chart queries and quick looks.

All run over whole tables as partially aggregated group-bys; the top-k
reports use Spark's per-task top-k before a single small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.operators.features import weekend_flag


def daily_sales(features: DataFrame, date: str = "sale_date") -> DataFrame:
    """Units and stored revenue summed per sales day."""
    return features.groupBy(date).agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("revenue").alias("revenue")
    )


def top_products(features: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most units over all stores, with their revenue."""
    return (
        features.groupBy("product_id")
        .agg(F.sum("units").cast("bigint").alias("units"), F.sum("revenue").alias("revenue"))
        .orderBy(F.desc("units"), F.asc("product_id"))
        .limit(k)
    )


def weekday_seasonality(features: DataFrame) -> DataFrame:
    """Mean units per weekday (1 Sunday to 7 Saturday), with the row count."""
    return features.groupBy("day_of_week").agg(
        F.avg("units").alias("mean_units"), F.count(F.lit(1)).alias("rows")
    )


def monthly_seasonality(features: DataFrame) -> DataFrame:
    """Mean units per calendar month, years pooled, with the row count."""
    return features.groupBy("month").agg(F.avg("units").alias("mean_units"), F.count(F.lit(1)).alias("rows"))


def weekend_seasonality(features: DataFrame, date: str = "sale_date") -> DataFrame:
    """Mean units on weekend days (``is_weekend`` 1) against weekdays (0)."""
    return (
        weekend_flag(features, date)
        .groupBy("is_weekend")
        .agg(F.avg("units").alias("mean_units"), F.count(F.lit(1)).alias("rows"))
    )


def date_range(features: DataFrame, date: str = "sale_date") -> DataFrame:
    """First and last sales date and the number of rows."""
    return features.agg(
        F.min(date).alias("first_date"), F.max(date).alias("last_date"), F.count(F.lit(1)).alias("rows")
    )


def _product_means(served: DataFrame, measure: str, name: str, k: int) -> DataFrame:
    return (
        served.groupBy("product_id")
        .agg(F.avg(F.col(measure).cast("double")).alias(name))
        .orderBy(F.desc_nulls_last(name), F.asc("product_id"))
        .limit(k)
    )


def stockout_by_product(served: DataFrame, k: int = 50) -> DataFrame:
    """Mean stockout probability per product over all rows of the serving table; top ``k``."""
    return _product_means(served, "stockout_probability", "avg_stockout_probability", k)


def stock_by_product(served: DataFrame, k: int = 50) -> DataFrame:
    """Mean expected stock per product over all rows of the serving table; top ``k``."""
    return _product_means(served, "expected_stock", "avg_expected_stock", k)


def demand_band_by_date(served: DataFrame) -> DataFrame:
    """Mean median and mean high-case demand per date over the serving table."""
    return served.groupBy("risk_date").agg(
        F.avg(F.col("demand_p50").cast("double")).alias("avg_demand_p50"),
        F.avg(F.col("demand_p95").cast("double")).alias("avg_demand_p95"),
    )


def risk_by_store(served: DataFrame) -> DataFrame:
    """Per store over the serving table: mean stockout probability, mean expected stock, products and rows.

    Every run's rows count, as in the product charts; NULL stocks are left
    out of their mean. One partially aggregated pass per measure.
    """
    return served.groupBy("store_id").agg(
        F.avg(F.col("stockout_probability").cast("double")).alias("avg_stockout_probability"),
        F.avg(F.col("expected_stock").cast("double")).alias("avg_expected_stock"),
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("rows"),
    )


def risk_preview(risk: DataFrame, k: int = 10, date: str = "forecast_date") -> DataFrame:
    """The first ``k`` risk rows by product, date and store."""
    return risk.orderBy("product_id", date, "store_id").limit(k)


def smallest_products(rows: DataFrame, n: int = 2) -> list[str]:
    """The ``n`` smallest product ids present, in byte order (a per-task top-n)."""
    firsts = rows.select("product_id").distinct().orderBy("product_id").limit(n).collect()
    return [r[0] for r in firsts]


def product_sample(labelled: DataFrame, products: list[str], max_rows: int = 200) -> DataFrame:
    """Prototype input: the products' next-day demand, first ``max_rows`` by product, date, store."""
    return (
        labelled.where(F.col("product_id").isin(products))
        .select("product_id", "sale_date", "store_id", F.col("target").alias("expected_demand"))
        .orderBy("product_id", "sale_date", "store_id")
        .limit(max_rows)
    )


def product_risk_curve(product_risk: DataFrame, product: str) -> DataFrame:
    """One product's stockout probability and expected stock by date."""
    return (
        product_risk.where(F.col("product_id") == product)
        .select("sale_date", "stockout_probability", "expected_stock")
        .orderBy("sale_date")
    )


def layer_profile(layers: dict[str, DataFrame]) -> DataFrame:
    """Row count and ``name:type`` schema text of each named layer."""
    profiles = None
    for name, df in layers.items():
        schema = ", ".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("layer"), F.col("rows").cast("bigint"), F.lit(schema).alias("schema")
        )
        profiles = one if profiles is None else profiles.unionByName(one)
    return profiles
