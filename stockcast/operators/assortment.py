"""Sales by any cut, products classed by revenue and steadiness, and what promotions brought.

All three take sales of which each counts once, in its latest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.dates import strip_white_space

CUBE = ("month", "store_id", "category")


def known(column: str) -> Column:
    """The value, with NaN as NULL."""
    return F.nanvl(column, F.lit(None).cast("double"))


def sales_cube(sales: DataFrame) -> DataFrame:
    """Products, units and revenue by every combination of month, store and category, subtotals and total included.

    ``level`` names the columns that a row is totalled by. Sales are summed per product first, so only those
    sums are multiplied by the eight levels.
    """
    sums = sales.groupBy(
        F.trunc("sale_date", "month").alias("month"), "store_id", F.lower(strip_white_space("category")).alias("category"),
        strip_white_space("product_id").alias("product_id"),
    ).agg(F.sum("units").alias("units"), F.sum(known("revenue")).alias("revenue"))
    level = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE))
    totals = sums.cube(*CUBE).agg(
        level.alias("level"), F.count_distinct("product_id").alias("products"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    return totals.select(F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"), *CUBE, "products", "units", "revenue")


def _earning_before(products: DataFrame) -> DataFrame:
    """Adds ``before``, the revenue of all products ranked before each by revenue, and ``total``.

    Products of about the same revenue share a bin. The few thousand bins are totalled first, so the running sum
    inside a bin starts where the bins above it end and no task ranks all products.
    """
    earning = products.where("revenue > 0").withColumn("bin", F.floor(F.log2("revenue") * 64))
    bins = earning.groupBy("bin").agg(F.sum("revenue").alias("sum"))
    above = bins.select("bin", F.sum("sum").over(Window.orderBy(F.desc("bin"))).alias("upto"), "sum", F.sum("sum").over(Window.partitionBy()).alias("total"))
    ranked = Window.partitionBy("bin").orderBy(F.desc("revenue"), "product_id").rowsBetween(Window.unboundedPreceding, 0)
    found = earning.join(above, "bin").withColumn(
        "before", F.col("upto") - F.col("sum") + F.sum("revenue").over(ranked) - F.col("revenue")
    )
    # What earned nothing comes after everything that did.
    rest = products.where("revenue <= 0").withColumns({"before": F.lit(1.0), "total": F.lit(1.0)})
    return found.select(rest.columns).union(rest)


def inventory_classes(sales: DataFrame) -> DataFrame:
    """Each product's class by revenue (A: the first 80%, B: up to 95%, C) and by steadiness of its months (X, Y, Z).

    ``variation`` is the standard deviation of monthly units over their mean, from the product's first sale to the
    latest sale of all, months without sales included.
    """
    end = sales.agg(F.max("sale_date")).first()[0]
    monthly = sales.groupBy(strip_white_space("product_id").alias("product_id"), F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("units").alias("units"), F.sum(F.coalesce(known("revenue"), F.lit(0.0))).alias("revenue")
    )
    months = F.round(F.months_between(F.trunc(F.lit(end), "month"), F.min("month"))) + 1
    square = F.sum(F.col("units").cast("double") * F.col("units"))
    products = monthly.groupBy("product_id").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
        (F.sqrt(F.greatest(months * square - F.pow(F.sum("units"), F.lit(2)), F.lit(0.0))) / F.nullif(F.sum("units"), F.lit(0))).alias("variation"),
    )
    share = F.col("before") / F.col("total")
    return _earning_before(products).select(
        "product_id", "units", "revenue",
        F.when(share < 0.8, "A").when(share < 0.95, "B").otherwise("C").alias("revenue_class"),
        "variation",
        F.when(F.col("variation") <= 0.5, "X").when(F.col("variation") <= 1, "Y").otherwise("Z").alias("demand_class"),
    )


def promotion_uplift(sales: DataFrame) -> DataFrame:
    """Per product, what promoted rows sold against like rows without promotion.

    Like rows are of the same store, product, weekday and calendar month. Their means are taken as often as there are
    promoted rows beside them; promoted rows without any are left out.
    """
    rows = sales.select(
        "store_id", strip_white_space("product_id").alias("product_id"), F.weekday("sale_date").alias("weekday"),
        F.trunc("sale_date", "month").alias("month"), "on_promo", "units", known("revenue").alias("revenue"),
    ).where(F.col("on_promo").isin(0, 1) & F.col("revenue").isNotNull())
    of = lambda flag, column: F.sum(F.when(F.col("on_promo") == flag, F.col(column)))
    alike = rows.groupBy("store_id", "product_id", "weekday", "month").agg(
        F.count_if(F.col("on_promo") == 1).alias("promo_rows"), F.count_if(F.col("on_promo") == 0).alias("plain_rows"),
        of(1, "units").alias("promo_units"), of(1, "revenue").alias("promo_revenue"),
        of(0, "units").alias("plain_units"), of(0, "revenue").alias("plain_revenue"),
    ).where("promo_rows > 0 and plain_rows > 0")
    expected = lambda column: F.sum(F.col("promo_rows") * F.col(column) / F.col("plain_rows"))
    found = alike.groupBy("product_id").agg(
        *(F.sum(c).alias(c) for c in ("promo_rows", "promo_units", "promo_revenue")),
        expected("plain_units").alias("expected_units"), expected("plain_revenue").alias("expected_revenue"),
    )
    uplift = lambda what: (F.col(f"promo_{what}") / F.nullif(F.col(f"expected_{what}"), F.lit(0.0)) - 1).alias(f"{what}_uplift")
    return found.select(
        "product_id", "promo_rows", "promo_units", "expected_units", uplift("units"), "promo_revenue", "expected_revenue", uplift("revenue")
    )
