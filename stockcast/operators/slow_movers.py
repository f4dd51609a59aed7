"""Demand of products that a store sells only now and then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.dates import strip_white_space


def forecast_slow_movers(sales: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """The daily demand to expect of every series that sold on fewer than half of its days.

    How likely a sale is and how large it is are smoothed apart: every day moves the first towards 1 or 0, and
    only days with a sale move the second. Both are sums of the days' own parts, each faded by what came
    after it, so nothing is folded day by day and days without rows need none. A series' days run from its
    first sale row to the latest date of all series.
    """
    end = sales.agg(F.max("sale_date")).first()[0]
    series = ["store_id", "product_id"]
    daily = sales.groupBy(*(strip_white_space(c).alias(c) for c in series), "sale_date").agg(F.sum("units").alias("units"))
    of_series = Window.partitionBy(*series)
    sold = daily.select(
        *series, "units", "sale_date",
        F.count_if(F.col("units") > 0).over(of_series).alias("sold_days"),
        (F.datediff(F.lit(end), F.min("sale_date").over(of_series)) + 1).alias("days"),
        F.count_if(F.col("units") > 0).over(of_series.orderBy(F.desc("sale_date"))).alias("place"),
    ).where("2 * sold_days < days")
    kept = 1 - smoothing
    first = F.col("place") == F.col("sold_days")
    part = F.when(first, 1.0).otherwise(smoothing)
    sale = F.col("units") > 0
    found = sold.groupBy(*series).agg(
        F.coalesce(F.sum(F.when(sale, part * F.pow(F.lit(kept), F.datediff(F.lit(end), "sale_date")))), F.lit(0.0)).alias("sale_probability"),
        F.coalesce(F.sum(F.when(sale, part * F.pow(F.lit(kept), F.col("place") - 1) * F.col("units"))), F.lit(0.0)).alias("sale_size"),
    )
    return found.withColumn("expected_demand", F.col("sale_probability") * F.col("sale_size"))
