"""Percentiles of a product's daily demand for any period, from small stored sketches.

A sketch holds the spread of one week's sales of a product in a few kilobytes at most, however many stores sell
it, and sketches of several weeks merge into that of the whole period. New weeks are added beside the old ones,
and no report reads the sales again.

With ``SKETCH_SIZE`` values a percentile's rank is off by at most 0.7% of the rows, with 99% confidence; weeks and
periods of fewer rows than that are exact.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.dates import strip_white_space

SKETCH_SIZE = 400
RANK_ERROR = 0.007
SHARES = (0.5, 0.9, 0.95, 0.99)


def sketch_weekly_demand(sales: DataFrame) -> DataFrame:
    """One row per product and week (its Monday): the spread of units over stores and days, as a sketch."""
    return (
        sales.where(F.col("sale_date").isNotNull() & F.col("units").isNotNull())
        .groupBy(strip_white_space("product_id").alias("product_id"), F.trunc("sale_date", "week").alias("week"))
        .agg(F.kll_sketch_agg_bigint(F.col("units").cast("long"), SKETCH_SIZE).alias("sketch"))
    )


def demand_percentiles(sketches: DataFrame, periods: dict[str, tuple[datetime.date, datetime.date]]) -> DataFrame:
    """Per product and named period, the rows it covers and the percentiles of their units.

    A period is given by its first and last day and covers the weeks that begin in it. Periods may overlap. Products
    without sales in a period have no row for it.
    """
    within = F.array_compact(F.array(*(
        F.when(F.col("week").between(F.lit(first), F.lit(last)), F.lit(name)) for name, (first, last) in periods.items()
    )))
    merged = sketches.select("product_id", "sketch", F.explode(within).alias("period")).groupBy("product_id", "period").agg(
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")
    )
    found = F.kll_sketch_get_quantile_bigint("sketch", F.array(*map(F.lit, SHARES)))
    return merged.select(
        "product_id", "period", F.kll_sketch_get_n_bigint("sketch").alias("rows"), found.alias("found")
    ).select("product_id", "period", "rows", *(F.get("found", F.lit(i)).alias(f"p{share * 100:.0f}") for i, share in enumerate(SHARES)))


def recent_periods(sketches: DataFrame, weeks: tuple[int, ...] = (4, 13, 52)) -> dict[str, tuple[datetime.date, datetime.date]]:
    """The last so many weeks up to the latest one, by name, and ``all`` weeks."""
    first, last = sketches.agg(F.min("week"), F.max("week")).first()
    recent = {f"{n}_weeks": (last - datetime.timedelta(weeks=n - 1), last) for n in weeks if last is not None}
    return recent | {"all": (first, last)}
