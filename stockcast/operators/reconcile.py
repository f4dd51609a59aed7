"""Forecasts of series, stores, products and the chain that add up."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.dates import strip_white_space

YEAR = 364  # a year in whole weeks, so weekdays match
NODES = {"store": "store_id", "product": "product_id"}


def _units_sold(sales: DataFrame, first: datetime.date, last: datetime.date, end: datetime.date) -> DataFrame:
    """Per store and product, units of the forecast's dates last year, of the latest four weeks and of those a year earlier.

    Only sales of these dates are read, whatever the length of the history.
    """
    year, month = datetime.timedelta(YEAR), datetime.timedelta(27)
    periods = {"last_year": (first - year, last - year), "recent": (end - month, end), "recent_last_year": (end - month - year, end - year)}
    within = {name: F.col("sale_date").between(F.lit(start), F.lit(stop)) for name, (start, stop) in periods.items()}
    ids = [strip_white_space(c).alias(c) for c in NODES.values()]
    return sales.where(within["last_year"] | within["recent"] | within["recent_last_year"]).groupBy(*ids).agg(
        *(F.sum(F.when(dates, F.col("units"))).alias(name) for name, dates in within.items())
    )


def _seasonal(sold: DataFrame, by: list[str]) -> DataFrame:
    """Last year's units of the forecast's dates, times the growth since; NULL where last year had nothing to grow from."""
    units = lambda period: F.coalesce(F.sum(period), F.lit(0))
    growth = units("recent") / F.nullif(units("recent_last_year"), F.lit(0))
    return sold.groupBy(*by).agg((growth * units("last_year")).alias("own_forecast"))


def _correction(rest: Column, correction: Column, own: Column, members: Column) -> Column:
    """What to take off each of a node's series, given what the other corrections leave of them as ``rest``."""
    above = rest > correction  # the series that stay above 0
    total = F.sum(F.when(above, rest).otherwise(0.0))
    return F.coalesce((total - own) / (members + F.count_if(above)), F.lit(0.0))


def reconcile_forecasts(
    forecast: DataFrame, sales: DataFrame, exact: float = 1e-4, most_rounds: int = 60, last_sale: datetime.date | None = None
) -> DataFrame:
    """Every node's own forecast and the adjusted one, where stores, products and the chain are sums of their series.

    The adjusted forecasts have the least squared distance from the own ones, each divided by the node's number of
    series, and no series goes below 0. At that optimum a series is its own forecast less one correction each for
    its store, its product and the chain, or 0. So only those corrections are sought: in turn, each kind is set
    to what balances its nodes while the others stand still, which brings them several times closer every
    round. Each step is one sum per node. ``last_sale`` is the latest date of ``sales``, where it is already known.
    """
    ids = {c: strip_white_space(c).alias(c) for c in NODES.values()}
    known = F.greatest(F.coalesce(F.nanvl("expected_demand", F.lit(0.0)), F.lit(0.0)), F.lit(0.0))
    rows = forecast.select("forecast_date", *ids.values(), known.alias("own")).dropDuplicates()
    series = rows.groupBy(*ids).agg(F.sum("own").alias("own")).checkpoint()
    first, last = forecast.agg(F.min("forecast_date"), F.max("forecast_date")).first()
    if first is None:
        return series.select(F.lit("series").alias("level"), *ids, F.col("own").alias("own_forecast"), F.col("own").alias("adjusted_forecast"))
    end = last_sale or sales.agg(F.max("sale_date")).first()[0] or first
    sold = _units_sold(sales, first, last, end).checkpoint()
    count, chain_own = series.count(), _seasonal(sold, []).first()[0]
    targets = {
        node: series.groupBy(by).agg(F.count("*").alias("members")).join(_seasonal(sold, [by]), by, "left").checkpoint()
        for node, by in NODES.items()
    }
    chain, state = 0.0, series.withColumns({node: F.lit(0.0) for node in NODES})
    for _ in range(most_rounds):
        moved = F.lit(0.0)
        for node, by in NODES.items():
            other = next(n for n in NODES if n != node)
            rest = F.col("own") - F.col(other) - chain
            nodes = state.withColumn("rest", rest).join(targets[node], by).groupBy(by).agg(
                _correction(F.col("rest"), F.col(node), F.first("own_forecast"), F.first("members")).alias("new")
            )
            state = state.join(nodes, by).withColumn(f"{node}_moved", F.abs(F.col("new") - F.col(node))).withColumn(node, F.col("new")).drop("new")
            moved = moved + F.col(f"{node}_moved")
        state = state.checkpoint()
        rest = F.col("own") - F.col("store") - F.col("product")
        new, most = state.agg(_correction(rest, F.lit(chain), F.lit(chain_own).cast("double"), F.lit(count)), F.max(moved)).first()
        most, chain = most + abs(new - chain), new
        state = state.select(*ids, "own", *NODES)
        if most <= exact:
            break
    adjusted = F.greatest(F.col("own") - F.col("store") - F.col("product") - chain, F.lit(0.0))
    found = state.select(*ids, F.col("own").alias("own_forecast"), adjusted.alias("adjusted_forecast"))
    total = F.sum("adjusted_forecast").alias("adjusted_forecast")
    none = F.lit(None).cast("string")
    out = found.select(F.lit("series").alias("level"), "*")
    for node, by in NODES.items():
        sums = found.groupBy(by).agg(total).join(targets[node], by)
        out = out.union(sums.select(F.lit(node), *(F.col(c) if c == by else none for c in ids), "own_forecast", "adjusted_forecast"))
    return out.union(found.agg(total).select(F.lit("total"), none, none, F.lit(chain_own).cast("double"), "adjusted_forecast"))
