"""What to order, and by when, from stock on hand, open deliveries and the demand forecast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.operators.risk import SCENARIO, cumulative_demand, expand_scenarios, perturb_demand, spread_series
from stockcast.schemas import SERIES_KEYS


def _with_deliveries(forecast: DataFrame, deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forecast rows with ``incoming``, the units due by their date, overdue ones included.

    Both tables run through one window per series, which needs no join on a date range.
    """
    due = deliveries.dropDuplicates().where("due_date is not null and units is not null")
    events = forecast.dropDuplicates().select("forecast_date", *keys, "expected_demand").unionByName(
        due.groupBy(*keys, F.col("due_date").alias("forecast_date")).agg(F.sum("units").alias("due_units")),
        allowMissingColumns=True,
    )
    so_far = Window.partitionBy(*keys).orderBy("forecast_date").rangeBetween(Window.unboundedPreceding, 0)
    known = spread_series(events, keys).withColumn("incoming", F.coalesce(F.sum("due_units").over(so_far), F.lit(0)))
    # Only delivery rows carry due units.
    return known.where("due_units is null").drop("due_units")


def replenishment_plan(
    forecast: DataFrame,
    stock: DataFrame,
    deliveries: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    scenarios: int = 100,
    volatility: float = 0.15,
    service_level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """One row per forecast series: when its stock runs out, how likely, how much to order and by when.

    Stock on a date is the units on hand plus deliveries due by then, less the demand so far. The order
    covers the ``service_level`` percentile of total demand. Identical repeated rows count once. Without
    known stock only ``incoming_units`` is known, without a lead time all but ``order_by_date``; a NaN
    forecast leaves the order open.

    Rows are spread by series before the scenarios multiply them; windows and sums reuse that partitioning.
    """
    rows = _with_deliveries(forecast, deliveries, keys)
    rows = rows.join(stock.dropDuplicates().select(*keys, "units_on_hand", "lead_time_days"), list(keys), "left")
    supply = F.col("units_on_hand") + F.col("incoming")
    expected = F.greatest(F.lit(0.0), F.col("expected_demand"))
    so_far = Window.partitionBy(*keys).orderBy("forecast_date").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("short_on", F.when(supply - F.sum(expected).over(so_far) < 0, F.col("forecast_date")))

    sims = perturb_demand(expand_scenarios(rows, scenarios), volatility=volatility, seed=seed, identity=[*keys, "forecast_date"])
    runs = cumulative_demand(sims, keys).groupBy(*keys, SCENARIO).agg(
        F.max((supply - F.col("cum_demand") < 0).cast("double")).alias("short"),
        F.sum("demand").alias("demand"),
        F.max_by("incoming", "forecast_date").alias("incoming_units"),
        F.min("short_on").alias("stockout_date"),
        F.first("units_on_hand").alias("units_on_hand"),
        F.first("lead_time_days").alias("lead_time_days"),
    )
    same = ("units_on_hand", "lead_time_days", "incoming_units", "stockout_date")
    series = runs.groupBy(*keys).agg(
        *(F.first(c).alias(c) for c in same),
        F.avg("short").alias("stockout_probability"),
        F.percentile_approx("demand", service_level, F.lit(10_000)).alias("demand"),
        F.bool_or(F.isnan("demand")).alias("open"),
    )
    order = F.ceil(F.col("demand") - F.col("units_on_hand") - F.col("incoming_units"))
    return series.select(
        *keys,
        "units_on_hand",
        F.col("incoming_units").cast("long").alias("incoming_units"),
        "stockout_date",
        F.date_sub("stockout_date", F.col("lead_time_days")).alias("order_by_date"),
        "stockout_probability",
        F.when(~F.col("open") & F.col("units_on_hand").isNotNull(), F.greatest(order, F.lit(0))).cast("long").alias("order_units"),
    )
