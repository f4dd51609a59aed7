"""Stock that one store can spare and another one lacks, and the purchases that remain after sharing it out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.schemas import SERIES_KEYS


def stock_balances(forecast: DataFrame, stock: DataFrame, deliveries: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series of the forecast or the stock table: what it will sell, what it has, and what is left over.

    ``need`` is the forecast in whole units, ``incoming_units`` the deliveries due by the forecast's last
    date, overdue ones included, and ``balance`` the stock and deliveries less the need. A balance is NULL
    where the stock is unknown or the forecast has a NaN. Identical repeated rows count once.
    """
    last = forecast.agg(F.max("forecast_date")).first()[0]
    expected = F.greatest(F.coalesce("expected_demand", F.lit(0.0)), F.lit(0.0))
    needs = forecast.dropDuplicates().groupBy(*keys).agg(F.sum(expected).alias("forecast_units"))
    due = deliveries.dropDuplicates().where((F.col("due_date") <= F.lit(last)) & F.col("units").isNotNull())
    incoming = due.groupBy(*keys).agg(F.sum("units").alias("incoming_units"))
    held = stock.dropDuplicates().select(*keys, "units_on_hand")
    # The sum depends on the order of addition; rounding keeps a hair above a whole number from costing a unit.
    whole = F.when(~F.isnan("forecast_units"), F.ceil(F.round("forecast_units", 6)))
    return (
        needs.join(held, list(keys), "full").join(incoming, list(keys), "left")
        .fillna(0, ["incoming_units"]).withColumn("forecast_units", F.coalesce("forecast_units", F.lit(0.0)))
        .withColumn("need", whole)
        .withColumn("balance", F.col("units_on_hand") + F.col("incoming_units") - F.col("need"))
    )


def plan_transfers(balances: DataFrame) -> DataFrame:
    """Units of each product to move from stores with some to spare to stores that run short.

    The store with most to spare gives first and the largest shortage is served first, each used up before the
    next; ties go to the smaller store. A store spares no more than it has on its shelves.

    Laid end to end in that order, the spare units of a product form one line and its shortages another. A
    transfer is a stretch between two neighbouring ends on either line, so one sort per product finds all
    of them and no pairs of stores are compared.
    """
    spare = F.when((F.col("balance") > 0) & (F.col("units_on_hand") > 0), F.least("balance", F.col("units_on_hand").cast("long")))
    sides = balances.select(
        "product_id", "store_id", F.coalesce(spare, -F.col("balance")).alias("amount"), spare.isNotNull().alias("gives")
    ).where("amount > 0")
    line = Window.partitionBy("product_id", "gives").orderBy(F.desc("amount"), "store_id")
    ends = sides.withColumn("upto", F.sum("amount").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    points = ends.groupBy("product_id", "upto").agg(
        F.max(F.when(F.col("gives"), F.col("store_id"))).alias("from_store"),
        F.max(F.when(~F.col("gives"), F.col("store_id"))).alias("to_store"),
    )
    along = Window.partitionBy("product_id").orderBy("upto")
    onward = along.rowsBetween(0, Window.unboundedFollowing)
    return points.select(
        "product_id",
        F.first("from_store", ignorenulls=True).over(onward).alias("from_store"),
        F.first("to_store", ignorenulls=True).over(onward).alias("to_store"),
        (F.col("upto") - F.lag("upto", 1, 0).over(along)).alias("units"),
    ).dropna()


def purchase_plan(balances: DataFrame, transfers: DataFrame) -> DataFrame:
    """What each series receives from other stores, gives away, and must still order; NULL if its stock is unknown."""
    moved = transfers.select(
        "product_id", F.explode(F.array(
            F.struct(F.col("to_store").alias("store_id"), F.col("units").alias("transfer_in"), F.lit(0).cast("long").alias("transfer_out")),
            F.struct(F.col("from_store").alias("store_id"), F.lit(0).cast("long").alias("transfer_in"), F.col("units").alias("transfer_out")),
        )).alias("move")
    ).select("product_id", "move.*").groupBy("store_id", "product_id").agg(
        F.sum("transfer_in").alias("transfer_in"), F.sum("transfer_out").alias("transfer_out")
    )
    missing = F.col("need") - F.col("units_on_hand") - F.col("incoming_units") - F.col("transfer_in")
    return balances.join(moved, ["store_id", "product_id"], "left").fillna(0, ["transfer_in", "transfer_out"]).select(
        "store_id", "product_id", "forecast_units", "units_on_hand", "incoming_units", "transfer_in", "transfer_out",
        F.when(missing.isNotNull(), F.greatest(missing, F.lit(0))).alias("order_units"),
    )
