"""Features of series that are too long for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.operators.features import drop_incomplete, series_features, series_order
from stockcast.schemas import SERIES_KEYS
from stockcast.sources.layers import read_layer, write_layer

#: Earlier rows that the lags and the moving average look at.
REACH = 7


def features_in_blocks(silver: DataFrame, folder: str, blocks: int | None = None, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The same rows as :func:`build_features`, however many of them one series has.

    Rows are sorted over all tasks by series and place in it, and each task's share is a block, so a long series
    spans many. Every block of a series also gets copies of the rows just before it, as many as its features look
    back at; they are dropped once the windows are computed. The sorted rows are stored in ``folder``, so a
    lost task can't cut the blocks anew.
    """
    order = series_order(silver)
    spread = silver.repartitionByRange(blocks, *keys, *order) if blocks else silver.repartitionByRange(*keys, *order)
    write_layer(spread.withColumn("block", F.spark_partition_id()), folder)
    rows = read_layer(silver.sparkSession, folder)

    of_series = Window.partitionBy(*keys).orderBy("block")
    pieces = rows.groupBy(*keys, "block").agg(F.count("*").alias("n")).select(
        *keys, "block", F.row_number().over(of_series).alias("piece"), F.sum("n").over(of_series).alias("upto"),
        (F.sum("n").over(of_series) - F.col("n")).alias("before"), F.lead("block").over(of_series).isNotNull().alias("goes_on"),
    )
    # Only series of several blocks pass anything on: a few rows for each end of a block.
    ends = rows.join(pieces.where("goes_on").select(*keys, "block", "piece", "upto"), [*keys, "block"])
    from_end = Window.partitionBy(*keys, "block").orderBy(*(F.col(c).desc() for c in order))
    last = ends.withColumn("back", F.row_number().over(from_end)).where(F.col("back") <= REACH)
    # A block may be shorter than the reach, so its rows and those before it can be needed further on.
    onward = last.drop("block").withColumn("piece", F.explode(F.sequence(F.col("piece") + 1, F.col("piece") + REACH)))
    passed = onward.join(pieces.select(*keys, "block", "piece", "before"), [*keys, "piece"]).where(
        F.col("upto") - F.col("back") >= F.col("before") - REACH
    )
    whole = rows.withColumn("passed_on", F.lit(False)).unionByName(passed.select(*silver.columns, "block", F.lit(True).alias("passed_on")))
    features = series_features(whole, keys=[*keys, "block"])
    return drop_incomplete(features.where(~F.col("passed_on")).drop("passed_on", "block"))
