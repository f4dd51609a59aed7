"""When a series' sales moved to a lastingly higher or lower level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.dates import strip_white_space

SHORTEST = 4


def segment_starts(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the segments start that leave the least squared deviation from their means, plus a price for each.

    The price grows with the noise, taken from neighbouring values, so that chance alone rarely pays for a
    segment. Prefix sums give any segment's deviation at once; the best split up to each place builds on
    the best ones before it.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    centred = values - values.mean()
    price = np.mean(np.diff(values) ** 2) * np.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    cost, segments, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0.0
    for end in range(shortest, n + 1):
        begin = np.arange(0, end - shortest + 1)
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + np.maximum(spread, 0) + price
        # Of equal costs, differences in rounding aside, the fewest segments.
        best = np.flatnonzero(total <= total.min() + 1e-12 * squares[-1])
        start[end] = best[np.argmin(segments[best])]
        cost[end], segments[end] = total[start[end]], segments[start[end]] + 1
    found = [int(start[n])]
    while found[0]:
        found.insert(0, int(start[found[0]]))
    return found


def _starts(values: Column) -> Column:
    @F.pandas_udf("array<int>")
    def of(rows: pd.Series) -> pd.Series:
        return rows.map(lambda row: segment_starts(np.asarray(row)))

    return of(values)


def demand_level_shifts(sales: DataFrame) -> DataFrame:
    """One row per series and level: its first week, its weeks, and their mean units and mean share of all sales.

    Levels are found in a series' share of the week's sales, so that seasons which all series have cancel out. Only
    whole weeks between its first and last sale count; weeks without a sale are 0.
    """
    monday = lambda day: F.date_trunc("week", day).cast("date")
    series = ["store_id", "product_id"]
    weekly = sales.groupBy(*(strip_white_space(c).alias(c) for c in series), monday("sale_date").alias("week")).agg(
        F.sum("units").alias("units"), F.min("sale_date").alias("first"), F.max("sale_date").alias("last")
    )
    totals = weekly.groupBy("week").agg(F.sum("units").alias("all_units"))  # one row per calendar week
    shares = weekly.join(F.broadcast(totals), "week").withColumn("share", F.coalesce(F.col("units") / F.nullif("all_units", F.lit(0)), F.lit(0.0)))
    start, end = monday(F.date_add(F.min("first"), 6)), F.date_sub(monday(F.date_add(F.max("last"), 1)), 7)
    spans = shares.groupBy(*series).agg(
        start.alias("start"), end.alias("end"), F.map_from_entries(F.collect_list(F.struct("week", F.struct("units", "share")))).alias("sold")
    ).where("start <= end")
    weeks = spans.withColumn("weeks", F.sequence("start", "end", F.expr("INTERVAL 7 DAYS")))
    of_week = lambda what: F.transform("weeks", lambda week: F.coalesce(F.try_element_at("sold", week)[what].cast("double"), F.lit(0.0)))
    filled = weeks.select(*series, "weeks", of_week("units").alias("units"), of_week("share").alias("share"))
    cut = filled.withColumn("starts", _starts(F.col("share")))
    cut = cut.select(*series, "weeks", "units", "share", "starts", F.posexplode("starts").alias("place", "from"))
    length = F.coalesce(F.get("starts", F.col("place") + 1), F.size("weeks")) - F.col("from")
    mean = lambda what: F.aggregate(F.slice(what, F.col("from") + 1, length), F.lit(0.0), lambda total, x: total + x) / length
    return cut.select(
        *series, F.get("weeks", F.col("from")).alias("start_date"), length.alias("weeks"),
        mean("units").alias("mean_units"), mean("share").alias("mean_share"),
    )
