"""Stock per series, followed through a stream of sales and deliveries, with an alert when it runs out."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stockcast.schemas import SERIES_KEYS

MOVEMENT_SCHEMA = "store_id string, product_id string, moved_on date, units long"
ALERT_SCHEMA = "store_id string, product_id string, stockout_date date, restored_date date, lowest_stock long"
#: Units in stock, the latest date with movements, and the first date and lowest stock of the time out of stock.
STATE_SCHEMA = "stock long, day date, since date, lowest long"


def _end_of_day(stock: int, day: date, since: date | None, lowest: int | None) -> tuple[date | None, int | None, tuple | None]:
    """What a complete date changes: the time out of stock, and the alert to raise, if any."""
    if stock < 0:
        since, lowest = since or day, min(stock, lowest if lowest is not None else stock)
        return since, lowest, (since, None, lowest)
    return None, None, (since, day, lowest) if since else None


def _follow(key: tuple[str, str], batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Book a series' movements; a date is judged once a later movement or the clock shows that it is complete."""
    alerts = []
    stock, day, since, lowest = state.get if state.exists else (None, None, None, None)
    if state.hasTimedOut:
        since, lowest, alert = _end_of_day(stock, day, since, lowest)
        alerts.append(alert)
        state.update((stock, None, since, lowest))
    else:
        rows = pd.concat(batches)
        if stock is None:
            stock = rows["units_on_hand"].iloc[0]
            if pd.isna(stock):
                return  # unknown stock, or a row that only tells the time
        for now, units in rows.groupby("moved_on")["units"].sum().items():
            if day is not None and now > day:
                since, lowest, alert = _end_of_day(stock, day, since, lowest)
                alerts.append(alert)
            stock, day = int(stock + units), now
        state.update((stock, day, since, lowest))
        # The clock reaches a date once a later one is seen anywhere; no more of its movements come then.
        state.setTimeoutTimestamp(max(int(pd.Timestamp(day).timestamp() * 1000) - 1, state.getCurrentWatermarkMs() + 1))
    found = [(*key, *alert) for alert in alerts if alert]
    yield pd.DataFrame(found, columns=["store_id", "product_id", "stockout_date", "restored_date", "lowest_stock"])


def stream_stock_alerts(
    spark: SparkSession, movements: str, stock: DataFrame, alerts: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Follow a Parquet folder of movements, which arrive in date order, and append alerts to the folder ``alerts``.

    Series start with ``units_on_hand`` of ``stock``; those without known stock take no part. Each series keeps four
    values between batches. Only stock at the end of a date with movements counts, and a date ends when a later one
    arrives from any series; a row without ids but with a date says that all before it is complete. An alert is
    appended when stock runs out, falls further, or is restored, and :func:`stock_alerts` shows each as it stands.
    """
    arrived = spark.readStream.schema(MOVEMENT_SCHEMA).parquet(movements)
    known = stock.where("units_on_hand is not null").select(*SERIES_KEYS, "units_on_hand").dropDuplicates(list(SERIES_KEYS))
    # Spark drops what is not after the clock, so that stays a day behind: a date may go on in the next batch.
    timed = arrived.withColumn("clock", F.col("moved_on").cast("timestamp")).withWatermark("clock", "1 day")
    # No filter here: Spark would apply it before it reads the clock, which every row moves on.
    found = timed.join(known, list(SERIES_KEYS), "left").groupBy(*SERIES_KEYS).applyInPandasWithState(
        _follow, ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = found.writeStream.format("parquet").outputMode("append").option("path", alerts).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def stock_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """One row per series and time out of stock: its first date, its end if it has one, and its lowest stock."""
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts).groupBy(*SERIES_KEYS, "stockout_date").agg(
        F.max("restored_date").alias("restored_date"), F.min("lowest_stock").alias("lowest_stock")
    )
