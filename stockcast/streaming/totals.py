"""Sales totals per day, kept right while extracts stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockcast.operators.assortment import known
from stockcast.operators.cleaning import latest_deliveries, refine_lenient
from stockcast.schemas import BRONZE_SCHEMA
from stockcast.sources.versions import VersionedLayer

SALE = ["sale_date", "store_id", "product_id"]


def _take(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Merge new deliveries into the sales of their months, then total those months again."""
    sales, totals = VersionedLayer(spark, f"{root}/sales"), VersionedLayer(spark, f"{root}/totals")
    month = F.concat(F.lit("month-"), F.date_format("sale_date", "yyyy-MM"))
    new = batch.select(*SALE, "extract_file", "units", known("revenue").alias("revenue"), month.alias("part"))
    months = [r.part for r in new.select("part").distinct().collect()]
    before = sales.read(months)
    sales.replace(latest_deliveries(new if before is None else new.unionByName(before)))
    now = sales.read(months)
    if now is not None:
        totals.replace(now.groupBy("part", "sale_date").agg(
            F.count("*").alias("sales"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
        ))


def stream_daily_totals(
    spark: SparkSession, bronze: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Follow a bronze layer and keep each day's sales, units and revenue under ``root``.

    A sale counts once, in its latest version, however late that comes: its month's sales are stored and merged with
    what arrives, so no state grows in memory and no row comes too late. Taking a batch twice changes nothing,
    so a query that is stopped at any point and started again with its checkpoint ends up with the same totals.
    """
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    good, _ = refine_lenient(reader.parquet(bronze))
    writer = good.writeStream.foreachBatch(lambda batch, _: _take(spark, batch, root)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row per day with a clean sale."""
    found = VersionedLayer(spark, f"{root}/totals").read()
    if found is None:
        return spark.createDataFrame([], "sale_date date, sales long, units long, revenue double")
    return found.drop("part")
