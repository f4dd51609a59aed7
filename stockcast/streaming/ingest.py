"""Streaming versions of the bronze and silver jobs.

Both use file sources and Parquet file sinks with a checkpoint folder. The
sink commits each micro-batch in its metadata log, and the checkpoint
records which input files were taken, so a query stopped at any point and
started again with the same checkpoint neither loses nor repeats a row.
Readers of the output folder see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockcast.operators.cleaning import add_audit_columns, refine_lenient
from stockcast.schemas import BRONZE_SCHEMA, LANDING_SCHEMA
from stockcast.sources.csv import csv_reader_options, restore_empty_text


def _start(df, path: str, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def stream_bronze(
    spark: SparkSession,
    landing: str,
    bronze: str,
    checkpoint: str,
    fmt: str = "csv",
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append landing extracts to bronze as they arrive, with audit columns.

    ``ingested_at`` is the time of the micro-batch that took the row.
    ``source`` names a column holding the delivering file's name; by default
    the name of the file the row was read from. With ``available_now`` the
    query takes everything present and stops; otherwise it keeps polling.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if fmt == "csv":
        reader = reader.options(**csv_reader_options()).option("mode", "FAILFAST")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.format(fmt).load(landing)
    if fmt == "csv":
        raw = restore_empty_text(raw)
    return _start(add_audit_columns(raw, source=source), bronze, checkpoint, available_now, None)


def stream_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Clean bronze into silver and quarantine continuously, as the batch job does.

    Two queries, each with its own checkpoint under ``checkpoint``, read the
    same bronze files: one appends the cleaned rows, one the rows set aside
    for a missing or malformed date.
    """
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    good, bad = refine_lenient(reader.parquet(bronze))
    return [
        _start(good, silver, f"{checkpoint}/silver", available_now, None),
        _start(bad, quarantine, f"{checkpoint}/quarantine", available_now, None),
    ]
