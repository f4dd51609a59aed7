"""Parquet lake layers: landing table, bronze, silver and gold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockcast.schemas import LANDING_SCHEMA, SERIES_KEYS


def read_landing(spark: SparkSession, path: str, schema=LANDING_SCHEMA, partitions: int | None = None) -> DataFrame:
    """The raw sales table stored as Parquet, read with its declared column types.

    ``partitions`` spreads the rows by series over so many tasks, for a landing drop of few large files that
    cannot be split. The feature windows then need no shuffle of their own.
    """
    rows = spark.read.schema(schema).parquet(path)
    return rows.repartition(partitions, *SERIES_KEYS) if partitions else rows


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet layer as written by :func:`write_layer`."""
    return spark.read.parquet(path)


def write_layer(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Replace a Parquet layer. ``partition_by`` enables partition pruning for readers."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def sample_layer(spark: SparkSession, path: str, max_files: int = 5) -> DataFrame:
    """The first ``max_files`` Parquet files of a layer, in file-name order.

    A quick exploration sample: only file names are listed on the driver, and
    the chosen files are read by the executors. Fails when the layer has no file.
    """
    files = sorted(spark.read.parquet(path).inputFiles())
    if not files:
        raise FileNotFoundError(f"no Parquet file under {path}")
    return spark.read.parquet(*files[:max_files])
