"""Data-quality reports over raw sales, forecasts and clean series.

Counts that need "copies after the first" group the whole row first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.dates import parse_iso_date
from stockcast.schemas import SERIES_KEYS

SALE_KEY = ("sale_date", "store_id", "product_id")


def _as_rows(df: DataFrame, names: Sequence[str], label: str, value: str) -> DataFrame:
    """A one-row frame of named counts as (label, value) rows, in ``names`` order."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) as ({label}, {value})").withColumn(
        value, F.col(value).cast("bigint")
    )


def _missing(c: str, is_double: bool):
    col = F.col(c)
    return (col.isNull() | F.isnan(col)) if is_double else col.isNull()


LANDING_RULES = (
    "date_missing",
    "date_malformed",
    "units_missing",
    "units_negative",
    "price_missing",
    "promo_missing",
    "category_missing",
    "revenue_missing",
    "repeated_row",
    "repeated_key",
)


def landing_quality_report(raw: DataFrame) -> DataFrame:
    """Rows breaking each data rule; one row per rule, zeros included.

    Rules are evaluated once per distinct whole row and weighted by its copy
    count. Rows are dealt by sale first, which serves both groupings: few rows
    repeat, so grouping each input file would hold nearly all of it in memory.
    """
    cols = raw.columns
    whole = raw.repartition(*SALE_KEY).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    flags = {
        "date_missing": F.col("sale_date").isNull(),
        "date_malformed": F.col("sale_date").isNotNull() & parse_iso_date("sale_date").isNull(),
        "units_missing": F.col("units").isNull(),
        "units_negative": F.col("units") < 0,
        "price_missing": _missing("unit_price", True),
        "promo_missing": F.col("on_promo").isNull(),
        "category_missing": F.col("category").isNull(),
        "revenue_missing": _missing("revenue", True),
    }
    weighted = {
        name: F.sum(F.when(flag, F.col("copies")).otherwise(0)).alias(name) for name, flag in flags.items()
    }
    per_key = whole.groupBy(*SALE_KEY).agg(
        *weighted.values(),
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    totals = per_key.agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in flags],
        F.coalesce(F.sum(F.col("rows") - F.col("distinct_rows")), F.lit(0)).alias("repeated_row"),
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).alias("repeated_key"),
    )
    return _as_rows(totals, LANDING_RULES, "rule", "rows")


def null_counts(raw: DataFrame) -> DataFrame:
    """NULL and NaN values per column, one row per column in table order; one scan."""
    doubles = {f.name for f in raw.schema.fields if f.dataType.typeName() in ("double", "float")}
    aggs = []
    for c in raw.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        nan = F.count_if(F.isnan(c)) if c in doubles else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"{c}__nans"))
    counts = raw.agg(*aggs)
    entries = ", ".join(f"'{c}', `{c}__nulls`, `{c}__nans`" for c in raw.columns)
    return counts.selectExpr(
        f"stack({len(raw.columns)}, {entries}) as (column_name, nulls, nans)"
    ).select("column_name", F.col("nulls").cast("bigint"), F.col("nans").cast("bigint"))


def duplicate_sale_keys(raw: DataFrame) -> DataFrame:
    """Sales keys held by two or more rows, with how much the copies disagree.

    The key is the exact text of date, store and product; a NULL date is a
    value of its own. Few keys repeat, so distinct values are counted only for
    the rows of those that do. As one struct, a key with NULLs equals itself.
    """
    keyed = raw.select(F.struct(*SALE_KEY).alias("key"), "units", "extract_file")
    repeated = keyed.groupBy("key").count().where("count >= 2").select("key")
    counts = (
        keyed.join(repeated, "key", "left_semi")
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("units").alias("distinct_units"),
            F.count_distinct("extract_file").alias("extract_files"),
        )
    )
    return counts.select("key.*", "rows", "distinct_units", "extract_files")


FORECAST_CHECKS = (
    "rows",
    "repeated_rows",
    "demand_null",
    "demand_nan",
    "demand_zero",
    "demand_negative",
    "keys",
    "short_series",
)


def forecast_quality_report(
    forecast: DataFrame,
    horizon: int = 28,
    date: str = "forecast_date",
    keys: Sequence[str] = SERIES_KEYS,
    value: str = "expected_demand",
) -> DataFrame:
    """One row per check on a forecast before simulation, zeros included."""
    whole = forecast.groupBy(*forecast.columns).agg(F.count(F.lit(1)).alias("copies"))
    v = F.col(value)

    def weighted(flag):
        return F.sum(F.when(flag, F.col("copies")).otherwise(0))

    per_key = whole.groupBy(date, *keys).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        weighted(v.isNull()).alias("demand_null"),
        weighted(F.isnan(v)).alias("demand_nan"),
        weighted(v == 0).alias("demand_zero"),
        weighted(v < 0).alias("demand_negative"),
    )
    measures = ("rows", "distinct_rows", "demand_null", "demand_nan", "demand_zero", "demand_negative")
    per_series = per_key.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in measures], F.count(F.lit(1)).alias("dates")
    )
    totals = per_series.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in measures],
        F.coalesce(F.sum("dates"), F.lit(0)).alias("keys"),
        F.count_if(F.col("dates") < horizon).alias("short_series"),
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
    return _as_rows(totals, FORECAST_CHECKS, "check_name", "value")


def series_gap_report(silver: DataFrame, keys: Sequence[str] = SERIES_KEYS, date: str = "sale_date") -> DataFrame:
    """Per series: rows, first and last date, distinct dates, missing days, longest gap.

    Rows are first counted per series and date (partially aggregated), so the
    window over each series sees at most one row per calendar day.
    """
    per_day = silver.groupBy(*keys, date).agg(F.count(F.lit(1)).alias("n"))
    gap = F.datediff(F.col(date), F.lag(date, 1).over(Window.partitionBy(*keys).orderBy(date)))
    return (
        per_day.withColumn("gap", gap)
        .groupBy(*keys)
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_dates"),
            F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_gap_days"),
        )
        .withColumn(
            "missing_days",
            (F.datediff("last_date", "first_date") + 1 - F.col("distinct_dates")).cast("bigint"),
        )
        .select(*keys, "rows", "first_date", "last_date", "distinct_dates", "missing_days", "longest_gap_days")
    )
