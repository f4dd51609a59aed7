"""Bronze audit columns and silver cleaning.

Cleaning types the sales date, labels rows with no category and drops rows
whose units are missing or negative (zero stays: a day with no sale is data).
Nothing is trimmed, case-folded or de-duplicated. The strict variant fails
the run on any malformed date; the lenient variant sets such rows aside in a
quarantine output with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.dates import date_problem, parse_iso_date

# Label given to rows that arrive with no category.
MISSING_CATEGORY = "Sin Categoria"


class MalformedDateError(ValueError):
    """Raised when strict cleaning meets a sales date that is not ``yyyy-MM-dd``."""


def add_audit_columns(df: DataFrame, source=None, at=None) -> DataFrame:
    """Stamp rows with ``ingested_at`` and ``source_file``.

    ``at`` is a timestamp column or value; by default the query's start time,
    one value for every row of the run. ``source`` is the name of a column
    holding the delivering file's name, a Column, or a literal file name; by
    default the name of the file Spark read the row from.
    """
    if at is None:
        at_col = F.current_timestamp()
    elif isinstance(at, Column):
        at_col = at
    else:
        at_col = F.lit(at).cast("timestamp")
    if source is None:
        source_col = F.col("_metadata.file_name")
    elif isinstance(source, Column):
        source_col = source
    elif source in df.columns:
        source_col = F.col(source)
    else:
        source_col = F.lit(source)
    return df.withColumns({"ingested_at": at_col, "source_file": source_col.cast("string")})


def fill_category(df: DataFrame, col: str = "category", value: str = MISSING_CATEGORY) -> DataFrame:
    """Replace a NULL category with ``value``; empty or oddly cased text stays."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def keep_non_negative(df: DataFrame, col: str = "units") -> DataFrame:
    """Keep rows whose value is zero or more; negative and NULL values go."""
    return df.where(F.col(col) >= 0)


def parse_dates(df: DataFrame, col: str = "sale_date", on_error: str = "raise") -> DataFrame:
    """Turn a text date column into a date.

    A NULL stays NULL. With ``on_error="raise"`` a malformed date fails the
    query; with ``on_error="null"`` it becomes NULL.
    """
    parsed = parse_iso_date(col)
    if on_error == "raise":
        parsed = F.when(
            F.col(col).isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("malformed sales date: "), F.col(col))).cast("date"),
        ).otherwise(parsed)
    elif on_error != "null":
        raise ValueError("on_error must be 'raise' or 'null'")
    return df.withColumn(col, parsed)


def clean_sales(df: DataFrame, on_error: str = "raise") -> DataFrame:
    """Silver cleaning: typed date, filled category, non-negative units."""
    return keep_non_negative(fill_category(parse_dates(df, on_error=on_error)))


def malformed_dates(bronze: DataFrame, col: str = "sale_date") -> DataFrame:
    """Rows whose date text is present but not a valid ``yyyy-MM-dd`` date."""
    return bronze.where(F.col(col).isNotNull() & parse_iso_date(col).isNull())


def check_dates(bronze: DataFrame, col: str = "sale_date") -> None:
    """Fail with :class:`MalformedDateError` if any date text is malformed.

    Runs before anything is written, so a failed run leaves earlier output as
    it was. The scan stops at the first malformed row it finds.
    """
    bad = malformed_dates(bronze, col).select(col).limit(1).collect()
    if bad:
        raise MalformedDateError(f"malformed sales date {bad[0][0]!r}; nothing was written")


def quarantine_dates(bronze: DataFrame, col: str = "sale_date") -> DataFrame:
    """Bronze rows with a missing or malformed date, unchanged, plus ``reason``."""
    reason = date_problem(col)
    return bronze.withColumn("reason", reason).where(F.col("reason").isNotNull())


def refine_lenient(bronze: DataFrame, col: str = "sale_date") -> tuple[DataFrame, DataFrame]:
    """Clean bronze into (silver, quarantine) without failing on bad dates.

    Rows with a missing or malformed date go to the quarantine; of the rest,
    rows with missing or negative units are dropped.
    """
    parsed = parse_iso_date(col)
    silver = (
        bronze.withColumn(col, parsed)
        .where(F.col(col).isNotNull())
        .transform(fill_category)
        .transform(keep_non_negative)
    )
    return silver, quarantine_dates(bronze, col)


def cleaning_counts(bronze: DataFrame, col: str = "sale_date", units: str = "units") -> DataFrame:
    """Rows into and out of lenient cleaning, with the reasons rows went.

    One pass: ``rows_in = rows_bad_date + rows_bad_units + rows_out``.
    """
    good_date = parse_iso_date(col).isNotNull()
    good_units = F.col(units) >= 0
    return bronze.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~good_date).alias("rows_bad_date"),
        F.count_if(good_date & ~F.coalesce(good_units, F.lit(False))).alias("rows_bad_units"),
        F.count_if(good_date & F.coalesce(good_units, F.lit(False))).alias("rows_out"),
    )


def latest_deliveries(
    silver: DataFrame, sale: tuple[str, ...] = ("sale_date", "store_id", "product_id"), prefer: tuple[Column, ...] = ()
) -> DataFrame:
    """One row per sale: of its latest extract, the row with most units, then with the greatest ``prefer`` values.

    Rows are dealt by sale first: few sales repeat, and to look for them in each input file would sort whole files
    in memory, which hold far more rows than a task of the shuffle.
    """
    others = [c for c in silver.columns if c not in (*sale, "extract_file", "units")]
    first = [value.alias(f"_prefer{i}") for i, value in enumerate(prefer)]
    latest = silver.repartition(*sale).groupBy(*sale).agg(F.max(F.struct("extract_file", "units", *first, *others)).alias("row"))
    return latest.select(*sale, "row.*").select(silver.columns)


def smaller_first(text: Column) -> Column:
    """A text whose greatest value is that of the smallest ``text`` in byte order."""
    return F.concat(F.translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))
