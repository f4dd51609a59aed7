"""Time-based train/test split at one global percentile date.

Labels are made before the split, so a series' last training target may come
from after the cutoff; ties on the cutoff date go to training.
"""

from __future__ import annotations

import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class EmptySplitError(ValueError):
    """Raised when a split that a step needs has no rows."""


def temporal_cutoff(df: DataFrame, date: str = "sale_date", q: float = 0.8) -> DataFrame:
    """The exact ``q``-quantile date: the earliest date d with a share >= q of rows dated <= d.

    Rows are first counted per date, with partial aggregation before the
    shuffle, so the running count runs over one row per calendar day whatever
    the table's size. The share is compared in exact integer arithmetic.
    One output row: ``cutoff_date`` and ``rows``.
    """
    frac = Fraction(q).limit_denominator(1_000_000)
    per_day = df.where(F.col(date).isNotNull()).groupBy(date).agg(F.count(F.lit(1)).alias("n"))
    running = per_day.withColumns(
        {
            "cum": F.sum("n").over(Window.orderBy(date).rowsBetween(Window.unboundedPreceding, 0)),
            "total": F.sum("n").over(Window.partitionBy()),
        }
    )
    reached = F.col("cum") * F.lit(frac.denominator) >= F.col("total") * F.lit(frac.numerator)
    return running.agg(
        F.min(F.when(reached, F.col(date))).alias("cutoff_date"),
        F.coalesce(F.max("total"), F.lit(0)).cast("bigint").alias("rows"),
    )


def split_at_cutoff(df: DataFrame, date: str = "sale_date", q: float = 0.8) -> DataFrame:
    """Train and test sizes at the exact ``q`` cutoff, as one lazy plan.

    Rows are counted per date once (partially aggregated); the cutoff and
    both sizes then come from that one-row-per-day table, so nothing goes
    back to the driver. Two rows, 'train' and 'test', each with the cutoff;
    an empty input fails the query with a clear error.
    """
    frac = Fraction(q).limit_denominator(1_000_000)
    per_day = df.where(F.col(date).isNotNull()).groupBy(date).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy()
    running = per_day.withColumns(
        {
            "cum": F.sum("n").over(Window.orderBy(date).rowsBetween(Window.unboundedPreceding, 0)),
            "total": F.sum("n").over(whole),
        }
    )
    reached = F.col("cum") * F.lit(frac.denominator) >= F.col("total") * F.lit(frac.numerator)
    dated = running.withColumn("cutoff_date", F.min(F.when(reached, F.col(date))).over(whole))
    sizes = dated.agg(
        F.coalesce(F.sum(F.when(F.col(date) <= F.col("cutoff_date"), F.col("n"))), F.lit(0)).alias("train"),
        F.coalesce(F.sum(F.when(F.col(date) > F.col("cutoff_date"), F.col("n"))), F.lit(0)).alias("test"),
        F.max("cutoff_date").alias("cutoff_date"),
        F.count(F.lit(1)).alias("days"),
    )
    checked = sizes.withColumn(
        "cutoff_date",
        F.when(F.col("days") == 0, F.raise_error(F.lit("no labelled rows: cannot place a time cutoff")).cast("date"))
        .otherwise(F.col("cutoff_date")),
    )
    return checked.select(
        F.explode(
            F.array(
                F.struct(F.lit("train").alias("split"), F.col("train").alias("rows")),
                F.struct(F.lit("test").alias("split"), F.col("test").alias("rows")),
            )
        ).alias("s"),
        "cutoff_date",
    ).select("s.split", F.col("s.rows").cast("bigint").alias("rows"), "cutoff_date")


def holdout_metrics(
    df: DataFrame,
    prediction: str,
    label: str = "target",
    date: str = "sale_date",
    q: float = 0.8,
) -> DataFrame:
    """RMSE, MAE, R squared and row count of ``prediction`` on the rows after the exact ``q`` cutoff.

    One plan: errors are summed per date (partially aggregated), the cutoff is
    placed on that one-row-per-day table, and the sums of the later days give
    the metrics. R squared is ``1 - SSE / SST`` with ``SST`` from the sums of
    y and y squared, NULL when every test label is equal. An empty test split
    fails the query with a clear error.
    """
    frac = Fraction(q).limit_denominator(1_000_000)
    e = F.col(prediction) - F.col(label)
    y = F.col(label)
    per_day = df.where(F.col(date).isNotNull()).groupBy(date).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("sse"),
        F.sum(F.abs(e)).alias("sae"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
    )
    whole = Window.partitionBy()
    running = per_day.withColumns(
        {
            "cum": F.sum("n").over(Window.orderBy(date).rowsBetween(Window.unboundedPreceding, 0)),
            "total": F.sum("n").over(whole),
        }
    )
    reached = F.col("cum") * F.lit(frac.denominator) >= F.col("total") * F.lit(frac.numerator)
    later = running.withColumn("_cutoff", F.min(F.when(reached, F.col(date))).over(whole)).where(
        F.col(date) > F.col("_cutoff")
    )
    sums = later.agg(*[F.sum(c).alias(c) for c in ("n", "sse", "sae", "sy", "syy")])
    n = F.coalesce(F.col("n"), F.lit(0))
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    return sums.select(
        F.when(n == 0, F.raise_error(F.lit("the test split is empty: nothing to evaluate")).cast("double"))
        .otherwise(F.sqrt(F.col("sse") / F.col("n")))
        .alias("rmse"),
        (F.col("sae") / F.col("n")).alias("mae"),
        F.when(sst > F.lit(1e-12) * F.col("syy"), F.lit(1.0) - F.col("sse") / sst).alias("r2"),
        n.cast("bigint").alias("rows"),
    )


def temporal_cutoff_approx(
    df: DataFrame, date: str = "sale_date", q: float = 0.8, accuracy: int = 10_000
) -> DataFrame:
    """A ``q``-quantile date from one streaming-sketch pass, rank error at most 1/accuracy.

    One output row: ``cutoff_date`` (a date found in the rows) and the exact ``rows``.
    """
    return df.agg(
        F.date_from_unix_date(
            F.percentile_approx(F.unix_date(F.col(date)), F.lit(q), F.lit(accuracy))
        ).alias("cutoff_date"),
        F.count(F.lit(1)).alias("rows"),
    )


def checked_cutoff(df: DataFrame, date: str = "sale_date", q: float = 0.8) -> DataFrame:
    """:func:`temporal_cutoff` that fails the query with a clear error when there are no rows."""
    out = temporal_cutoff(df, date, q)
    return out.withColumn(
        "cutoff_date",
        F.when(F.col("rows") == 0, F.raise_error(F.lit("no labelled rows: cannot place a time cutoff")).cast("date"))
        .otherwise(F.col("cutoff_date")),
    )


def cutoff_value(cutoff: DataFrame) -> datetime.date:
    """The cutoff date of a one-row cutoff frame; fails clearly when there were no rows."""
    row = cutoff.first()
    if row is None or row["rows"] == 0 or row["cutoff_date"] is None:
        raise EmptySplitError("no labelled rows: cannot place a time cutoff")
    return row["cutoff_date"]


def temporal_split(
    df: DataFrame, cutoff: datetime.date, date: str = "sale_date"
) -> tuple[DataFrame, DataFrame]:
    """(train, test): rows dated on or before ``cutoff``, and rows after it."""
    c = F.lit(cutoff).cast("date")
    return df.where(F.col(date) <= c), df.where(F.col(date) > c)


def split_sizes(df: DataFrame, cutoff: datetime.date, date: str = "sale_date") -> DataFrame:
    """Two rows, 'train' and 'test', with their row counts and the cutoff; one scan."""
    c = F.lit(cutoff).cast("date")
    counts = df.agg(
        F.count_if(F.col(date) <= c).alias("train"),
        F.count_if(F.col(date) > c).alias("test"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("train").alias("split"), F.col("train").alias("rows")),
                F.struct(F.lit("test").alias("split"), F.col("test").alias("rows")),
            )
        ).alias("s")
    ).select("s.split", F.col("s.rows").cast("bigint").alias("rows"), c.alias("cutoff_date"))
