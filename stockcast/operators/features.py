"""Gold features for next-day demand: lags, moving average and calendar parts.

Offsets count rows, not days: ``lag_7`` is the seventh earlier observation of
the series, whatever gaps lie between. A series is one store and product,
ordered by sales date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.schemas import SERIES_KEYS

# Rows of one series on the same date are ordered by their own values, so a
# recomputed partition (after a lost executor, or in a second branch of a
# plan) puts tied rows in the same order every time. Only rows equal in all
# of these columns stay interchangeable, and those give identical results.
TIEBREAK = ("extract_file", "units", "unit_price", "on_promo", "revenue", "category")


def series_order(df: DataFrame, order: str = "sale_date", tiebreak: Sequence[str] = TIEBREAK) -> list:
    """Sort columns of a series: the date, then the tie-breaking columns present in ``df``."""
    return [order, *[c for c in tiebreak if c in df.columns and c != order]]


def series_window(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "sale_date",
    tiebreak: Sequence[str] = TIEBREAK,
):
    """Rows of one series in date order, ties broken deterministically."""
    return Window.partitionBy(*keys).orderBy(*series_order(df, order, tiebreak))


def weekend_flag(df: DataFrame, date: str = "sale_date", name: str = "is_weekend") -> DataFrame:
    """1 on Saturday and Sunday, else 0."""
    return df.withColumn(name, F.dayofweek(date).isin(1, 7).cast("int"))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL or NaN in any column, or in ``subset``."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def series_features(
    silver: DataFrame,
    value: str = "units",
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "sale_date",
) -> DataFrame:
    """All silver rows with ``lag_1``, ``lag_7``, ``moving_avg_7``, ``day_of_week``, ``month``.

    All window columns share one window specification, so Spark shuffles the
    rows once by series and sorts each series once.
    """
    w = series_window(silver, keys, order)
    return silver.withColumns(
        {
            "lag_1": F.lag(value, 1).over(w),
            "lag_7": F.lag(value, 7).over(w),
            "moving_avg_7": F.avg(value).over(w.rowsBetween(-6, Window.currentRow)),
            "day_of_week": F.dayofweek(order),
            "month": F.month(order),
        }
    )


def build_features(
    silver: DataFrame,
    value: str = "units",
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "sale_date",
) -> DataFrame:
    """The :func:`series_features` without rows that have NULL or NaN in any column.

    That removes every series' first seven rows.
    """
    return drop_incomplete(series_features(silver, value, keys, order))


def next_day_target(
    features: DataFrame,
    value: str = "units",
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "sale_date",
    name: str = "target",
    horizon: int = 1,
) -> DataFrame:
    """The value ``horizon`` feature rows later in the series, as a nullable double."""
    return features.withColumn(
        name, F.lead(value, horizon).over(series_window(features, keys, order)).cast("double")
    )


def labelled_rows(features: DataFrame, **kwargs) -> DataFrame:
    """Feature rows that have a next-day target."""
    name = kwargs.get("name", "target")
    return next_day_target(features, **kwargs).where(F.col(name).isNotNull())


def last_rows_per_series(
    df: DataFrame,
    n: int = 28,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "sale_date",
    rank_name: str | None = None,
) -> DataFrame:
    """Each series' ``n`` latest rows by ``order`` (all of them if it has fewer).

    ``rank_name`` keeps each row's place from the latest (1) as a column that
    tells apart rows of one series and date.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in series_order(df, order)])
    ranked = df.withColumn(rank_name or "_rank", F.row_number().over(w))
    kept = ranked.where(F.col(rank_name or "_rank") <= n)
    return kept if rank_name else kept.drop("_rank")


def add_revenue(df: DataFrame, units: str = "units", price: str = "unit_price") -> DataFrame:
    """Keep an existing ``revenue`` column, else derive it as units times price."""
    if "revenue" in df.columns:
        return df
    return df.withColumn("revenue", F.col(units) * F.col(price))
