import datetime
import random

import numpy as np
import pytest
from stockcast.operators.split import (
    EmptySplitError,
    cutoff_value,
    checked_cutoff,
    holdout_metrics,
    split_at_cutoff,
    split_sizes,
    temporal_cutoff,
    temporal_cutoff_approx,
)


def dated(spark, dates):
    return spark.createDataFrame([(d,) for d in dates], "sale_date date")


def brute_cutoff(dates, q=0.8):
    ordered = sorted(dates)
    for d in sorted(set(ordered)):
        if sum(x <= d for x in ordered) >= q * len(ordered):
            return d


def test_exact_cutoff_matches_brute_force(spark):
    rng = random.Random(1)
    base = datetime.date(2023, 1, 1)
    for n in (1, 2, 5, 10, 97, 1000):
        dates = [base + datetime.timedelta(days=rng.randrange(60)) for _ in range(n)]
        row = temporal_cutoff(dated(spark, dates)).first()
        assert row.cutoff_date == brute_cutoff(dates) and row.rows == n


def test_cutoff_ties_go_to_train(spark):
    base = datetime.date(2023, 1, 1)
    dates = [base] * 8 + [base + datetime.timedelta(days=1)] * 2
    df = dated(spark, dates)
    cutoff = cutoff_value(temporal_cutoff(df))
    assert cutoff == base
    sizes = {r.split: r.rows for r in split_sizes(df, cutoff).collect()}
    assert sizes == {"train": 8, "test": 2}


def test_empty_input_fails_clearly(spark):
    with pytest.raises(EmptySplitError):
        cutoff_value(temporal_cutoff(dated(spark, [])))


def test_one_date_gives_an_empty_test_split(spark):
    df = dated(spark, [datetime.date(2023, 1, 1)] * 5)
    sizes = {r.split: r.rows for r in split_sizes(df, cutoff_value(temporal_cutoff(df))).collect()}
    assert sizes == {"train": 5, "test": 0}


def test_approximate_cutoff_rank_error(spark):
    rng = random.Random(3)
    base = datetime.date(2023, 1, 1)
    dates = [base + datetime.timedelta(days=rng.randrange(700)) for _ in range(50_000)]
    d = temporal_cutoff_approx(dated(spark, dates)).first().cutoff_date
    n = len(dates)
    assert sum(x < d for x in dates) / n <= 0.801
    assert sum(x <= d for x in dates) / n >= 0.799


def planted(spark, n_series=20, days=365, noise=0.5, seed=11):
    """Units = series level + weekday effect + small noise, with lags as features."""
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(n_series):
        level = 10 + 3 * s
        for d in range(days):
            date = datetime.date(2023, 1, 1) + datetime.timedelta(days=d)
            dow = (date.isoweekday() % 7) + 1
            units = level + (8 if dow in (1, 7) else 0)
            target = level + (8 if (dow % 7) + 1 in (1, 7) else 0) + rng.normal(0, noise)
            rows.append((date, f"T{s}", "P1", float(10 + s), 0, float(units), float(level), float(level), dow, date.month, float(target)))
    schema = ("sale_date date, store_id string, product_id string, unit_price double, on_promo int, "
              "lag_1 double, lag_7 double, moving_avg_7 double, day_of_week int, month int, target double")
    return spark.createDataFrame(rows, schema)


def test_one_plan_split_matches_the_two_step_split(spark):
    rng = random.Random(9)
    base = datetime.date(2023, 1, 1)
    for n in (1, 3, 10, 500):
        dates = [base + datetime.timedelta(days=rng.randrange(40)) for _ in range(n)]
        df = dated(spark, dates)
        cutoff = cutoff_value(temporal_cutoff(df))
        two_step = sorted(tuple(r) for r in split_sizes(df, cutoff).collect())
        one_plan = sorted(tuple(r) for r in split_at_cutoff(df).collect())
        assert one_plan == two_step


def test_one_plan_split_fails_on_empty_input(spark):
    with pytest.raises(Exception, match="no labelled rows"):
        split_at_cutoff(dated(spark, [])).collect()


def test_checked_cutoff_is_lazy_and_fails_on_empty_input(spark):
    row = checked_cutoff(dated(spark, [datetime.date(2023, 1, 2)] * 3)).first()
    assert (row.cutoff_date, row.rows) == (datetime.date(2023, 1, 2), 3)
    with pytest.raises(Exception, match="no labelled rows"):
        checked_cutoff(dated(spark, [])).collect()


def test_holdout_metrics_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = datetime.date(2023, 1, 1)
    rows = [(base + datetime.timedelta(days=int(d)), float(y), float(y + e))
            for d, y, e in zip(rng.integers(0, 50, 2000), rng.integers(0, 30, 2000), rng.normal(0, 2, 2000))]
    df = spark.createDataFrame(rows, "sale_date date, target double, p double")
    got = holdout_metrics(df, prediction="p").first()
    cutoff = brute_cutoff([r[0] for r in rows])
    test = np.array([(y, p) for d, y, p in rows if d > cutoff])
    e = test[:, 1] - test[:, 0]
    y = test[:, 0]
    assert got.rows == len(test)
    assert got.rmse == pytest.approx(np.sqrt((e**2).mean()), rel=1e-12)
    assert got.mae == pytest.approx(np.abs(e).mean(), rel=1e-12)
    assert got.r2 == pytest.approx(1 - (e**2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-9)


def test_holdout_metrics_fail_on_an_empty_test_split(spark):
    df = spark.createDataFrame([(datetime.date(2023, 1, 1), 1.0, 2.0)] * 4, "sale_date date, target double, p double")
    with pytest.raises(Exception, match="test split is empty"):
        holdout_metrics(df, prediction="p").collect()
