"""Level shifts against all possible splits, reconciled forecasts against a dense solution, and live stock alerts."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from stockcast.operators.level_shifts import demand_level_shifts, segment_starts
from stockcast.operators.reconcile import reconcile_forecasts
from stockcast.streaming.stock import MOVEMENT_SCHEMA, stock_alerts, stream_stock_alerts

MONDAY = date(2024, 1, 1)


@pytest.mark.parametrize("seed", range(12))
def test_splits_cost_as_little_as_any(seed):
    draw = np.random.default_rng(seed)
    n = int(draw.integers(1, 19))
    values = np.repeat(draw.normal(size=5), 4)[:n] * 3 + draw.normal(size=n) * (seed % 3)

    def cost(starts):
        parts = np.split(values, starts[1:])
        price = np.mean(np.diff(values) ** 2) * np.log(n) if n > 1 else 0
        return sum(((p - p.mean()) ** 2).sum() + price for p in parts)

    found = segment_starts(values)
    every = [[0, *cuts] for k in range(n // 4 + 1) for cuts in combinations(range(4, n), k) if min(np.diff([0, *cuts, n])) >= 4] if n >= 8 else [[0]]
    assert found in every
    assert cost(found) == pytest.approx(min(map(cost, every)))


def test_a_planted_shift_is_found_and_levels_cover_all_whole_weeks(spark):
    sales = [(MONDAY + timedelta(days=2 + d), "A", "P1", 2 if d < 140 else 9) for d in range(280)]
    sales += [(MONDAY + timedelta(days=d), "B", "P1", 10) for d in range(285)] + [(MONDAY + timedelta(days=1), "C", "P1", 1)]
    rows = demand_level_shifts(spark.createDataFrame(sales, "sale_date date, store_id string, product_id string, units int")).collect()
    levels = sorted((r.start_date, r.weeks, round(r.mean_units)) for r in rows if r.store_id == "A")
    assert [(w, u) for _, w, u in levels] == [(19, 14), (20, 62)]
    assert levels[0][0] == MONDAY + timedelta(days=7) and levels[1][0] == levels[0][0] + timedelta(weeks=19)
    assert {r.store_id for r in rows} == {"A", "B"}


def test_reconciling_reads_the_sales_once(spark):
    day, read = date(2024, 6, 1), spark.sparkContext.accumulator(0)
    sold = [(day - timedelta(i), f"s{i % 2}", "p", 3) for i in range(500)]
    counted = spark.sparkContext.parallelize(sold, 2).map(lambda row: (read.add(1), row)[1])
    sales = spark.createDataFrame(counted, "sale_date date, store_id string, product_id string, units int")
    forecast = spark.createDataFrame(
        [(day + timedelta(1), s, "p", 4.0) for s in ("s0", "s1")], "forecast_date date, store_id string, product_id string, expected_demand double"
    )
    assert reconcile_forecasts(forecast, sales, most_rounds=1, last_sale=day).count() == 6
    assert read.value == len(sold)


def test_reconciled_forecasts_equal_the_dense_solution(spark):
    draw = np.random.default_rng(2)
    series = [(f"S{s}", f"P{p}") for s in range(5) for p in range(7) if (s + p) % 4]
    start = date(2025, 1, 1)
    forecast = [(start + timedelta(days=d), *k, float(draw.choice([0, 0.2, 3, 30]))) for k in series for d in range(2)]
    sales = [(start - timedelta(days=1 + d), *k, int(draw.integers(0, 4))) for k in series for d in range(400) if k[1] != "P6"]
    rows = reconcile_forecasts(
        spark.createDataFrame(forecast + forecast[:5], "forecast_date date, store_id string, product_id string, expected_demand double"),
        spark.createDataFrame(sales, "sale_date date, store_id string, product_id string, units int"),
    ).collect()
    low = [r for r in rows if r.level == "series"]
    upper = [r for r in rows if r.level != "series"]
    member = np.array([[r.store_id in (None, s.store_id) and r.product_id in (None, s.product_id) for s in low] for r in upper], float)
    known = np.array([r.own_forecast is not None for r in upper])
    assert not known.all() and len(upper) == 5 + 7 + 1
    own, target = np.array([s.own_forecast for s in low]), np.array([r.own_forecast or 0.0 for r in upper])
    best = own.copy()
    for _ in range(3000):
        best = np.maximum(0, best - 0.24 * (best - own + member.T @ (known * (member @ best - target) / member.sum(1))))
    adjusted = np.array([s.adjusted_forecast for s in low])
    assert (best == 0).any()
    assert adjusted == pytest.approx(best, abs=1e-3)
    assert [r.adjusted_forecast for r in upper] == pytest.approx(member @ adjusted)


def test_alerts_wait_for_complete_dates_and_survive_stops(spark, scratch):
    day = lambda d: date(2025, 1, d)
    stock = spark.createDataFrame([("A", "P", 5), ("B", "P", -1), ("C", "P", None)], "store_id string, product_id string, units_on_hand int")
    parts = [
        [("A", "P", day(1), -4), ("B", "P", day(1), 0), ("C", "P", day(1), -9)],
        [("A", "P", day(2), -3)],  # short for now, but the delivery of the same date is still to come
        [("A", "P", day(2), 3), ("A", "P", day(3), -6), ("A", "P", day(4), -1), ("B", "P", day(4), 1)],
        [("A", "P", day(6), 20), ("A", "P", day(7), -90), ("X", "P", day(7), -1), (None, None, day(8), 0)],
    ]
    seen = []
    for rows in parts:
        spark.createDataFrame(rows, MOVEMENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/movements")
        stream_stock_alerts(spark, f"{scratch}/movements", stock, f"{scratch}/alerts", f"{scratch}/checkpoint").awaitTermination()
        seen.append(sorted(tuple(r) for r in stock_alerts(spark, f"{scratch}/alerts").collect()))
    assert not any(alert[2] == day(2) for alerts in seen for alert in alerts)
    assert seen[-1] == [("A", "P", day(3), day(6), -6), ("A", "P", day(7), None, -76), ("B", "P", day(1), day(4), -1)]
