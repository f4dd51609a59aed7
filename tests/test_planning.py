"""Purchase plans, forecasts beyond the history and model comparison on small invented tables."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from stockcast.operators.features import build_features, labelled_rows
from stockcast.operators.replenishment import replenishment_plan

SILVER = "sale_date date, store_id string, product_id string, units int, unit_price double, on_promo int, extract_file string"
NEW_YEAR = date(2025, 1, 1)


def plan_inputs(spark):
    """Five days at four units a day for each store; S5 has a NaN forecast, S6 missing and negative ones."""
    special = {"S5": [4.0, math.nan, 4.0, 4.0, 4.0], "S6": [None, -3.0, 4.0, None, 4.0]}
    forecast = [
        (NEW_YEAR + timedelta(days=day), store, "P1", special.get(store, [4.0] * 5)[day])
        for store in ("S1", "S2", "S3", "S4", "S5", "S6") for day in range(5)
    ]
    stock = [("S1", "P1", 10, 3), ("S2", "P1", 10, None), ("S3", "P1", None, 3), ("S5", "P1", 2, 3), ("S6", "P1", 8, 0), ("S9", "P1", 1, 1)]
    lines = [
        ("L1", "S2", "P1", date(2024, 12, 28), 1),  # overdue, still to come
        ("L2", "S2", "P1", date(2025, 1, 3), 2),
        ("L3", "S2", "P1", date(2025, 1, 6), 50),  # after the forecast
        ("L4", "S2", "P1", None, 50), ("L5", "S2", "P1", NEW_YEAR, None),
        ("L6", "S3", "P1", NEW_YEAR, 7), ("L7", "S9", "P1", NEW_YEAR, 7),
    ]
    tables = (
        (forecast, "forecast_date date, store_id string, product_id string, expected_demand double"),
        (stock, "store_id string, product_id string, units_on_hand int, lead_time_days int"),
        (lines, "order_line string, store_id string, product_id string, due_date date, units int"),
    )
    return [spark.createDataFrame(rows + rows[:9], schema) for rows, schema in tables]


def test_replenishment_without_noise_matches_hand_counts(spark):
    found = {r.store_id: tuple(r)[2:] for r in replenishment_plan(*plan_inputs(spark), volatility=0).collect()}
    third, fourth = date(2025, 1, 3), date(2025, 1, 4)
    assert found == {
        "S1": (10, 0, third, date(2024, 12, 31), 1.0, 10),
        "S2": (10, 3, fourth, None, 1.0, 7),
        "S3": (None, 7, None, None, None, None),
        "S4": (None, 0, None, None, None, None),
        "S5": (2, 0, NEW_YEAR, date(2024, 12, 29), 1.0, None),
        "S6": (8, 0, None, None, 0.0, 0),
    }


def test_replenishment_orders_more_under_noise(spark):
    forecast, stock, deliveries = plan_inputs(spark)
    noisy = {r.store_id: r for r in replenishment_plan(forecast, stock, deliveries).collect()}
    assert 10 <= noisy["S1"].order_units <= 10 + 1 + 0.45 * math.sqrt(5 * 16)
    assert noisy["S6"].stockout_probability == pytest.approx(0.5, abs=0.3)
    assert replenishment_plan(forecast.limit(0), stock, deliveries).count() == 0


def sales(spark, extra=()):
    rows = [
        (date(2024, 1, 1) + timedelta(days=day), store, "P1", base + (day * day) % 7, 2.0 + day % 3, int(day % 4 == 0), "a")
        for store, base, days in (("S1", 5, 120), ("S2", 9, 100), ("S3", 3, 7)) for day in range(days)
    ]
    return spark.createDataFrame(rows + list(extra), SILVER)
