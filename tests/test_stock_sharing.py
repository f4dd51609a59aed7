"""Transfers, purchase plans and slow-mover forecasts against plain Python versions, on rows made up for the tests."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from stockcast.operators.slow_movers import forecast_slow_movers
from stockcast.operators.transfers import plan_transfers, purchase_plan, stock_balances

START = date(2025, 1, 1)


def plain_transfers(balances):
    """Hand units over one store at a time."""
    products = defaultdict(lambda: ([], []))
    for store, product, held, balance in balances:
        if balance is not None and balance < 0:
            products[product][1].append([balance, store])
        elif balance and held > 0:
            products[product][0].append([-min(balance, held), store])
    moved = []
    for product, (givers, takers) in products.items():
        givers, takers = sorted(givers), sorted(takers)
        while givers and takers:
            units = min(-givers[0][0], -takers[0][0])
            moved.append((product, givers[0][1], takers[0][1], units))
            for side in (givers, takers):
                side[0][0] += units
                if not side[0][0]:
                    side.pop(0)
    return sorted(moved)


@pytest.fixture(scope="module")
def balances(spark):
    """Ties, stores with as much to spare as others lack, unknown stock, a NaN forecast and repeated rows."""
    draw = random.Random(4)
    series = [(f"S{s:02}", f"P{p}") for s in range(14) for p in range(6)]
    forecast = [(START + timedelta(days=d), *k, draw.choice([0.0, 1.5, 2.0, None, -3.0])) for k in series for d in range(4)]
    forecast.append((START, "S00", "P0", math.nan))
    stock = [(*k, draw.choice([None, -1, 0, 3, 9, 20]), 1) for k in series if k != ("S01", "P1")] + [("S99", "P1", 7, 1)]
    lines = [(f"L{i}", *draw.choice(series), draw.choice([None, date(2024, 12, 1), START, date(2025, 3, 1)]), draw.choice([None, 0, 5])) for i in range(60)]
    tables = (
        (forecast, "forecast_date date, store_id string, product_id string, expected_demand double"),
        (stock, "store_id string, product_id string, units_on_hand int, lead_time_days int"),
        (lines, "order_line string, store_id string, product_id string, due_date date, units int"),
    )
    return stock_balances(*(spark.createDataFrame(rows + rows[:20], schema) for rows, schema in tables)).persist()


def test_transfers_equal_handing_over_one_by_one(balances):
    rows = balances.select("store_id", "product_id", "units_on_hand", "balance").collect()
    found = sorted(tuple(r) for r in plan_transfers(balances).collect())
    assert found == plain_transfers(rows) and len(found) > 20
    assert plan_transfers(balances.limit(0)).count() == 0


def test_balances_count_known_stock_due_deliveries_and_whole_units(spark):
    forecast = spark.createDataFrame([(START, "A", "P", 0.1)] * 1 + [(START + timedelta(days=1), "A", "P", 0.2)], "forecast_date date, store_id string, product_id string, expected_demand double")
    stock = spark.createDataFrame([("A", "P", 4, 1), ("B", "P", None, 1)], "store_id string, product_id string, units_on_hand int, lead_time_days int")
    lines = spark.createDataFrame([("1", "A", "P", START, 5), ("2", "A", "P", date(2025, 1, 3), 50)], "order_line string, store_id string, product_id string, due_date date, units int")
    found = {r.store_id: (r.need, r.incoming_units, r.balance) for r in stock_balances(forecast, stock, lines).collect()}
    assert found == {"A": (1, 5, 8), "B": (0, 0, None)}


def test_orders_only_cover_what_transfers_leave_open(balances):
    moved = plan_transfers(balances)
    plan = purchase_plan(balances, moved).collect()
    assert len(plan) == balances.count()
    assert sum(r.transfer_in for r in plan) == sum(r.transfer_out for r in plan) == sum(r.units for r in moved.collect())
    assert not any(r.transfer_in and r.transfer_out for r in plan)
    open_balance = {(r.store_id, r.product_id): r.balance for r in balances.collect()}
    for r in plan:
        balance = open_balance[r.store_id, r.product_id]
        assert r.order_units == (None if balance is None else max(0, -balance - r.transfer_in))


def test_slow_movers_equal_smoothing_day_by_day(spark):
    draw = random.Random(9)
    sales = [(START + timedelta(days=d), f"S{s}", " P1" if d % 2 else "P1", draw.choice([0] * (s + 1) + [1, 4])) for s in range(8) for d in range(60) if draw.random() < 0.6]
    sales += [(START, "S8", "P1", 0), (START + timedelta(days=3), "S9", "P1", 5), (START + timedelta(days=3), "S9", "P1", 2)]
    found = {r.store_id: tuple(r)[2:] for r in forecast_slow_movers(spark.createDataFrame(sales, "sale_date date, store_id string, product_id string, units int")).collect()}
    end, wanted = max(s[0] for s in sales), {}
    for store in {s[1] for s in sales}:
        daily = defaultdict(int)
        for day, _, _, units in (s for s in sales if s[1] == store):
            daily[day] += units
        days = (end - min(daily)).days + 1
        if 2 * sum(u > 0 for u in daily.values()) >= days:
            continue
        likely = size = None
        for d in range(days):
            units = daily.get(min(daily) + timedelta(days=d), 0)
            if likely is None:
                likely, size = (1.0, float(units)) if units else (None, None)
                continue
            likely += 0.1 * ((units > 0) - likely)
            size += 0.1 * (units - size) if units else 0
        wanted[store] = (likely or 0.0, size or 0.0, (likely or 0.0) * (size or 0.0))
    assert found.keys() == wanted.keys() and {"S8", "S9"} <= found.keys()
    for store, values in wanted.items():
        assert found[store] == pytest.approx(values)
