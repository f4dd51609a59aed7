"""Percentiles from stored weekly sketches against exact ones over the sales themselves."""

import bisect
import datetime

import pytest

from stockcast.operators.percentiles import RANK_ERROR, SHARES, demand_percentiles, recent_periods, sketch_weekly_demand
from stockcast.plans import queries as q


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_percentiles_lie_within_the_rank_error(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    units = {}
    for r in q.apply_sales_corrections(spark, folder).select("product_id", "sale_date", "units").collect():
        units.setdefault(r.product_id.strip(), []).append((r.sale_date - datetime.timedelta(r.sale_date.weekday()), r.units))
    last = max(week for rows in units.values() for week, _ in rows)
    weeks = {"4_weeks": 4, "13_weeks": 13, "52_weeks": 52, "all": 10_000}
    expected = {
        (product, period): sorted(u for week, u in rows if (last - week).days < 7 * n)
        for product, rows in units.items() for period, n in weeks.items()
    }
    found = {(r.product_id, r.period): r for r in q.demand_percentiles(spark, folder).collect()}
    assert found.keys() == {key for key, values in expected.items() if values}
    for key, row in found.items():
        values = expected[key]
        assert row.rows == len(values)
        for share, value in zip(SHARES, row[3:]):
            below, upto = bisect.bisect_left(values, value), bisect.bisect_right(values, value)
            spare = RANK_ERROR * len(values) + 1
            assert below - spare <= share * len(values) <= upto + spare, (key, share)


def test_any_period_can_be_asked_for(spark):
    day = datetime.date(2024, 1, 1)  # a Monday
    rows = [("P1", day + datetime.timedelta(n), n) for n in range(21)] + [("P1 ", day, 100), ("P2", None, 1), ("P3", day, None)]
    sketches = sketch_weekly_demand(spark.createDataFrame(rows, "product_id string, sale_date date, units int"))
    second = day + datetime.timedelta(7)
    found = demand_percentiles(sketches, {"second": (second, second), "first": (day, day), "none": (datetime.date(2020, 1, 1), datetime.date(2020, 2, 1))})
    assert {(r.product_id, r.period, r.rows, r.p50, r.p99) for r in found.collect()} == {("P1", "second", 7, 10, 13), ("P1", "first", 8, 3, 100)}


def test_no_sales_have_no_percentiles(spark):
    sketches = sketch_weekly_demand(spark.createDataFrame([], "product_id string, sale_date date, units int"))
    assert demand_percentiles(sketches, recent_periods(sketches)).count() == 0
