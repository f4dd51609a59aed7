import datetime
import decimal

import pytest

from stockcast.operators.quality import (
    duplicate_sale_keys,
    forecast_quality_report,
    landing_quality_report,
    null_counts,
    series_gap_report,
)
from stockcast.schemas import LANDING_SCHEMA, RISK_SERVING_SCHEMA

RISK = ("forecast_date date, store_id string, product_id string, stockout_probability double, "
        "demand_p50 double, demand_p95 double, expected_stock double")
D = datetime.date(2025, 1, 1)


def served(spark):
    t1, t2 = datetime.datetime(2025, 1, 1, 2), datetime.datetime(2025, 1, 1, 2, 31, 7)
    dec = decimal.Decimal
    rows = [
        (D, "P1", "T1", dec("0.1000"), dec("1.0"), dec("2.0"), dec("5.0"), t1),
        (D, "P1", "T1", dec("0.2000"), None, dec("2.5"), dec("4.0"), t2),
        (D, "P1", "T1", dec("0.2000"), None, dec("2.5"), dec("4.0"), t2),
        (D, "P2", "T1", dec("0.3000"), dec("1.0"), dec("2.0"), dec("3.0"), t1),
    ]
    return spark.createDataFrame(rows, RISK_SERVING_SCHEMA), t1, t2


# Made-up raw sales for the test, with repeated rows and repeated keys.
RAW = [
    ("2023-01-01", "T1", "P1", 1, 1.0, 0, "a", 1.0, "e1"),
    ("2023-01-01", "T1", "P1", 1, 1.0, 0, "a", 1.0, "e1"),
    ("2023-01-01", "T1", "P1", 2, 1.0, 0, "a", 2.0, "e2"),
    ("01/01/2023", "T1", "P1", -1, float("nan"), None, None, None, "e2"),
    (None, "T1", "P1", None, None, 1, "a", float("nan"), "e3"),
    (None, "T1", "P1", None, None, 1, "a", float("nan"), "e3"),
    ("2023-01-02", "T1", "P1 ", 3, 1.0, 0, "", 3.0, "e3"),
]


def test_landing_quality_report_against_brute_force(spark):
    df = spark.createDataFrame(RAW, LANDING_SCHEMA)
    got = {r.rule: r.rows for r in landing_quality_report(df).collect()}
    assert got == {
        "date_missing": 2, "date_malformed": 1, "units_missing": 2, "units_negative": 1,
        "price_missing": 3, "promo_missing": 1, "category_missing": 1, "revenue_missing": 3,
        "repeated_row": 2, "repeated_key": 3,
    }
    assert landing_quality_report(df.limit(0)).count() == 10


def test_null_counts(spark):
    df = spark.createDataFrame(RAW, LANDING_SCHEMA)
    got = {r.column_name: (r.nulls, r.nans) for r in null_counts(df).collect()}
    assert list(got) == list(LANDING_SCHEMA.names)
    assert got["unit_price"] == (2, 1) and got["revenue"] == (1, 2) and got["category"] == (1, 0)


def test_duplicate_sale_keys(spark):
    df = spark.createDataFrame(RAW, LANDING_SCHEMA)
    got = {r.sale_date: (r.rows, r.distinct_units, r.extract_files) for r in duplicate_sale_keys(df).collect()}
    assert got == {"2023-01-01": (3, 2, 2), None: (2, 0, 1)}


def test_forecast_quality_report(spark):
    rows = [(D, "T1", "P1", 1.0), (D, "T1", "P1", 1.0), (D + datetime.timedelta(days=1), "T1", "P1", None),
            (D, "T2", "P1", float("nan")), (D, "T3", "P1", 0.0), (D, "T4", "P1", -2.0)]
    df = spark.createDataFrame(rows, "forecast_date date, store_id string, product_id string, expected_demand double")
    got = {r.check_name: r.value for r in forecast_quality_report(df).collect()}
    assert got == {"rows": 6, "repeated_rows": 1, "demand_null": 1, "demand_nan": 1, "demand_zero": 1,
                   "demand_negative": 1, "keys": 5, "short_series": 4}


def test_series_gap_report(spark):
    days = [1, 2, 2, 5, 6, 10]
    rows = [(datetime.date(2023, 1, d), "T1", "P1", 1) for d in days] + [(datetime.date(2023, 1, 3), "T2", "P1", 1)]
    df = spark.createDataFrame(rows, "sale_date date, store_id string, product_id string, units int")
    got = {r.store_id: r for r in series_gap_report(df).collect()}
    a = got["T1"]
    assert (a.rows, a.distinct_dates, a.missing_days, a.longest_gap_days) == (6, 5, 5, 4)
    assert (got["T2"].rows, got["T2"].missing_days, got["T2"].longest_gap_days) == (1, 0, 0)
