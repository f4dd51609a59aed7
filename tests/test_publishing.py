"""Publishing jobs on small invented sales: repeated and corrected rows, long histories, strict runs."""

import datetime

import pytest

from stockcast.operators.cleaning import latest_deliveries
from stockcast.operators.features import build_features
from stockcast.operators.features import labelled_rows
from stockcast.plans import jobs
from stockcast.schemas import LANDING_SCHEMA

SILVER = (
    "sale_date date, store_id string, product_id string, units int, unit_price double, "
    "on_promo int, category string, revenue double, extract_file string"
)


@pytest.fixture(scope="module")
def sales(spark):
    """Two series; every fifth day is delivered twice, equal or corrected. One sells a million a day."""
    rows = []
    for day in range(40):
        date = datetime.date(2024, 5, 1) + datetime.timedelta(days=day)
        for store, base in (("T1", 5), ("T2", 60_000)):
            row = (date, store, "P1", base + day % 6, 2.0, 0, "tea", 1.0, "a")
            rows += [row] + ([row, (*row[:3], base + 9, *row[4:8], "b")] if day % 5 == 0 else [])
    return spark.createDataFrame(rows, SILVER)


def test_strict_cleaning_replaces_the_layer_and_reports_counts(spark, scratch):
    row = ("2024-03-02", "T1", "P1", 7, 3.0, 0, None, 21.0, "b.csv")
    for rows, counts in (([row] * 3, (3, 3)), ([row, (*row[:3], -1, *row[4:])], (2, 1))):
        spark.createDataFrame(rows, LANDING_SCHEMA).write.mode("overwrite").parquet(f"{scratch}/bronze")
        found = jobs.refine_silver(spark, f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/counts")
        assert tuple(found.first()) == counts
        assert spark.read.parquet(f"{scratch}/silver").count() == counts[1]


def test_archive_rows_gain_revenue_and_reruns_add_nothing(spark, sales, scratch):
    archive = spark.createDataFrame(
        [("2022-07-01 ", "T1", "P1", 3, 2.5, 0, None), (None, "T1", "P1", 1, None, 0, "x"), ("2022-07-02", "T1", "P1", -3, 2.5, 0, "x")],
        "sale_date string, store_id string, product_id string, units int, unit_price double, on_promo int, category string",
    )
    for _ in range(2):
        jobs.backfill_archive(spark, archive, sales, f"{scratch}/history")
    history = spark.read.parquet(f"{scratch}/history")
    assert history.count() == sales.count() + 2
    assert {r.revenue for r in history.where("sale_date < '2023-01-01' or sale_date is null").collect()} == {7.5, None}


def test_latest_delivery_of_each_sale_stays(sales):
    latest = latest_deliveries(sales)
    assert latest.count() == 80 and latest.columns == sales.columns
    assert latest.where("extract_file = 'b'").count() == 16
    assert sorted(map(str, latest_deliveries(latest).collect())) == sorted(map(str, latest.collect()))
