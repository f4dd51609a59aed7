import datetime

import pytest
from pyspark.sql import functions as F

from stockcast.functions.dates import parse_iso_date
from stockcast.operators.cleaning import (
    MISSING_CATEGORY,
    MalformedDateError,
    add_audit_columns,
    check_dates,
    clean_sales,
    cleaning_counts,
    refine_lenient,
)
from stockcast.schemas import LANDING_SCHEMA


def landing_rows(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


RAW = [
    ("2024-02-28", "T31", "P90", 12, 1.5, 1, "garden", 17.0, "a.csv"),
    ("2024-02-29", "T31", "P90", -1, 1.5, 0, None, -1.5, "a.csv"),
    ("2024-03-01", "T32", "P90", 0, None, 0, None, None, "b.csv"),
    ("2024-03-02", "T32", "P91", 7, 3.0, None, "tools", 21.0, "b.csv"),
]


def test_strict_cleaning_types_date_fills_category_and_drops_negatives(spark):
    silver = clean_sales(landing_rows(spark, RAW))
    assert dict(silver.dtypes)["sale_date"] == "date"
    first, second, third = silver.orderBy("sale_date").collect()
    assert (first.sale_date, first.units, first.category) == (datetime.date(2024, 2, 28), 12, "garden")
    assert tuple(second) == (datetime.date(2024, 3, 1), "T32", "P90", 0, None, 0, MISSING_CATEGORY, None, "b.csv")
    assert (third.product_id, third.on_promo, third.revenue) == ("P91", None, 21.0)


def test_null_units_dropped_and_text_kept_as_is(spark):
    rows = RAW + [
        ("2023-01-05", "T1", "P1", None, 1.0, 0, "x", 1.0, "e3.csv"),
        ("2023-01-05", "T1", "P1", 1, 1.0, 0, "", 1.0, "e3.csv"),
        ("2023-01-05", "T1", "P1", 1, 1.0, 0, " toys", 1.0, "e3.csv"),
    ]
    out = clean_sales(landing_rows(spark, rows)).collect()
    assert all(r.units is not None and r.units >= 0 for r in out)
    assert {r.category for r in out} >= {"", " toys"}


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2023-01-05", datetime.date(2023, 1, 5)),
        ("2023-01-05 ", datetime.date(2023, 1, 5)),
        ("\t2024-02-29\n", datetime.date(2024, 2, 29)),
        ("2023-02-30", None),
        ("2023-02-29", None),
        ("01/02/2023", None),
        ("2023-1-05", None),
        ("2023-01-5 ", None),
        ("2023-01-05T", None),
        ("2023-01-05T00:00", None),
        ("", None),
        (None, None),
    ],
)
def test_date_validity(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_iso_date("s")).first()[0] == expected


def test_strict_cleaning_fails_on_malformed_date_before_writing(spark, scratch):
    rows = RAW + [("01/02/2023", "T1", "P1", 1, 1.0, 0, "x", 1.0, "e3.csv")]
    bronze = landing_rows(spark, rows)
    with pytest.raises(MalformedDateError):
        check_dates(bronze)
    with pytest.raises(Exception):
        clean_sales(bronze).collect()


def test_strict_cleaning_keeps_null_date(spark):
    rows = RAW + [(None, "T1", "P1", 1, 1.0, 0, "x", 1.0, "e3.csv")]
    bronze = landing_rows(spark, rows)
    check_dates(bronze)
    out = clean_sales(bronze).collect()
    assert sum(r.sale_date is None for r in out) == 1


def test_lenient_cleaning_quarantines_bad_dates_with_reason(spark):
    rows = RAW + [
        ("01/02/2023", "T1", "P1", 1, 1.0, 0, "x", 1.0, "e3.csv"),
        ("2023-02-30", "T1", "P1", -1, 1.0, 0, "x", 1.0, "e3.csv"),
        (None, "T1", "P1", 1, 1.0, 0, "x", 1.0, "e3.csv"),
        ("2023-01-09 ", "T1", "P1", 2, 1.0, 0, "x", 1.0, "e3.csv"),
    ]
    bronze = landing_rows(spark, rows)
    silver, bad = refine_lenient(bronze)
    reasons = sorted(((r.sale_date, r.reason) for r in bad.collect()), key=str)
    expected = [("01/02/2023", "date_malformed"), ("2023-02-30", "date_malformed"), (None, "date_missing")]
    assert reasons == sorted(expected, key=str)
    assert datetime.date(2023, 1, 9) in {r.sale_date for r in silver.collect()}
    counts = cleaning_counts(bronze).first()
    assert counts.rows_in == counts.rows_bad_date + counts.rows_bad_units + counts.rows_out
    assert (counts.rows_bad_date, counts.rows_bad_units, counts.rows_out) == (3, 1, 4)
    assert silver.count() == counts.rows_out


def test_repeated_rows_stay(spark):
    bronze = landing_rows(spark, RAW + RAW)
    silver, _ = refine_lenient(bronze)
    assert silver.count() == 6


def test_audit_columns(spark):
    at = datetime.datetime(2025, 1, 1, 2, 0)
    out = add_audit_columns(landing_rows(spark, RAW), source="extract_file", at=at).collect()
    assert {r.ingested_at for r in out} == {at}
    assert [r.source_file for r in out] == [r.extract_file for r in out]
    stamped = add_audit_columns(landing_rows(spark, RAW), source="landing.csv")
    assert {r.source_file for r in stamped.collect()} == {"landing.csv"}
    assert stamped.select(F.countDistinct("ingested_at")).first()[0] == 1
