"""Queries on tables with nulls, repeated rows and repeated keys: laws that must hold whatever the data."""

import math

import pytest
from pyspark.sql import functions as F

from stockcast.plans import queries as q


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_cleaning_partitions_every_bronze_row(spark, odd):
    counts = q.cleaning_counts(spark, odd).first()
    assert counts.rows_in == counts.rows_bad_date + counts.rows_bad_units + counts.rows_out
    assert q.date_quarantine(spark, odd).count() == counts.rows_bad_date
    assert q.refine_silver_lenient(spark, odd).count() == counts.rows_out


def test_features_have_no_missing_values_and_labels_drop_one_row_per_series(spark, odd):
    features = q.feature_rows(spark, odd)
    assert features.where(F.col("lag_7").isNull() | F.isnan("unit_price") | F.col("revenue").isNull()).count() == 0
    series = features.select("store_id", "product_id").distinct().count()
    assert q.labelled_training_set(spark, odd).count() == features.count() - series


def test_split_sizes_add_up(spark, odd):
    sizes = {r.split: r.rows for r in q.temporal_split(spark, odd).collect()}
    assert sizes["train"] + sizes["test"] == q.temporal_cutoff(spark, odd).first().rows
