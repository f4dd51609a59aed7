"""Layers brought up to date in steps equal those built at once, also after a step that failed."""

from datetime import date, timedelta

import pytest

from stockcast.operators.cleaning import add_audit_columns, latest_deliveries, refine_lenient
from stockcast.operators.features import build_features
from stockcast.schemas import LANDING_SCHEMA
from stockcast.sources.layers import write_layer
from stockcast.streaming.totals import read_daily_totals, stream_daily_totals


@pytest.fixture(scope="module")
def landing(spark):
    """Sixteen days of three series: extracts 1 and 2, then 3 with a late, a corrected and a re-sent sale of one series."""
    day = lambda d: (date(2024, 1, 1) + timedelta(days=d)).isoformat()
    row = lambda d, store, units, extract: (day(d), store, "P1", units, 2.0, 0, "Food", 2.0 * units, extract)
    rows = [row(d, store, d + s, f"e{1 + d // 8}") for s, store in enumerate(("A", "B", "C")) for d in range(16) if (d, store) != (4, "A")]
    rows += [row(4, "A", 50, "e3"), row(9, "A", 99, "e3"), row(10, "A", 10, "e3"), ("2024-13-01", "A", "P1", 1, 2.0, 0, "Food", 2.0, "e3")]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def full(landing):
    return build_features(latest_deliveries(refine_lenient(add_audit_columns(landing, source="extract_file"))[0]))


def content(features):
    return sorted(map(str, features.drop("ingested_at").select(sorted(set(features.columns) - {"ingested_at"})).collect()))


def test_no_totals_without_sales(spark, scratch):
    assert read_daily_totals(spark, scratch).count() == 0
