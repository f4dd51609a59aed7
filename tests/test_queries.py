"""Whole-table queries on the smallest tables: shapes, laws and agreement between outputs."""

import math
import os

import pytest
from pyspark.sql import functions as F

from stockcast.operators.cleaning import MalformedDateError
from stockcast.plans import queries as q

from tests.helpers import rows_of


@pytest.fixture(scope="module")
def tiny(data_dir):
    return f"{data_dir}/sf0.001"


def test_strict_cleaning_fails_on_the_delivered_dates(spark, tiny, scratch):
    from stockcast.plans import jobs

    jobs.ingest_bronze(spark, f"{tiny}/sales_landing.parquet", f"{scratch}/bronze")
    with pytest.raises(MalformedDateError):
        jobs.refine_silver(spark, f"{scratch}/bronze", f"{scratch}/silver")
    assert not __import__("os").path.exists(f"{scratch}/silver")
    failed = q.refine_silver(spark, tiny)
    assert failed.count() == 0
    assert [f.name for f in failed.schema] == [f.name for f in q.refine_silver_lenient(spark, tiny).schema]


def test_bronze_keeps_every_landing_row(spark, tiny):
    bronze = q.ingest_bronze(spark, tiny)
    land = q.landing(spark, tiny)
    assert rows_of(bronze.select(*land.columns).collect()) == rows_of(land.collect())
    assert bronze.select(F.countDistinct("ingested_at")).first()[0] == 1
    assert bronze.where("source_file <> extract_file").count() == 0


def test_silver_and_quarantine_partition_bronze(spark, tiny):
    silver = q.refine_silver_lenient(spark, tiny).count()
    bad = q.date_quarantine(spark, tiny).count()
    counts = q.cleaning_counts(spark, tiny).first()
    assert counts.rows_out == silver and counts.rows_bad_date == bad


def test_stream_silver_equals_batch_silver(spark, tiny):
    streamed = q.stream_silver_refine(spark, tiny).drop("ingested_at")
    batch = q.refine_silver_lenient(spark, tiny).drop("ingested_at")
    assert rows_of(streamed.collect()) == rows_of(batch.collect())


def test_training_report_and_scoring(spark, tiny):
    report = q.train_demand_model(spark, tiny).first()
    assert report.status == "FINISHED" and report.model == "random_forest"
    assert (report.num_trees, report.max_depth, report.seed) == (20, 5, 42)
    assert report.rmse >= report.mae >= 0
    assert abs(sum(report.importances) - 1) < 1e-9 and len(report.importances) == 7
    split = {r.split: r.rows for r in q.temporal_split(spark, tiny).collect()}
    assert (report.n_train, report.n_test) == (split["train"], split["test"])
    scores = q.score_demand(spark, tiny)
    assert scores.count() == q.publish_features(spark, tiny).count()
    assert not any(math.isnan(r.expected_demand) for r in scores.collect())


def test_training_set_holds_only_what_training_reads(spark, tiny, scratch):
    from stockcast.plans import jobs

    q.feature_rows(spark, tiny).write.parquet(f"{scratch}/features")
    jobs.train_linear_demand_model(spark, f"{scratch}/features", f"{scratch}/model", f"{scratch}/training_set")
    written = spark.read.parquet(f"{scratch}/training_set")
    assert written.columns == list(jobs.TRAINING_COLUMNS)
    assert written.count() == q.labelled_training_set(spark, tiny).count()


def test_features_with_their_target_are_trained_on_as_they_are(spark, tiny, scratch):
    from stockcast.plans import jobs

    q.silver_rows(spark, tiny).write.parquet(f"{scratch}/silver")
    jobs.publish_features(spark, f"{scratch}/silver", f"{scratch}/features")
    jobs.publish_features(spark, f"{scratch}/silver", f"{scratch}/labelled", with_target=True)
    labelled = jobs.train_linear_demand_model(spark, f"{scratch}/features", f"{scratch}/model", f"{scratch}/training_set")
    ready = jobs.train_linear_demand_model(spark, f"{scratch}/labelled", f"{scratch}/model")
    assert rows_of(ready.collect()) == rows_of(labelled.collect())


def test_training_from_the_landing_table_writes_no_wide_layers(spark, tiny, scratch, monkeypatch):
    from stockcast.plans import jobs

    monkeypatch.setattr(q, "run_folder", lambda spark, name: f"{scratch}/{name}")
    q.train_linear_demand_model(spark, tiny)
    assert sorted(os.listdir(f"{scratch}/train_linear_demand_model")) == ["model", "training_set"]
    q.score_demand(spark, tiny)
    scored = spark.read.parquet(f"{scratch}/score_demand/training_set")
    assert scored.columns == list(jobs.TRAINING_COLUMNS)
    assert scored.where("target is null").count() > 0


def test_linear_model_coefficients(spark, tiny):
    terms = [r.term for r in q.train_linear_demand_model(spark, tiny).collect()]
    assert terms == ["intercept", "unit_price", "on_promo", "lag_1", "lag_7", "moving_avg_7", "day_of_week", "month"]


def test_whole_flow_runs_to_risk(spark, tiny):
    risk = q.run_sales_to_risk(spark, tiny)
    assert risk.count() > 0
    assert set(risk.columns) == {"forecast_date", "store_id", "product_id", "stockout_probability",
                                 "demand_p50", "demand_p95", "expected_stock"}


def test_failed_training_run_is_logged_and_raised(spark, scratch):
    from stockcast.operators.features import build_features
    from stockcast.plans import jobs

    # A feature table where every row has one date: the time split leaves no test rows.
    rows = spark.createDataFrame(
        [("T1", "P1", i % 5, 1.0, 0, "c", 1.0, f"e{i:02d}") for i in range(20)],
        "store_id string, product_id string, units int, unit_price double, on_promo int, "
        "category string, revenue double, extract_file string",
    ).withColumn("sale_date", F.lit("2023-01-01").cast("date"))
    build_features(rows).write.parquet(f"{scratch}/features")
    with pytest.raises(ValueError):
        jobs.train_demand_model(spark, f"{scratch}/features", f"{scratch}/model", f"{scratch}/training",
                                run_log=f"{scratch}/runs")
    log = spark.read.parquet(f"{scratch}/runs").collect()
    assert [r.status for r in log] == ["FAILED"]


def test_stream_of_daily_sales_takes_more_files_from_larger_tables(spark, tiny, monkeypatch):
    taken, follow = [], q.stream_daily_totals

    def noted(session, bronze, *args, max_files_per_trigger):
        taken.append((len(session.read.parquet(bronze).inputFiles()), max_files_per_trigger))
        return follow(session, bronze, *args, max_files_per_trigger=max_files_per_trigger)

    monkeypatch.setattr(q, "stream_daily_totals", noted)
    few = q.stream_daily_sales(spark, tiny)
    monkeypatch.setattr(q, "STREAMED_ROWS_PER_FILE", q.landing(spark, tiny).count() // 12)
    assert rows_of(q.stream_daily_sales(spark, tiny).collect()) == rows_of(few.collect())
    assert taken[0] == (6, 2) and taken[1][0] > 10 and taken[1][1] >= 4
