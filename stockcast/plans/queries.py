"""Named queries over a folder of sales tables.

Each function takes a session and the folder holding ``sales_landing``,
``demand_forecast`` and ``risk_report`` as Parquet, and returns a DataFrame.
Queries whose job must write a layer write it under a new folder below the
session's shared checkpoint folder and return the layer read back; report
queries run as one lazy plan from the landing table.
"""

from __future__ import annotations

import math
import sys
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.operators import features as feat
from stockcast.operators import assortment, quality, reports
from stockcast.operators.cleaning import add_audit_columns, cleaning_counts as _cleaning_counts
from stockcast.operators.cleaning import MalformedDateError, latest_deliveries, quarantine_dates, refine_lenient, smaller_first
from stockcast.operators.level_shifts import demand_level_shifts as _level_shifts
from stockcast.operators.long_series import features_in_blocks
from stockcast.operators.percentiles import demand_percentiles as _percentiles
from stockcast.operators.percentiles import recent_periods, sketch_weekly_demand
from stockcast.operators.reconcile import reconcile_forecasts as _reconcile
from stockcast.operators.replenishment import replenishment_plan as _replenishment
from stockcast.operators.slow_movers import forecast_slow_movers as _slow_movers
from stockcast.operators.split import checked_cutoff, holdout_metrics, split_at_cutoff
from stockcast.operators.split import temporal_cutoff_approx as _cutoff_approx
from stockcast.operators.transfers import plan_transfers, stock_balances
from stockcast.plans import jobs
from stockcast.plans.workspace import run_folder
from stockcast.schemas import FORECAST_SERVING_SCHEMA, SILVER_SCHEMA
from stockcast.sources.layers import read_landing, read_layer, sample_layer, write_layer
from stockcast.streaming.ingest import stream_silver
from stockcast.streaming.totals import read_daily_totals, stream_daily_totals

RISK_SCHEMA = (
    "forecast_date date, store_id string, product_id string, stockout_probability double, "
    "demand_p50 double, demand_p95 double, expected_stock double"
)


# ---------------------------------------------------------------- inputs


def landing(spark: SparkSession, tables: str) -> DataFrame:
    """Raw sales rows with their declared types."""
    return read_landing(spark, f"{tables}/sales_landing.parquet")


def demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """The demand forecast the risk simulation starts from."""
    return spark.read.parquet(f"{tables}/demand_forecast.parquet")


def risk_report(spark: SparkSession, tables: str) -> DataFrame:
    """The append-only stockout-risk serving table."""
    return spark.read.parquet(f"{tables}/risk_report.parquet")


def bronze_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Landing rows with audit columns, as the bronze job writes them (lazy)."""
    return add_audit_columns(landing(spark, tables), source="extract_file")


def silver_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Leniently cleaned rows (lazy)."""
    return refine_lenient(bronze_rows(spark, tables))[0]


def feature_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Gold feature rows (lazy)."""
    return feat.build_features(silver_rows(spark, tables))


def labelled(spark: SparkSession, tables: str) -> DataFrame:
    """Feature rows with a next-day target (lazy)."""
    return feat.labelled_rows(feature_rows(spark, tables))


def _layers(spark: SparkSession, tables: str, name: str) -> dict:
    """Run bronze, silver and features into a new folder; return the layer paths."""
    root = run_folder(spark, name)
    paths = {k: f"{root}/{k}" for k in ("bronze", "silver", "quarantine", "features", "training_set", "model")}
    path, tasks = f"{tables}/sales_landing.parquet", spark.sparkContext.defaultParallelism
    few = len(landing(spark, tables).inputFiles()) < tasks
    jobs.ingest_bronze(spark, path, paths["bronze"], partitions=tasks if few else None)
    jobs.refine_silver_lenient(spark, paths["bronze"], paths["silver"], paths["quarantine"])
    jobs.publish_features(spark, paths["silver"], paths["features"])
    paths["root"] = root
    return paths


def _training_set(spark: SparkSession, tables: str, name: str, rows: DataFrame | None = None) -> dict:
    """Write what training reads of the labelled rows, or of ``rows``, into a new folder; return its paths.

    One plan from the landing table makes them: a wide layer for each step would cost more than the steps themselves.
    """
    root = run_folder(spark, name)
    paths = {"root": root, "training_set": f"{root}/training_set", "model": f"{root}/model"}
    rows = labelled(spark, tables) if rows is None else rows
    write_layer(rows.select(*jobs.TRAINING_COLUMNS), paths["training_set"])
    return paths


def _fitted(spark: SparkSession, tables: str, name: str, rows: DataFrame | None = None) -> tuple[dict, jobs.TrainingRun]:
    """The demand forest trained on :func:`_training_set`."""
    paths = _training_set(spark, tables, name, rows)
    log = f"{paths['root']}/training_runs"
    return paths, jobs.train_demand_model(spark, paths["training_set"], paths["model"], run_log=log)


def _trained(spark: SparkSession, tables: str, name: str) -> tuple[dict, jobs.TrainingRun]:
    """The demand forest trained on the feature layer, for queries that publish from the layers."""
    paths = _layers(spark, tables, name)
    run = jobs.train_demand_model(
        spark, paths["features"], paths["model"], paths["training_set"], run_log=f"{paths['root']}/training_runs"
    )
    return paths, run


# ---------------------------------------------------------------- lake layers


def ingest_bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Every landing row unchanged, stamped with ingestion time and delivering file."""
    path = f"{run_folder(spark, 'ingest_bronze')}/bronze"
    jobs.ingest_bronze(spark, f"{tables}/sales_landing.parquet", path)
    return read_layer(spark, path)


def refine_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows of the strict cleaning run.

    The strict job fails on any malformed date before writing; the failed
    run is reported (on standard error) and yields no silver rows.
    """
    root = run_folder(spark, "refine_silver")
    jobs.ingest_bronze(spark, f"{tables}/sales_landing.parquet", f"{root}/bronze")
    try:
        jobs.refine_silver(spark, f"{root}/bronze", f"{root}/silver", f"{root}/silver_counts")
    except MalformedDateError as error:
        print(f"strict cleaning run failed, nothing written: {error}", file=sys.stderr)
        return spark.createDataFrame([], SILVER_SCHEMA)
    return read_layer(spark, f"{root}/silver")


def refine_silver_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """Silver cleaning that quarantines rows with a missing or malformed date."""
    root = run_folder(spark, "refine_silver_lenient")
    jobs.ingest_bronze(spark, f"{tables}/sales_landing.parquet", f"{root}/bronze")
    jobs.refine_silver_lenient(spark, f"{root}/bronze", f"{root}/silver", f"{root}/quarantine", f"{root}/silver_counts")
    return read_layer(spark, f"{root}/silver")


def date_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze rows set aside by cleaning for a missing or malformed date, with the reason."""
    return quarantine_dates(bronze_rows(spark, tables))


def publish_features(spark: SparkSession, tables: str) -> DataFrame:
    """The gold feature layer, written by the bronze, silver and feature jobs."""
    return read_layer(spark, _layers(spark, tables, "publish_features")["features"])


#: Rows of one file that a stream takes, so that the files of a batch share the work.
STREAMED_ROWS_PER_FILE = 500_000


def stream_daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Sales, units and revenue per day, corrected as late and re-sent extracts streamed in."""
    root = run_folder(spark, "stream_daily_sales")
    rows = bronze_rows(spark, tables)
    files = 3 * max(2, math.ceil(rows.count() / (3 * STREAMED_ROWS_PER_FILE)))
    write_layer(rows.repartitionByRange(files, "extract_file", "store_id", "product_id"), f"{root}/bronze")
    stream_daily_totals(spark, f"{root}/bronze", root, f"{root}/checkpoint", max_files_per_trigger=files // 3).awaitTermination()
    return read_daily_totals(spark, root)


def long_series_features(spark: SparkSession, tables: str) -> DataFrame:
    """The feature table computed block by block, so that no series has to fit one task."""
    return features_in_blocks(silver_rows(spark, tables), f"{run_folder(spark, 'long_series_features')}/blocks")


def stream_silver_refine(spark: SparkSession, tables: str) -> DataFrame:
    """Silver built by the streaming cleaner from a bronze layer, once it has taken all input."""
    root = run_folder(spark, "stream_silver_refine")
    jobs.ingest_bronze(spark, f"{tables}/sales_landing.parquet", f"{root}/bronze")
    for query in stream_silver(spark, f"{root}/bronze", f"{root}/silver", f"{root}/quarantine", f"{root}/checkpoint"):
        query.awaitTermination()
    return read_layer(spark, f"{root}/silver")


def sample_layer_files(spark: SparkSession, tables: str) -> DataFrame:
    """The first five files of the bronze layer, in name order, as an exploration sample."""
    path = f"{run_folder(spark, 'sample_layer_files')}/bronze"
    jobs.ingest_bronze(spark, f"{tables}/sales_landing.parquet", path)
    return sample_layer(spark, path, max_files=5)


def layer_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Row count and column types of the bronze, silver and feature layers."""
    return reports.layer_profile(
        {
            "bronze": bronze_rows(spark, tables),
            "silver": silver_rows(spark, tables),
            "features": feature_rows(spark, tables),
        }
    )


# ---------------------------------------------------------------- data quality


def cleaning_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows in and out of cleaning, with bad-date and bad-units counts."""
    return _cleaning_counts(bronze_rows(spark, tables))


def landing_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows breaking each data rule."""
    return quality.landing_quality_report(landing(spark, tables))


def null_counts(spark: SparkSession, tables: str) -> DataFrame:
    """NULL and NaN counts per landing column."""
    return quality.null_counts(landing(spark, tables))


def duplicate_sale_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Sales keys delivered more than once, and whether the copies disagree."""
    return quality.duplicate_sale_keys(landing(spark, tables))


def series_gap_report(spark: SparkSession, tables: str) -> DataFrame:
    """Span, distinct dates, missing days and longest gap of each clean series."""
    return quality.series_gap_report(silver_rows(spark, tables))


def forecast_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated rows and missing, NaN, zero or negative demand in the forecast."""
    return quality.forecast_quality_report(demand_forecast(spark, tables))


# ---------------------------------------------------------------- features and split


def next_day_target(spark: SparkSession, tables: str) -> DataFrame:
    """Feature rows with the next feature row's units as ``target``."""
    return feat.next_day_target(feature_rows(spark, tables))


def labelled_training_set(spark: SparkSession, tables: str) -> DataFrame:
    """Feature rows that have a next-day target."""
    return labelled(spark, tables)


def last_28_feature_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Each series' 28 latest feature rows."""
    return feat.last_rows_per_series(feature_rows(spark, tables), n=28)


def temporal_cutoff(spark: SparkSession, tables: str) -> DataFrame:
    """The exact 80th-percentile date of labelled rows; fails when there are none."""
    return checked_cutoff(labelled(spark, tables))


def temporal_cutoff_approx(spark: SparkSession, tables: str) -> DataFrame:
    """An 80th-percentile date of labelled rows with rank error at most 0.001."""
    return _cutoff_approx(labelled(spark, tables), accuracy=10_000)


def temporal_split(spark: SparkSession, tables: str) -> DataFrame:
    """Train and test sizes at the global cutoff date, from per-day counts in one plan."""
    return split_at_cutoff(labelled(spark, tables))


def baseline_forecast_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """RMSE, MAE and R squared of the 7-row moving average as next-day forecast on test rows."""
    return holdout_metrics(labelled(spark, tables), prediction="moving_avg_7")


# ---------------------------------------------------------------- model


def train_demand_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit, evaluate and save the demand forest; one report row."""
    return _fitted(spark, tables, "train_demand_model")[1].report


def score_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Expected demand for every feature row from the saved model."""
    paths, run = _fitted(spark, tables, "score_demand", rows=next_day_target(spark, tables))
    return jobs.score_demand(spark, paths["training_set"], run.model_path)


def train_linear_demand_model(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares coefficients of next-day demand on the seven features."""
    paths = _training_set(spark, tables, "train_linear_demand_model")
    return jobs.train_linear_demand_model(spark, paths["training_set"], paths["model"])


# ---------------------------------------------------------------- risk


def replenishment_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Per store and product: when stock runs out, how likely, how much to order and by when."""
    return _replenishment(
        demand_forecast(spark, tables),
        spark.read.parquet(f"{tables}/stock_on_hand.parquet"),
        spark.read.parquet(f"{tables}/scheduled_deliveries.parquet"),
    )


def stock_transfers(spark: SparkSession, tables: str) -> DataFrame:
    """Units to move from stores with more of a product than they will sell to stores that will run short."""
    return plan_transfers(stock_balances(
        demand_forecast(spark, tables),
        spark.read.parquet(f"{tables}/stock_on_hand.parquet"),
        spark.read.parquet(f"{tables}/scheduled_deliveries.parquet"),
    ))


def _last_28_as_forecast(spark: SparkSession, tables: str) -> DataFrame:
    return feat.last_rows_per_series(feature_rows(spark, tables), n=28, rank_name="recency")


def _sequenced_labelled(spark: SparkSession, tables: str) -> DataFrame:
    rows = labelled(spark, tables)
    return rows.withColumn("row_seq", F.row_number().over(feat.series_window(rows)))


def _sequenced_layer(spark: SparkSession, tables: str, name: str, only: Column | None = None) -> DataFrame:
    """Labelled rows (those meeting ``only``) with their place in the series, written once as a layer.

    The shared-stock simulation reads its input in three branches; reading a
    written layer keeps each from recomputing the cleaning and series windows.
    """
    path = f"{run_folder(spark, name)}/labelled"
    rows = _sequenced_labelled(spark, tables).select("product_id", "sale_date", "store_id", "row_seq", "target")
    write_layer(rows if only is None else rows.where(only), path)
    return read_layer(spark, path)


def product_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Next-day demand of the two smallest product ids, first 200 rows by product, date, store."""
    rows = labelled(spark, tables)
    return reports.product_sample(rows, reports.smallest_products(rows, 2), max_rows=200)


def embedded_database_url() -> str:
    """A new in-process SQL database (Derby, in memory): no server, no port."""
    return f"jdbc:derby:memory:stockcast_{uuid.uuid4().hex};create=true"


DERBY_DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def publish_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Risk from the saved model's forecast, written as Parquet, sorted CSV and a SQL table."""
    paths, run = _trained(spark, tables, "publish_risk")
    out = jobs.publish_risk(
        spark,
        paths["features"],
        run.model_path,
        f"{paths['root']}/risk",
        f"{paths['root']}/risk_csv",
        jdbc_url=embedded_database_url(),
        jdbc_properties=DERBY_DRIVER,
    )
    return read_layer(spark, out.parquet)


def run_sales_to_risk(spark: SparkSession, tables: str) -> DataFrame:
    """The whole flow, landing to published risk, each step reading the previous layer."""
    out = jobs.run_sales_to_risk(
        spark, f"{tables}/sales_landing.parquet", run_folder(spark, "run_sales_to_risk"),
        jdbc_url=embedded_database_url(), jdbc_properties=DERBY_DRIVER,
    )
    return read_layer(spark, out.risk.parquet)


def run_sales_to_purchase_plan(spark: SparkSession, tables: str) -> DataFrame:
    """The whole planning flow from raw sales: forecast, transfers between stores, and what is left to order."""
    return jobs.run_sales_to_purchase_plan(
        spark, f"{tables}/sales_landing.parquet",
        spark.read.parquet(f"{tables}/stock_on_hand.parquet"), spark.read.parquet(f"{tables}/scheduled_deliveries.parquet"),
        run_folder(spark, "run_sales_to_purchase_plan"),
    )


def measure_demand_volatility(spark: SparkSession, tables: str) -> DataFrame:
    """How far each series' demand strayed from the saved model's forecast on the test rows."""
    paths, run = _fitted(spark, tables, "measure_demand_volatility")
    return jobs.measure_volatility(spark, paths["training_set"], run.model_path)


def training_run_log(spark: SparkSession, tables: str) -> DataFrame:
    """The latest logged run of the forest and of the linear model, after training both."""
    paths = _training_set(spark, tables, "training_run_log")
    log = f"{paths['root']}/training_runs"
    jobs.train_demand_model(spark, paths["training_set"], paths["model"], run_log=log)
    jobs.train_linear_demand_model(spark, paths["training_set"], f"{paths['model']}_linear", run_log=log)
    return jobs.latest_runs(read_layer(spark, log))


def apply_sales_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Clean sales with only the latest delivered version of each."""
    return latest_deliveries(silver_rows(spark, tables))


def _sales_by_revenue(spark: SparkSession, tables: str, *then: Column) -> DataFrame:
    """Clean sales in their latest version; where several are left, the one with the largest known revenue."""
    return latest_deliveries(silver_rows(spark, tables), prefer=(assortment.known("revenue"), *then))


def sales_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Sales by every combination of month, store and category, with all subtotals."""
    return assortment.sales_cube(_sales_by_revenue(spark, tables, smaller_first(F.col("category"))))


def inventory_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Products classed by their share of revenue and by how steadily they sell."""
    return assortment.inventory_classes(_sales_by_revenue(spark, tables))


def promotion_uplift(spark: SparkSession, tables: str) -> DataFrame:
    """How many more units and how much more money promotions brought, per product."""
    return assortment.promotion_uplift(_sales_by_revenue(spark, tables, F.col("on_promo")))


def forecast_slow_movers(spark: SparkSession, tables: str) -> DataFrame:
    """The daily demand to expect of series that sold on fewer than half of their days."""
    return _slow_movers(apply_sales_corrections(spark, tables))


def demand_level_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """The levels that each series' share of sales went through, with the week each began."""
    return _level_shifts(apply_sales_corrections(spark, tables))


def demand_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Percentiles of each product's daily demand over the last weeks and all weeks, from stored weekly sketches."""
    path = f"{run_folder(spark, 'weekly_demand')}/sketches"
    write_layer(sketch_weekly_demand(apply_sales_corrections(spark, tables)), path)
    sketches = read_layer(spark, path)
    return _percentiles(sketches, recent_periods(sketches))


def reconcile_forecasts(spark: SparkSession, tables: str) -> DataFrame:
    """Forecasts of series, stores, products and the chain, adjusted so that they add up."""
    last_sale = silver_rows(spark, tables).agg(F.max("sale_date")).first()[0]
    return _reconcile(demand_forecast(spark, tables), apply_sales_corrections(spark, tables), last_sale=last_sale)


def backfill_sales_archive(spark: SparkSession, tables: str) -> DataFrame:
    """The clean sales history with the older archive loaded in front of it."""
    path = f"{run_folder(spark, 'sales_history')}/history"
    jobs.backfill_archive(spark, spark.read.parquet(f"{tables}/sales_archive.parquet"), silver_rows(spark, tables), path)
    return read_layer(spark, path)


# ---------------------------------------------------------------- reports


def daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Units and revenue per sales day over the feature table."""
    return reports.daily_sales(feature_rows(spark, tables))


def top_products(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 products with most units sold, with their revenue."""
    return reports.top_products(feature_rows(spark, tables), k=20)


def weekday_seasonality(spark: SparkSession, tables: str) -> DataFrame:
    """Mean units per weekday."""
    return reports.weekday_seasonality(feature_rows(spark, tables))


def monthly_seasonality(spark: SparkSession, tables: str) -> DataFrame:
    """Mean units per calendar month, years pooled."""
    return reports.monthly_seasonality(feature_rows(spark, tables))


def weekend_seasonality(spark: SparkSession, tables: str) -> DataFrame:
    """Mean units on weekend days against weekdays."""
    return reports.weekend_seasonality(feature_rows(spark, tables))


def date_range(spark: SparkSession, tables: str) -> DataFrame:
    """First and last sales date of the feature table, and its row count."""
    return reports.date_range(feature_rows(spark, tables))


def stockout_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard: the 50 products with the highest mean stockout probability."""
    return reports.stockout_by_product(risk_report(spark, tables), k=50)


def stock_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard: the 50 products with the highest mean expected stock."""
    return reports.stock_by_product(risk_report(spark, tables), k=50)


def demand_band_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard: mean median and mean high-case demand per date."""
    return reports.demand_band_by_date(risk_report(spark, tables))


def risk_by_store(spark: SparkSession, tables: str) -> DataFrame:
    """Dashboard: mean stockout probability and expected stock per store."""
    return reports.risk_by_store(risk_report(spark, tables))
