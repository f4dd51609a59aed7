"""The sales-to-risk jobs, each reading the previous job's written layer.

    landing -> bronze (audit columns) -> silver (cleaned) + quarantine
            -> features (lags, moving average, calendar) -> demand model
            -> stockout risk -> Parquet, sorted CSV, SQL serving table

Each job writes a Parquet layer, so a lost executor or a rerun starts from
the last written layer rather than from the landing data, and every layer
is replaced as a whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcast.functions.decimals import fixed_decimal

from stockcast.operators.cleaning import (
    add_audit_columns,
    check_dates,
    clean_sales,
    cleaning_counts,
    refine_lenient,
)
from stockcast.operators.features import add_revenue, build_features, labelled_rows, next_day_target, series_order
from stockcast.operators.horizon import forecast_ahead
from stockcast.operators.model import (
    checked_metrics,
    fit_demand_model,
    fit_linear_demand_model,
    linear_coefficients,
    load_model,
    predict_demand,
    save_model,
)
from stockcast.operators.risk import stockout_risk
from stockcast.operators.serving import forecast_serving_rows, risk_serving_rows
from stockcast.operators.split import EmptySplitError, cutoff_value, split_at_cutoff, temporal_cutoff, temporal_split
from stockcast.operators.transfers import plan_transfers, purchase_plan, stock_balances
from stockcast.plans.workspace import working_folder
from stockcast.schemas import FEATURE_COLUMNS, SERIES_KEYS
from stockcast.sources.csv import export_csv, read_sales_csv
from stockcast.sources.jdbc import append_jdbc
from stockcast.sources.layers import read_landing, read_layer, write_layer

# SQL types for the string keys of the serving tables.
SERVING_KEY_TYPES = "product_id VARCHAR(50), store_id VARCHAR(50)"
# Connections that one job opens to the serving database at a time.
JDBC_CONNECTIONS = 8


def ingest_bronze(
    spark: SparkSession,
    src: str,
    dst: str,
    fmt: str = "parquet",
    source: str | None = "extract_file",
    partitions: int | None = None,
) -> None:
    """Land every raw sales row unchanged in bronze with ``ingested_at`` and ``source_file``.

    ``partitions`` spreads a landing file that only one task can read, so that the jobs after this one can share the work.

    The landing data is read with its declared schema (``fmt`` 'parquet' or
    'csv'). ``source`` names the column holding the delivering file's name;
    ``None`` takes the name of the file Spark read the row from.
    """
    raw = read_landing(spark, src, partitions=partitions) if fmt == "parquet" else read_sales_csv(spark, src)
    write_layer(add_audit_columns(raw, source=source), dst)


def _stored(report: DataFrame, path: str | None) -> DataFrame:
    """``report`` as written to ``path``, or as it is without one."""
    if not path:
        return report
    write_layer(report, path)
    return read_layer(report.sparkSession, path)


def refine_silver(spark: SparkSession, src: str, dst: str, counts_path: str | None = None) -> DataFrame:
    """Strict cleaning: any malformed date fails the run before anything is written.

    Returns the row counts before and after cleaning, and writes them to ``counts_path``.
    """
    bronze = read_layer(spark, src)
    check_dates(bronze)
    write_layer(clean_sales(bronze, on_error="raise"), dst)
    counts = (bronze.count(), read_layer(spark, dst).count())
    report = spark.createDataFrame([counts], "rows_in bigint, rows_out bigint")
    return _stored(report, counts_path)


def refine_silver_lenient(
    spark: SparkSession, src: str, dst: str, quarantine: str, counts_path: str | None = None
) -> DataFrame:
    """Clean bronze into silver, setting rows with a bad date aside in ``quarantine``.

    Returns the cleaning counts (rows in, bad dates, bad units, rows out), and writes them to ``counts_path``.
    """
    bronze = read_layer(spark, src)
    silver, bad = refine_lenient(bronze)
    write_layer(silver, dst)
    write_layer(bad, quarantine)
    return _stored(cleaning_counts(bronze), counts_path)


def backfill_archive(spark: SparkSession, archive: DataFrame, silver: DataFrame, history_path: str) -> DataFrame:
    """Write the clean sales history: strictly cleaned archive rows, with their revenue, and silver rows.

    The whole history is replaced, so a rerun adds nothing twice; a malformed archive date fails the run
    before anything is written. Returns the archive's row counts before and after cleaning.
    """
    check_dates(archive)
    older = add_revenue(clean_sales(archive, on_error="raise"))
    write_layer(older.unionByName(silver.select(older.columns)), history_path)
    return archive.agg(F.count("*").alias("rows_in"), F.count_if(F.col("units") >= 0).alias("rows_out"))


def publish_features(spark: SparkSession, src: str, dst: str, with_target: bool = False) -> None:
    """Silver to the gold feature layer.

    ``with_target`` adds the next row's units from the same pass over the series, so that training needs no other.
    """
    features = build_features(read_layer(spark, src))
    write_layer(next_day_target(features) if with_target else features, dst)


@dataclass
class TrainingRun:
    """What a training run produced: its report row and the fitted model's path."""

    report: DataFrame
    model_path: str


#: What the fit, its evaluation and the volatility per series read of a labelled row.
TRAINING_COLUMNS = ("sale_date", *SERIES_KEYS, *FEATURE_COLUMNS, "target")
REPORT_SCHEMA = (
    "model string, num_trees int, max_depth int, seed int, cutoff_date date, "
    "n_train bigint, n_test bigint, features string, rmse double, mae double, r2 double, "
    "importances array<double>, model_path string, status string"
)
RUN_LOG_SCHEMA = (
    "model string, run_id string, status string, started_at timestamp, ended_at timestamp, num_trees int, "
    "max_depth int, seed int, features string, cutoff_date date, n_train bigint, n_test bigint, rmse double, "
    "mae double, r2 double, model_path string"
)


def _row(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    names = [column.split()[0] for column in schema.split(", ")]
    return spark.createDataFrame([tuple(values.get(name) for name in names)], schema)


def _train(
    spark: SparkSession,
    settings: dict,
    fit: Callable[[DataFrame], PipelineModel],
    features_path: str,
    model_path: str,
    training_path: str | None,
    run_log: str | None,
) -> tuple[dict, PipelineModel]:
    """Label, split at the exact 80th-percentile date, fit, evaluate on the later rows, save.

    Features that come with their ``target`` are read as they are. Others are labelled and written once to
    ``training_path``, with the columns of ``TRAINING_COLUMNS`` only, so the cutoff, the fit and the evaluation
    don't recompute the series windows. Every run appends one row to ``run_log`` when given; a failed one is
    logged with what was known, and its error is raised again.
    """
    run = {
        **settings, "run_id": uuid.uuid4().hex, "status": "FAILED", "features": ",".join(FEATURE_COLUMNS),
        "started_at": datetime.now(timezone.utc),
    }
    try:
        labelled = read_layer(spark, features_path)
        if "target" not in labelled.columns:
            write_layer(labelled_rows(labelled).select(*TRAINING_COLUMNS), training_path)
            labelled = read_layer(spark, training_path)
        labelled = labelled.where(F.col("target").isNotNull())
        sizes = {r["split"]: r for r in split_at_cutoff(labelled).collect()}
        run["cutoff_date"] = sizes["train"]["cutoff_date"]
        run["n_train"], run["n_test"] = sizes["train"]["rows"], sizes["test"]["rows"]
        if run["n_train"] == 0 or run["n_test"] == 0:
            raise EmptySplitError(
                f"time split at {run['cutoff_date']} leaves an empty side: "
                f"{run['n_train']} train rows, {run['n_test']} test rows"
            )
        train, test = temporal_split(labelled, run["cutoff_date"])
        model = fit(train)
        metrics = checked_metrics(model.transform(test))
        save_model(model, model_path)
        run |= {name: metrics[name] for name in ("rmse", "mae", "r2")} | {"model_path": model_path, "status": "FINISHED"}
        return run, model
    finally:
        run["ended_at"] = datetime.now(timezone.utc)
        if run_log:
            _row(spark, run, RUN_LOG_SCHEMA).write.mode("append").parquet(run_log)


def train_demand_model(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    training_path: str | None = None,
    trees: int = 20,
    depth: int = 5,
    seed: int = 42,
    run_log: str | None = None,
) -> TrainingRun:
    """Train and save the demand forest; the report row has settings, split sizes, metrics and importances."""
    settings = {"model": "random_forest", "num_trees": trees, "max_depth": depth, "seed": seed}
    fit = lambda train: fit_demand_model(train, trees=trees, depth=depth, seed=seed)
    run, model = _train(spark, settings, fit, features_path, model_path, training_path, run_log)
    importances = [float(v) for v in model.stages[-1].featureImportances.toArray()]
    return TrainingRun(_row(spark, run | {"importances": importances}, REPORT_SCHEMA), model_path)


def train_linear_demand_model(
    spark: SparkSession, features_path: str, model_path: str, training_path: str | None = None, run_log: str | None = None
) -> DataFrame:
    """Least-squares alternative to the forest on the same split; returns its coefficients."""
    _, model = _train(
        spark, {"model": "linear_regression"}, fit_linear_demand_model, features_path, model_path, training_path, run_log
    )
    return linear_coefficients(spark, model)


def latest_runs(log: DataFrame) -> DataFrame:
    """Each model's latest run by start time, finished or failed."""
    others = [c for c in log.columns if c not in ("model", "started_at")]
    latest = log.groupBy("model").agg(F.max(F.struct("started_at", *others)).alias("run"))
    return latest.select("model", "run.*").select(log.columns)


def score_demand(spark: SparkSession, features_path: str, model_path: str) -> DataFrame:
    """Expected demand for every feature row from the saved model."""
    return predict_demand(load_model(model_path), read_layer(spark, features_path))


def measure_volatility(spark: SparkSession, training_path: str, model_path: str) -> DataFrame:
    """Per series, how far the saved model strayed from demand on the test rows of the written training set.

    ``volatility`` is the error's size in relation to the prediction's, the share by which the risk simulation lets
    demand vary.
    """
    labelled = read_layer(spark, training_path)
    _, test = temporal_split(labelled, cutoff_value(temporal_cutoff(labelled)))
    scored = load_model(model_path).transform(test)
    error = F.col("prediction") - F.col("target")
    squares = F.sum(error * error)
    return scored.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("rows"), F.avg(error).alias("bias"), F.sqrt(squares / F.count("*")).alias("rmse"),
        F.sqrt(squares / F.nullif(F.sum(F.col("prediction") * F.col("prediction")), F.lit(0.0))).alias("volatility"),
    )


@dataclass
class RiskOutputs:
    """Where a risk run wrote its three outputs."""

    parquet: str
    csv: str
    jdbc_url: str | None
    table: str | None


def publish_risk(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    risk_path: str,
    csv_path: str,
    jdbc_url: str | None = None,
    table: str = "stockout_risk_report",
    jdbc_properties: dict | None = None,
    scenarios: int = 100,
    volatility: float = 0.15,
    initial_stock: float = 500.0,
    seed: int = 42,
) -> RiskOutputs:
    """Score features, simulate stockout risk, write Parquet, sorted CSV files and the serving table.

    A series can have several sales on one date, re-sent or corrected. Each gets its place in the series, so
    all count, in one order on any cluster.

    The risk is computed once into a working folder together with its serving values. One that does not fit
    its type fails the run there, before any output is replaced, and all three outputs agree. Stock runs
    down over the whole history here, so the serving table holds it with more digits than a forecast needs.
    """
    features = read_layer(spark, features_path)
    order = [*series_order(features), "lag_1", "lag_7", "moving_avg_7"]
    place = F.row_number().over(Window.partitionBy(*SERIES_KEYS).orderBy(*order))
    placed = features.withColumn("series_place", place)
    keys = ("sale_date", "store_id", "product_id", "series_place")
    forecast = predict_demand(load_model(model_path), placed, keys=keys).withColumnRenamed("sale_date", "forecast_date")
    risk = stockout_risk(
        forecast, scenarios=scenarios, volatility=volatility, initial_stock=initial_stock, seed=seed,
        tiebreak="series_place", dedupe=False,
    )
    with working_folder(spark, "publish_risk") as work:
        checked = risk.withColumn("served_stock", fixed_decimal("expected_stock", 18, 4)).withColumns(
            {f"served_{c}": fixed_decimal(c, 10, 4) for c in ("demand_p50", "demand_p95")}
        )
        write_layer(checked, work)
        written = read_layer(spark, work).select(risk.columns)
        write_layer(written, risk_path)
        export_csv(written, csv_path, order_by=["product_id", "forecast_date", "store_id"], single_file=False)
        if jdbc_url:
            append_jdbc(
                risk_serving_rows(written, stock_digits=18), jdbc_url, table, jdbc_properties,
                column_types=SERVING_KEY_TYPES, num_partitions=JDBC_CONNECTIONS,
            )
    return RiskOutputs(risk_path, csv_path, jdbc_url, table if jdbc_url else None)


def forecast_demand(spark: SparkSession, silver_path: str, model_path: str, days: int = 28) -> DataFrame:
    """The saved model's forecast for the ``days`` after the sales history ends."""
    return forecast_ahead(read_layer(spark, silver_path), load_model(model_path), days)


def publish_forecast(
    spark: SparkSession,
    silver_path: str,
    model_path: str,
    jdbc_url: str,
    table: str = "demand_forecast_report",
    jdbc_properties: dict | None = None,
) -> None:
    """Append the saved model's forecast of the next 28 days to the forecast serving table.

    Rows carry ``predicted_demand`` as decimal(10,4) and one processing time for the run. They are computed
    once, into a working folder, so a value that does not fit fails the run before anything is appended. The
    table only ever grows.
    """
    with working_folder(spark, "publish_forecast") as work:
        write_layer(forecast_serving_rows(forecast_demand(spark, silver_path, model_path)), work)
        append_jdbc(
            read_layer(spark, work), jdbc_url, table, jdbc_properties,
            column_types=SERVING_KEY_TYPES, num_partitions=JDBC_CONNECTIONS,
        )


@dataclass
class FlowOutputs:
    """Layer paths of one landing-to-risk run."""

    bronze: str
    silver: str
    quarantine: str
    features: str
    model: str
    risk: RiskOutputs
    training: TrainingRun


def run_sales_to_risk(
    spark: SparkSession,
    landing: str,
    root: str,
    fmt: str = "parquet",
    jdbc_url: str | None = None,
    table: str = "stockout_risk_report",
    jdbc_properties: dict | None = None,
) -> FlowOutputs:
    """Landing to bronze, silver, features, trained model and published risk, in order.

    Each step reads the layer the previous step wrote under ``root``.
    """
    paths = {name: f"{root}/{name}" for name in ("bronze", "silver", "quarantine", "features", "training_set", "model", "risk")}
    ingest_bronze(spark, landing, paths["bronze"], fmt=fmt)
    refine_silver_lenient(spark, paths["bronze"], paths["silver"], paths["quarantine"])
    publish_features(spark, paths["silver"], paths["features"])
    training = train_demand_model(spark, paths["features"], paths["model"], paths["training_set"])
    risk = publish_risk(
        spark, paths["features"], paths["model"], paths["risk"], f"{root}/risk_csv", jdbc_url, table, jdbc_properties
    )
    return FlowOutputs(
        paths["bronze"], paths["silver"], paths["quarantine"], paths["features"], paths["model"], risk, training
    )


def run_sales_to_purchase_plan(
    spark: SparkSession, landing: str, stock: DataFrame, deliveries: DataFrame, root: str, fmt: str = "parquet"
) -> DataFrame:
    """Landing to a purchase plan: forecast 28 days, share out spare stock between stores, order what is still missing.

    Each step reads the layer the previous step wrote under ``root``; returns the written plan.
    """
    paths = {
        name: f"{root}/{name}"
        for name in ("bronze", "silver", "quarantine", "features", "model", "forecast", "transfers", "purchase_plan")
    }
    ingest_bronze(spark, landing, paths["bronze"], fmt=fmt)
    refine_silver_lenient(spark, paths["bronze"], paths["silver"], paths["quarantine"])
    publish_features(spark, paths["silver"], paths["features"], with_target=True)
    train_demand_model(spark, paths["features"], paths["model"])
    write_layer(forecast_demand(spark, paths["silver"], paths["model"]), paths["forecast"])
    balances = stock_balances(read_layer(spark, paths["forecast"]), stock, deliveries)
    write_layer(plan_transfers(balances), paths["transfers"])
    write_layer(purchase_plan(balances, read_layer(spark, paths["transfers"])), paths["purchase_plan"])
    return read_layer(spark, paths["purchase_plan"])
