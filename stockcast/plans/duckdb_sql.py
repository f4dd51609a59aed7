"""DuckDB SQL stating what some of the named queries return.

Each constant computes, over the tables ``sales_landing``, ``demand_forecast``
and ``risk_report`` registered as views, the same rows as the query of the
same name in :mod:`stockcast.plans.queries`. The tests run both and compare.
Queries whose rows carry a run time, or whose values are random, have none.

Conventions that differ between the engines are spelled out: DuckDB's
weekday counts Sunday as 0, and its ascending sort puts NULL last, while
Spark's puts it first.
"""

# A date text is valid when, without surrounding white space, it is a real
# yyyy-MM-dd calendar date.
_VALID_DATE = r"""
CASE WHEN regexp_full_match(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}')
     THEN CAST(try_strptime(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END
"""

# Silver rows: typed date, filled category, non-negative units; bad dates set aside.
SILVER_ROWS = f"""
parsed AS (SELECT *, {_VALID_DATE} AS parsed_date FROM sales_landing),
silver AS (
  SELECT parsed_date AS sale_date, store_id, product_id, units, unit_price, on_promo,
         COALESCE(category, 'Sin Categoria') AS category, revenue, extract_file
  FROM parsed WHERE parsed_date IS NOT NULL AND units >= 0
)"""

# Feature rows: lags and moving average over each series, ties on a date
# ordered by the row's own values; rows with any NULL or NaN dropped.
FEATURE_ROWS = SILVER_ROWS + """,
windowed AS (
  SELECT *, lag(units, 1) OVER w AS lag_1, lag(units, 7) OVER w AS lag_7,
         avg(units) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7,
         CAST(dayofweek(sale_date) + 1 AS INTEGER) AS day_of_week,
         CAST(month(sale_date) AS INTEGER) AS month
  FROM silver
  WINDOW w AS (PARTITION BY store_id, product_id ORDER BY sale_date ASC NULLS FIRST,
               extract_file ASC NULLS FIRST, units ASC NULLS FIRST, unit_price ASC NULLS FIRST,
               on_promo ASC NULLS FIRST, revenue ASC NULLS FIRST, category ASC NULLS FIRST)
),
features AS (
  SELECT * FROM windowed
  WHERE unit_price IS NOT NULL AND NOT isnan(unit_price) AND on_promo IS NOT NULL
    AND revenue IS NOT NULL AND NOT isnan(revenue) AND lag_1 IS NOT NULL AND lag_7 IS NOT NULL
    AND moving_avg_7 IS NOT NULL
)"""

# Labelled rows: the next feature row's units as target, last rows dropped.
LABELLED_ROWS = FEATURE_ROWS + """,
targeted AS (
  SELECT *, CAST(lead(units, 1) OVER (PARTITION BY store_id, product_id ORDER BY sale_date ASC NULLS FIRST,
               extract_file ASC NULLS FIRST, units ASC NULLS FIRST, unit_price ASC NULLS FIRST,
               on_promo ASC NULLS FIRST, revenue ASC NULLS FIRST, category ASC NULLS FIRST) AS DOUBLE) AS target
  FROM features
),
labelled AS (SELECT * FROM targeted WHERE target IS NOT NULL)"""

# The exact 80th-percentile date of labelled rows.
CUTOFF = LABELLED_ROWS + """,
per_day AS (SELECT sale_date, count(*) AS n FROM labelled GROUP BY sale_date),
running AS (SELECT sale_date, sum(n) OVER (ORDER BY sale_date) AS cum, sum(n) OVER () AS total FROM per_day),
cutoff AS (
  SELECT min(sale_date) FILTER (WHERE cum * 5 >= total * 4) AS cutoff_date,
         CAST(coalesce(max(total), 0) AS BIGINT) AS rows
  FROM running
)"""

CLEANING_COUNTS_SQL = f"""
WITH parsed AS (SELECT *, {_VALID_DATE} AS parsed_date FROM sales_landing)
SELECT CAST(count(*) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE parsed_date IS NULL) AS BIGINT) AS rows_bad_date,
       CAST(count(*) FILTER (WHERE parsed_date IS NOT NULL AND (units IS NULL OR units < 0)) AS BIGINT) AS rows_bad_units,
       CAST(count(*) FILTER (WHERE parsed_date IS NOT NULL AND units >= 0) AS BIGINT) AS rows_out
FROM parsed
"""

LANDING_QUALITY_REPORT_SQL = f"""
WITH parsed AS (SELECT *, {_VALID_DATE} AS parsed_date FROM sales_landing),
counts AS (
  SELECT count(*) FILTER (WHERE sale_date IS NULL) AS date_missing,
         count(*) FILTER (WHERE sale_date IS NOT NULL AND parsed_date IS NULL) AS date_malformed,
         count(*) FILTER (WHERE units IS NULL) AS units_missing,
         count(*) FILTER (WHERE units < 0) AS units_negative,
         count(*) FILTER (WHERE unit_price IS NULL OR isnan(unit_price)) AS price_missing,
         count(*) FILTER (WHERE on_promo IS NULL) AS promo_missing,
         count(*) FILTER (WHERE category IS NULL) AS category_missing,
         count(*) FILTER (WHERE revenue IS NULL OR isnan(revenue)) AS revenue_missing,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_landing)) AS repeated_row,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT sale_date, store_id, product_id FROM sales_landing)) AS repeated_key
  FROM parsed
)
SELECT rule, CAST(rows AS BIGINT) AS rows FROM counts
UNPIVOT (rows FOR rule IN (date_missing, date_malformed, units_missing, units_negative, price_missing,
                           promo_missing, category_missing, revenue_missing, repeated_row, repeated_key))
"""

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    + (f"CAST(count(*) FILTER (WHERE isnan({c})) AS BIGINT)" if c in ("unit_price", "revenue") else "CAST(0 AS BIGINT)")
    + " AS nans FROM sales_landing"
    for c in ("sale_date", "store_id", "product_id", "units", "unit_price", "on_promo", "category", "revenue", "extract_file")
)

DUPLICATE_SALE_KEYS_SQL = """
SELECT sale_date, store_id, product_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT units) AS BIGINT) AS distinct_units,
       CAST(count(DISTINCT extract_file) AS BIGINT) AS extract_files
FROM sales_landing GROUP BY sale_date, store_id, product_id HAVING count(*) >= 2
"""

SERIES_GAP_REPORT_SQL = "WITH " + SILVER_ROWS + """,
days AS (SELECT store_id, product_id, sale_date, count(*) AS n FROM silver GROUP BY ALL),
gaps AS (SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY store_id, product_id ORDER BY sale_date) AS gap FROM days)
SELECT store_id, product_id, CAST(sum(n) AS BIGINT) AS rows, min(sale_date) AS first_date, max(sale_date) AS last_date,
       CAST(count(*) AS BIGINT) AS distinct_dates,
       CAST((max(sale_date) - min(sale_date)) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap_days
FROM gaps GROUP BY store_id, product_id
"""

FORECAST_QUALITY_REPORT_SQL = """
WITH series AS (SELECT store_id, product_id, count(DISTINCT forecast_date) AS dates FROM demand_forecast GROUP BY ALL),
counts AS (
  SELECT count(*) AS rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM demand_forecast)) AS repeated_rows,
         count(*) FILTER (WHERE expected_demand IS NULL) AS demand_null,
         count(*) FILTER (WHERE isnan(expected_demand)) AS demand_nan,
         count(*) FILTER (WHERE expected_demand = 0) AS demand_zero,
         count(*) FILTER (WHERE expected_demand < 0) AS demand_negative,
         (SELECT count(*) FROM (SELECT DISTINCT forecast_date, store_id, product_id FROM demand_forecast)) AS keys,
         (SELECT count(*) FROM series WHERE dates < 28) AS short_series
  FROM demand_forecast
)
SELECT check_name, CAST(value AS BIGINT) AS value FROM counts
UNPIVOT (value FOR check_name IN (rows, repeated_rows, demand_null, demand_nan, demand_zero, demand_negative, keys, short_series))
"""

DAILY_SALES_SQL = "WITH " + FEATURE_ROWS + """
SELECT sale_date, CAST(sum(units) AS BIGINT) AS units, sum(revenue) AS revenue FROM features GROUP BY sale_date
"""

TOP_PRODUCTS_SQL = "WITH " + FEATURE_ROWS + """
SELECT product_id, CAST(sum(units) AS BIGINT) AS units, sum(revenue) AS revenue
FROM features GROUP BY product_id ORDER BY units DESC, product_id LIMIT 20
"""

WEEKDAY_SEASONALITY_SQL = "WITH " + FEATURE_ROWS + """
SELECT day_of_week, avg(units) AS mean_units, CAST(count(*) AS BIGINT) AS rows FROM features GROUP BY day_of_week
"""

MONTHLY_SEASONALITY_SQL = "WITH " + FEATURE_ROWS + """
SELECT month, avg(units) AS mean_units, CAST(count(*) AS BIGINT) AS rows FROM features GROUP BY month
"""

WEEKEND_SEASONALITY_SQL = "WITH " + FEATURE_ROWS + """
SELECT CAST(CASE WHEN day_of_week IN (1, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       avg(units) AS mean_units, CAST(count(*) AS BIGINT) AS rows
FROM features GROUP BY 1
"""

DATE_RANGE_SQL = "WITH " + FEATURE_ROWS + """
SELECT min(sale_date) AS first_date, max(sale_date) AS last_date, CAST(count(*) AS BIGINT) AS rows FROM features
"""

_BRONZE_SCHEMA_TEXT = (
    "sale_date:string, store_id:string, product_id:string, units:int, unit_price:double, on_promo:int, "
    "category:string, revenue:double, extract_file:string, ingested_at:timestamp, source_file:string"
)
_FEATURE_EXTRA_TEXT = ", lag_1:int, lag_7:int, moving_avg_7:double, day_of_week:int, month:int"

LAYER_PROFILE_SQL = "WITH " + FEATURE_ROWS + f"""
SELECT 'bronze' AS layer, CAST(count(*) AS BIGINT) AS rows, '{_BRONZE_SCHEMA_TEXT}' AS schema FROM sales_landing
UNION ALL
SELECT 'silver', CAST(count(*) AS BIGINT), '{_BRONZE_SCHEMA_TEXT.replace("sale_date:string", "sale_date:date", 1)}' FROM silver
UNION ALL
SELECT 'features', CAST(count(*) AS BIGINT),
       '{_BRONZE_SCHEMA_TEXT.replace("sale_date:string", "sale_date:date", 1) + _FEATURE_EXTRA_TEXT}' FROM features
"""

TEMPORAL_CUTOFF_SQL = "WITH " + CUTOFF + """
SELECT cutoff_date, rows FROM cutoff
"""

TEMPORAL_SPLIT_SQL = "WITH " + CUTOFF + """
SELECT 'train' AS split, CAST(count(*) FILTER (WHERE l.sale_date <= c.cutoff_date) AS BIGINT) AS rows, c.cutoff_date
FROM labelled l, cutoff c GROUP BY c.cutoff_date
UNION ALL
SELECT 'test', CAST(count(*) FILTER (WHERE l.sale_date > c.cutoff_date) AS BIGINT), c.cutoff_date
FROM labelled l, cutoff c GROUP BY c.cutoff_date
"""

BASELINE_FORECAST_METRICS_SQL = "WITH " + CUTOFF + """,
test AS (SELECT l.moving_avg_7 - l.target AS e, l.target AS y FROM labelled l, cutoff c WHERE l.sale_date > c.cutoff_date)
SELECT sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum(e * e) / (var_pop(y) * count(*)) END AS r2,
       CAST(count(*) AS BIGINT) AS rows
FROM test
"""

PRODUCT_SAMPLE_SQL = "WITH " + LABELLED_ROWS + """,
first_products AS (SELECT DISTINCT product_id FROM labelled ORDER BY product_id LIMIT 2)
SELECT product_id, sale_date, store_id, target AS expected_demand
FROM labelled WHERE product_id IN (SELECT product_id FROM first_products)
ORDER BY product_id, sale_date, store_id LIMIT 200
"""

DETERMINISTIC_STOCK_PROJECTION_SQL = """
WITH f AS (SELECT DISTINCT * FROM demand_forecast),
d AS (
  SELECT forecast_date, store_id, product_id,
         CASE WHEN expected_demand IS NULL THEN 0.0
              WHEN isnan(expected_demand) THEN CAST('NaN' AS DOUBLE)
              ELSE greatest(0.0, expected_demand) END AS demand
  FROM f
),
s AS (
  SELECT *, 500.0 - sum(demand) OVER (PARTITION BY store_id, product_id ORDER BY forecast_date
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stock
  FROM d
)
SELECT forecast_date, store_id, product_id,
       CASE WHEN stock < 0 THEN 1.0 ELSE 0.0 END AS stockout_probability,
       demand AS demand_p50, demand AS demand_p95, stock AS expected_stock
FROM s
"""

STOCKOUT_BY_PRODUCT_SQL = """
SELECT product_id, avg(CAST(stockout_probability AS DOUBLE)) AS avg_stockout_probability
FROM risk_report GROUP BY product_id ORDER BY avg_stockout_probability DESC, product_id LIMIT 50
"""

STOCK_BY_PRODUCT_SQL = """
SELECT product_id, avg(CAST(expected_stock AS DOUBLE)) AS avg_expected_stock
FROM risk_report GROUP BY product_id ORDER BY avg_expected_stock DESC NULLS LAST, product_id LIMIT 50
"""

DEMAND_BAND_BY_DATE_SQL = """
SELECT risk_date, avg(CAST(demand_p50 AS DOUBLE)) AS avg_demand_p50, avg(CAST(demand_p95 AS DOUBLE)) AS avg_demand_p95
FROM risk_report GROUP BY risk_date
"""

LATEST_RISK_PER_KEY_SQL = """
SELECT DISTINCT ON (risk_date, product_id, store_id) *
FROM risk_report ORDER BY risk_date, product_id, store_id, processed_at DESC
"""

SERVING_RUN_SUMMARY_SQL = """
WITH distinct_rows AS (SELECT processed_at, count(*) AS n FROM (SELECT DISTINCT * FROM risk_report) GROUP BY processed_at)
SELECT r.processed_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (r.risk_date, r.product_id, r.store_id)) AS BIGINT) AS keys,
       CAST(count(*) - any_value(d.n) AS BIGINT) AS repeated_rows,
       min(r.risk_date) AS first_date, max(r.risk_date) AS last_date
FROM risk_report r JOIN distinct_rows d ON r.processed_at = d.processed_at
GROUP BY r.processed_at
"""

SERIES_STOCKOUT_DAY_SQL = """
WITH projection AS (""" + DETERMINISTIC_STOCK_PROJECTION_SQL + """)
SELECT store_id, product_id,
       min(forecast_date) FILTER (WHERE stockout_probability >= 1.0) AS stockout_date,
       CAST(count(*) AS BIGINT) AS days, max(forecast_date) AS last_date,
       arg_max(expected_stock, forecast_date) AS final_stock
FROM projection GROUP BY store_id, product_id
"""

RISK_BY_STORE_SQL = """
SELECT store_id, avg(CAST(stockout_probability AS DOUBLE)) AS avg_stockout_probability,
       avg(CAST(expected_stock AS DOUBLE)) AS avg_expected_stock,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products, CAST(count(*) AS BIGINT) AS rows
FROM risk_report GROUP BY store_id
"""
