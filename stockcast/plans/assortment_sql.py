"""DuckDB SQL stating what the reports on sales in their latest version return.

``sales_landing`` is registered as a view. Each sale counts once: of its latest extract the row with most
units, then with the largest known revenue.
"""

from stockcast.plans.duckdb_sql import SILVER_ROWS


def _latest(then: str) -> str:
    return f"""WITH {SILVER_ROWS},
latest AS (
  SELECT * REPLACE (CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
                    regexp_replace(product_id, '^\\s+|\\s+$', '', 'g') AS product_id)
  FROM silver
  QUALIFY row_number() OVER (
    PARTITION BY sale_date, store_id, silver.product_id
    ORDER BY extract_file DESC, units DESC, CASE WHEN isnan(silver.revenue) THEN NULL ELSE silver.revenue END DESC NULLS LAST, {then}) = 1
)"""


SALES_CUBE_SQL = _latest("category ASC") + r""",
cut AS (SELECT date_trunc('month', sale_date)::DATE AS month, store_id,
               lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category, product_id, units, revenue FROM latest)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(store_id) = 0 THEN 'store_id' END,
                CASE WHEN grouping(category) = 0 THEN 'category' END), ''), 'total') AS level,
       month, store_id, category, count(DISTINCT product_id), sum(units)::BIGINT, sum(revenue)
FROM cut GROUP BY CUBE (month, store_id, category)
"""

INVENTORY_CLASSES_SQL = _latest("on_promo DESC") + """,
monthly AS (SELECT product_id, date_trunc('month', sale_date) AS month, sum(units) AS units, coalesce(sum(revenue), 0) AS revenue
            FROM latest GROUP BY ALL),
spans AS (SELECT product_id, min(month) AS first, (SELECT max(month) FROM monthly) AS last, sum(revenue) AS revenue FROM monthly GROUP BY 1),
filled AS (SELECT product_id, coalesce(units, 0) AS units
           FROM (SELECT product_id, unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS month FROM spans) LEFT JOIN monthly USING (product_id, month)),
steady AS (SELECT product_id, sum(units)::BIGINT AS units, stddev_pop(units) / nullif(avg(units), 0) AS variation FROM filled GROUP BY 1),
ranked AS (SELECT *, coalesce(sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
                  sum(revenue) OVER () AS total FROM spans)
SELECT product_id, units, revenue, CASE WHEN before < 0.8 * total THEN 'A' WHEN before < 0.95 * total THEN 'B' ELSE 'C' END, variation,
       CASE WHEN variation <= 0.5 THEN 'X' WHEN variation <= 1 THEN 'Y' ELSE 'Z' END
FROM ranked JOIN steady USING (product_id)
"""

PROMOTION_UPLIFT_SQL = _latest("on_promo DESC NULLS LAST") + """,
usable AS (SELECT *, dayofweek(sale_date) AS weekday, date_trunc('month', sale_date) AS month FROM latest
           WHERE on_promo IN (0, 1) AND revenue IS NOT NULL),
plain AS (SELECT store_id, product_id, weekday, month, avg(units) AS units, avg(revenue) AS revenue FROM usable WHERE on_promo = 0 GROUP BY ALL)
SELECT product_id, count(*), sum(u.units)::BIGINT, sum(p.units), sum(u.units) / nullif(sum(p.units), 0) - 1,
       sum(u.revenue), sum(p.revenue), sum(u.revenue) / nullif(sum(p.revenue), 0) - 1
FROM usable u JOIN plain p USING (store_id, product_id, weekday, month) WHERE on_promo = 1 GROUP BY product_id
"""

STREAM_DAILY_SALES_SQL = _latest("on_promo DESC") + """
SELECT sale_date, count(*), sum(units)::BIGINT, sum(revenue) FROM latest GROUP BY sale_date
"""
