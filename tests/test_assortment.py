"""Reports on sales in their latest version against DuckDB SQL, and their laws."""

import duckdb
import pytest

from stockcast.plans import assortment_sql as sql
from stockcast.plans import queries as q

from tests.helpers import rows_of

CASES = {
    "sales_cube": sql.SALES_CUBE_SQL,
    "inventory_classes": sql.INVENTORY_CLASSES_SQL,
    "promotion_uplift": sql.PROMOTION_UPLIFT_SQL,
    "stream_daily_sales": sql.STREAM_DAILY_SALES_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb_sql(spark, data_dir, tables, name):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sales_landing AS SELECT * FROM '{data_dir}/{tables}/sales_landing.parquet'")
    expected = rows_of(con.execute(CASES[name]).fetchall(), 4)
    assert rows_of(getattr(q, name)(spark, f"{data_dir}/{tables}").collect(), 4) == expected


def test_volatility_rows_and_errors_agree_with_the_training_report(spark, data_dir):
    report = q.train_demand_model(spark, f"{data_dir}/sf0.001").first()
    rows = q.measure_demand_volatility(spark, f"{data_dir}/sf0.001").collect()
    assert sum(r.rows for r in rows) == report.n_test
    assert sum(r.rmse**2 * r.rows for r in rows) / report.n_test == pytest.approx(report.rmse**2)
    assert all(r.rmse >= abs(r.bias) - 1e-9 for r in rows)
