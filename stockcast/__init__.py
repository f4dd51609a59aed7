"""Spark-native retail demand and stockout-risk engine.

The library turns raw daily sales extracts into an audited bronze layer, a
cleaned silver layer and a gold feature table; trains and evaluates a
next-day demand model on a time-based split; and turns demand forecasts into
repeatable Monte Carlo estimates of stockout probability, demand percentiles
and remaining stock, with reports and Parquet, CSV and JDBC outputs.

Every operator is a lazy ``DataFrame -> DataFrame`` transform built from
Spark SQL built-ins, so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
