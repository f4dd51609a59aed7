"""Column-level helpers built only from Spark SQL built-ins."""

from stockcast.functions.dates import date_problem, parse_iso_date, strip_white_space

__all__ = [
    "date_problem",
    "parse_iso_date",
    "strip_white_space",
]
