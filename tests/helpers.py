"""Small helpers for comparing result rows."""

import datetime
import decimal
import math


def norm(value, digits=6):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(records, digits=6):
    """Rows as a sorted list of normalised tuples (a multiset)."""
    out = [tuple(norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
