"""Strict parsing of sales dates written as text.

A sales date is valid when, once surrounding white space is removed, it is a
real calendar date written ``yyyy-MM-dd``. Day-first text such as
``01/02/2023`` and impossible dates such as ``2023-02-30`` are malformed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# Reasons recorded when a row is set aside for its sales date.
DATE_MISSING = "date_missing"
DATE_MALFORMED = "date_malformed"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c) -> Column:
    """The text without leading or trailing white space (spaces, tabs, line ends)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def _strict_date(text: Column) -> Column:
    # A cast takes other forms too, but reads this one faster than a parser with a pattern.
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_iso_date(c) -> Column:
    """The date a text holds, or NULL when it is missing or malformed.

    The text is first tried as delivered; only when that fails is the white
    space stripped and the text tried again, so the common case costs one
    pattern match and one parse.
    """
    c = _col(c)
    return F.coalesce(_strict_date(c), _strict_date(strip_white_space(c)))


def date_problem(c) -> Column:
    """'date_missing', 'date_malformed', or NULL when the text is a valid date."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(DATE_MISSING)).when(
        parse_iso_date(c).isNull(), F.lit(DATE_MALFORMED)
    )
