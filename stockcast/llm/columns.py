"""Column helpers shared by the text operators: words, runs of words and running totals inside arrays.

Everything here is built from Spark's own functions, so it stays in the JVM and works on one row at a
time: no shuffle, and rows that share an id never mix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def has_word(text: Column) -> Column:
    """True if anything but white space is in the text."""
    return F.ltrim(text, F.lit(WHITE_SPACE)) != ""


def split_words(text: Column, also_lower: bool = False, separators: str = WHITE_SPACE) -> Column:
    """Runs of characters other than ``separators``; ``also_lower`` lower-cases A to Z only."""
    old, new = separators, " " * len(separators)
    if also_lower:
        old, new = old + UPPER, new + UPPER.lower()
    return F.array_remove(F.split(F.translate(text, old, new), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), lambda v: body(v)), F.lit(0))


def with_later(values: Column, offsets: Iterable[int], combine: Callable[..., Column]) -> Column:
    """Each element combined with those ``offsets`` places later; past the end they are null.

    Hashes and minimums skip nulls, so the last results cover the shorter runs that are left.
    """
    return let(
        values,
        lambda v: F.transform(v, lambda x, i: combine(x, *(F.get(v, i + offset) for offset in offsets))),
    )


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of up to 2^28 elements, under an associative ``combine`` that ignores 0.

    Each step makes the stretch that an element covers 16 times as long, so the cost is n log n.
    """
    def longer(v: Column, step: int) -> Column:
        earlier = lambda i: (F.coalesce(F.get(v, i - k * step), F.lit(0)) for k in range(1, 16))
        return F.transform(v, lambda x, i: reduce(combine, earlier(i), x))

    for step in (16**k for k in range(7)):
        values = let(values, lambda v, step=step: F.when(F.size(v) > step, longer(v, step)).otherwise(v))
    return values


def covered(starts: Column, width: int) -> Column:
    """Places covered by stretches of ``width`` that begin at the sorted, distinct ``starts``."""
    return let(
        starts,
        lambda v: F.aggregate(
            F.zip_with(v, F.slice(v, F.lit(2), F.size(v)), lambda a, b: F.least(b - a, F.lit(width))),
            F.lit(0).cast("long"),
            lambda total, x: total + x,
        ),
    )


def row_key(column: str = "text") -> Column:
    """What tells documents apart when ids are null or repeated: the id and a hash of the text."""
    return F.struct(F.col("doc_id"), F.xxhash64(whole_text(column)).alias("text_hash"))


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows; beyond that Spark shuffles both sides."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
