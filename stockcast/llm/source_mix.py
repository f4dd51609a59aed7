"""Mixing sources to target weights with a time-varying curriculum.

Every source has a weight at the start and at the end of training. The integral of that line is the
source's share of the token budget; no source is used more than ``max_epochs`` times, and what it cannot
give is shared among the others by weight. Inverting a source's cumulative demand tells when its n-th
token is due, so each document gets its training positions (0 is the start, 1 the end) from the tokens
of its source that come before it in a fixed random order. Range-sorting by position gives the order.

The order within a source comes from a hash of the id, so reruns agree. Null and empty texts have size
zero and are never taken; a null source is a source of its own, the last. Repeated rows are documents
of their own. Sums run over buckets of a source's hash range, so the largest source is never sorted in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.llm.columns import split_words, whole_text

#: (weight at the start, weight at the end) of the first, second, third source and so on, repeating.
SCHEDULES = ((6.0, 4.0), (1.5, 2.5), (1.0, 1.0))


def text_size(column: str = "text") -> Column:
    """Tokens of a document, counted as words."""
    return F.size(split_words(whole_text(column))).cast("long")


def source_targets(
    sizes: DataFrame,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
    budget: float = 1.5,
    max_epochs: int = 2,
) -> DataFrame:
    """One row per source: its size, schedule and target, from rows of (source, size).

    Only sources reach the windows here, one row each.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    schedule = F.get(F.array(*(F.struct(F.lit(a), F.lit(b)) for a, b in schedules)), rank % len(schedules))
    planned = sources.select("source", "source_size", schedule.alias("s")).select(
        "source",
        "source_size",
        F.col("s.col1").alias("first_weight"),
        F.col("s.col2").alias("last_weight"),
        ((F.col("s.col1") + F.col("s.col2")) / 2).alias("weight"),
        (max_epochs * F.col("source_size")).alias("most"),
    )
    # The sources that run out first are those with the least to give per weight. What is left of the
    # budget per weight, once they are full, is the level up to which all others are served.
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = budget * F.sum("source_size").over(everything) - (F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most"))
    level = left / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (
        planned.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))).over(everything))
        .withColumn("target", F.coalesce(F.least(F.col("most"), F.col("level") * F.col("weight")), F.col("most")).cast("double"))
        .select("source", "source_size", "first_weight", "last_weight", "target")
    )


def _due(share: Column) -> Column:
    """When a source has given ``share`` of its target: the inverse of its integrated, normalised schedule."""
    first = 2 * F.col("first_weight") / (F.col("first_weight") + F.col("last_weight"))
    slope = 2 - 2 * first
    root = F.sqrt(F.greatest(first * first + 2 * slope * share, F.lit(0.0)))
    return F.when(F.abs(slope) < 1e-9, share).otherwise((root - first) / slope)


def training_positions(
    docs: DataFrame,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
    budget: float = 1.5,
    max_epochs: int = 2,
    rows_per_bucket: int = 20_000,
) -> DataFrame:
    """``docs`` (doc_id, source, size and any others) with the target of its source and its ``positions``.

    A document whose tokens straddle the end of the target is taken if its middle is still due, so a
    source misses its target by half a document at most.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    targets = source_targets(sizes, schedules, budget, max_epochs)
    bits = max(0, math.ceil(math.log2(max(1, docs.count() / rows_per_bucket))))
    shuffled = F.xxhash64(F.lit("training order"), F.col("doc_id"))
    placed = docs.withColumn("_order", shuffled).withColumn(
        "_place", F.struct("source", F.shiftrightunsigned("_order", 64 - bits).alias("bucket") if bits else F.lit(0).cast("long").alias("bucket"))
    )
    buckets = placed.groupBy("_place").agg(F.sum("size").alias("_bucket_size"))
    earlier = Window.partitionBy("_place.source").orderBy("_place.bucket")
    buckets = buckets.select(
        "_place", (F.sum("_bucket_size").over(earlier) - F.col("_bucket_size")).alias("_before_bucket")
    )
    facts = buckets.join(
        targets.select(F.struct("source").alias("_source"), F.struct("source_size", "first_weight", "last_weight", "target").alias("_plan")),
        F.struct("_place.source") == F.col("_source"),
    ).drop("_source")
    within = Window.partitionBy("_place").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumn("_middle", F.sum("size").over(within) - F.col("size") / 2)
    kept = [c for c in docs.columns if c not in ("source_size", "target", "positions", "first_weight", "last_weight")]
    joined = summed.join(facts, "_place").select(*kept, "_plan.*", (F.col("_middle") + F.col("_before_bucket")).alias("_middle"))
    tokens = [F.col("_middle") + epoch * F.col("source_size") for epoch in range(max_epochs)]
    taken = F.array(*(F.when((F.col("size") > 0) & (t < F.col("target")), _due(t / F.col("target"))) for t in tokens))
    return joined.select(*kept, "source_size", "target", F.array_compact(taken).alias("positions"))


def training_order(positioned: DataFrame) -> DataFrame:
    """One row per use of a document, range-sorted by ``position``."""
    spread = positioned.withColumn("position", F.explode("positions")).drop("positions")
    return spread.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")


def numbered(order: DataFrame) -> DataFrame:
    """The :func:`training_order` with each row's ``place`` in it, from 0.

    The sorted ranges are stored, so they are numbered as they are: each by itself, from where the ranges before it end.
    """
    stored = order.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    in_range = stored.withColumn("_range", F.shiftright("_row", 33))
    ranges = in_range.groupBy("_range").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    place = F.col("_before") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return in_range.join(ranges.select("_range", before.alias("_before")), "_range").withColumn("place", place).drop("_row", "_range", "_before")
