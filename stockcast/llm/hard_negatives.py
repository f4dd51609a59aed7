"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

All vectors are laid along a Hilbert curve through their space, so neighbours on the curve are alike, and stored as
Parquet in blocks with a zone map, the least and greatest value of each dimension. From it, interval arithmetic
bounds the inner products that an anchor can have with a block, and an anchor only reads the blocks that may
hold a score inside one of its windows: first for the best rows of its own label, then for each of those positives
the range of scores just below it. Nothing is approximate; where vectors point in all directions, the bounds
exclude little and most blocks are read.

Blocks form shelves of bounded size. Every shelf is held by one task and all anchors pass by it, so blocks are
shuffled once however many anchors there are, and a common vector or label is spread like any other.

Rows with a null id or label, or a null or non-finite component, take no part, nor do empty vectors. Shorter vectors
count as ending in zeros. Repeated rows count once; different vectors must not share an id. Without usable
rows the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.plans.workspace import run_folder

BLOCK_ROWS = 512
SHELF_ROWS = 131_072
#: Bits per dimension of a place on the curve.
CURVE_BITS = 2
#: Anchors scored together.
TILE_ROWS = 32
HIGHEST = 2**62


def curve_places(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """The place of each row of ``cells`` on a Hilbert curve, as bits in order; values have ``bits`` bits.

    Skilling's method: undo the rotations and reflections of every level, then the Gray code.
    """
    x = cells.T.astype(np.uint8)
    levels = [1 << b for b in range(bits - 1, 0, -1)]
    for level in levels:
        for i in range(len(x)):
            turned, below = (x[i] & level) > 0, np.uint8(level - 1)
            swapped = np.where(turned, np.uint8(0), (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turned, below, swapped)
            x[i] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    last = np.zeros_like(x[0])
    for level in levels:
        last ^= np.where(x[-1] & level, np.uint8(level - 1), np.uint8(0))
    x ^= last
    return np.concatenate([(x >> b) & 1 for b in range(bits - 1, -1, -1)]).T


def matrix(vectors: Iterable[np.ndarray], width: int, kind: str = "i8") -> np.ndarray:
    """Vectors as rows, the shorter ones filled up with zeros."""
    rows = [np.asarray(v) for v in vectors]
    out = np.zeros((len(rows), width), kind)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def curve_key(vector: Column, width: int, top: int) -> Column:
    """Sorts vectors of whole numbers up to ``top`` in size along the curve."""
    @F.pandas_udf("binary")
    def of(vectors: pd.Series) -> pd.Series:
        cells = (matrix(vectors, width).clip(-top, top) + top) * (1 << CURVE_BITS) // (2 * top + 1)
        return pd.Series([row.tobytes() for row in np.packbits(curve_places(cells), axis=1)], dtype=object)

    return of(vector)


def _pack(width: int) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Blocks with zone maps from rows in the order of the curve; a repeated row follows its twin and goes."""
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shelf, before, held = TaskContext.get().partitionId(), None, []

        def block() -> pd.DataFrame:
            ids, labels, asks, vectors = zip(*held)
            values = matrix(vectors, width)
            held.clear()
            return pd.DataFrame({
                "shelf": [shelf], "ids": [np.array(ids)], "labels": [np.array(labels)], "asks": [np.array(asks)],
                "vectors": [values.ravel()], "low": [values.min(0)], "high": [values.max(0)],
            })

        for batch in batches:
            for row in zip(batch["id"], batch["label"], batch["asks"], batch["vector"]):
                if row[0] != before:
                    held.append(row)
                    before = row[0]
                if len(held) == BLOCK_ROWS:
                    yield block()
        if held:
            yield block()

    return run


def best(scores: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Places of the ``keep`` highest scores in order, of equal ones the smaller ids."""
    among = np.arange(len(scores))
    if len(scores) > keep:
        among = np.flatnonzero(scores >= np.partition(scores, -keep)[-keep])
    return among[np.lexsort((ids[among], -scores[among]))[:keep]]


def _anchors(width: int, keep: int) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The anchors of each block, with the score that their positives reach at least: what the block itself offers."""
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, labels, asks, vectors in zip(batch["ids"], batch["labels"], batch["asks"], batch["vectors"]):
                values, out = vectors.reshape(-1, width), []
                for i in np.flatnonzero(asks):
                    scores = values[(labels == labels[i]) & (ids != ids[i])] @ values[i]
                    least = np.partition(scores, -keep)[-keep] if len(scores) >= keep else -HIGHEST
                    out.append((ids[i], labels[i], values[i], [least], [HIGHEST]))
                yield pd.DataFrame(out, columns=["id", "label", "vector", "low", "high"])

    return run


class Shelf:
    """Consecutive blocks of the curve, held by one task."""

    def __init__(self, blocks: pd.DataFrame, width: int, kind: str):
        self.ids, self.labels = np.concatenate(list(blocks["ids"])), np.concatenate(list(blocks["labels"]))
        self.vectors = np.concatenate([v.astype(kind) for v in blocks["vectors"]]).reshape(-1, width)
        self.low, self.high = (np.stack(list(blocks[side])).astype(kind) for side in ("low", "high"))
        self.ends = np.cumsum([len(ids) for ids in blocks["ids"]])

    def needed(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each anchor and block, whether the block may hold a score inside one of the anchor's windows."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        most, least = up @ self.high.T + down @ self.low.T, up @ self.low.T + down @ self.high.T
        return ((most[:, :, None] >= low[:, None]) & (least[:, :, None] <= high[:, None])).any(2)

    def search(self, asking: pd.DataFrame, same_label: bool, keep: int) -> Iterator[tuple[int, int, int, int]]:
        """(anchor, window, id, score) for the ``keep`` best rows in each window of each anchor."""
        anchors = matrix(asking["vector"], self.vectors.shape[1], self.vectors.dtype)
        lows, highs = (list(asking[side]) for side in ("low", "high"))
        for start in range(0, len(anchors), TILE_ROWS):
            tile = slice(start, start + TILE_ROWS)
            most = max(map(len, lows[tile]))
            # Anchors with fewer windows repeat their last one here.
            low, high = (np.array([[*w, *[w[-1]] * (most - len(w))] for w in side[tile]]) for side in (lows, highs))
            blocks = self.needed(anchors[tile], low, high).any(0)
            read = slice(None) if blocks.all() else np.repeat(blocks, np.diff(self.ends, prepend=0))
            ids, labels = self.ids[read], self.labels[read]
            scores = (anchors[tile] @ self.vectors[read].T).astype("i8")
            for row, anchor, label, window_low, window_high in zip(
                scores, asking["id"][tile], asking["label"][tile], lows[tile], highs[tile]
            ):
                fit = np.flatnonzero(((labels == label) == same_label) & (ids != anchor) & (row >= min(window_low)))
                row, own = row[fit], ids[fit]
                for window, (lowest, highest) in enumerate(zip(window_low, window_high)):
                    inside = np.flatnonzero((row >= lowest) & (row <= highest))
                    for i in inside[best(row[inside], own[inside], keep)]:
                        yield anchor, window, own[i], row[i]


def _pass_by(width: int, kind: str, same_label: bool, keep: int) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Searches shelves; rows come shelf by shelf, each shelf's blocks before its anchors."""
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, blocks, shelf = None, [], None
        for batch in batches:
            for (now, asking), rows in batch.groupby(["shelf", "asking"]):
                if now != number:
                    number, blocks, shelf = now, [], None
                if not asking:
                    blocks.append(rows)
                elif blocks:
                    shelf = shelf or Shelf(pd.concat(blocks), width, kind)
                    rows = rows.reset_index(drop=True)
                    yield pd.DataFrame(shelf.search(rows, same_label, keep), columns=["anchor", "window", "id", "score"])

    return run


def search(blocks: DataFrame, anchors: DataFrame, shelves: int, width: int, kind: str, same_label: bool, keep: int) -> DataFrame:
    """The ``keep`` best rows in each window of each anchor: ``anchor``, ``window``, ``rank``, ``id``, ``score``."""
    none, numbers = F.lit(None), F.explode(F.sequence(F.lit(0), F.lit(shelves - 1)))
    standing = blocks.select(
        "shelf", F.lit(False).alias("asking"), "ids", "labels", "vectors", "low", "high",
        none.cast("long").alias("id"), none.cast("long").alias("label"), none.cast("array<long>").alias("vector"),
    )
    passing = anchors.select(
        numbers.alias("shelf"), F.lit(True).alias("asking"), *(none.cast("array<long>").alias(c) for c in ("ids", "labels", "vectors")),
        "low", "high", "id", "label", "vector",
    )
    rows = standing.unionByName(passing).repartition(shelves, "shelf").sortWithinPartitions("shelf", "asking")
    found = rows.mapInPandas(_pass_by(width, kind, same_label, keep), "anchor long, window int, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine(
    rows: DataFrame, asks: Column, scale: int = 256, positives: int = 5, negatives: int = 5, closeness: tuple[int, int] = (80, 100)
) -> DataFrame:
    """For the rows that meet ``asks``, their best positives and each one's hard negatives.

    ``rows`` has ``id``, ``label`` (a whole number) and ``vector``; components are multiplied by ``scale`` and rounded
    down, so scores are whole numbers that every machine computes alike. A negative scores at most what the
    positive does and at least the share ``closeness`` of it.
    """
    spark = rows.sparkSession
    numbers = F.col("vector").cast("array<double>")
    known = ~F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & (F.size("vector") > 0)
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & known).select(
        F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.coalesce(asks, F.lit(False)).alias("asks"),
        F.transform(numbers, lambda x: F.floor(x * scale)).alias("vector"),
    )
    count, width, top = usable.agg(
        F.count("*"), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))
    ).first()
    wanted = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not count:
        return spark.createDataFrame([], wanted)
    # The shortest kind of number that holds every score exactly.
    kind = next((k for k, bits in (("f4", 24), ("f8", 53)) if width * top * top < 2**bits), "i8")
    folder = run_folder(spark, "hard_negatives")
    shelves = max(spark.sparkContext.defaultParallelism, -(-count // SHELF_ROWS))
    curve = usable.withColumn("place", curve_key(F.col("vector"), width, top))
    layout = "shelf int, ids array<long>, labels array<long>, asks array<boolean>, vectors array<long>, low array<long>, high array<long>"
    order = ["place", "id", "label"]
    curve.repartitionByRange(shelves, *order).sortWithinPartitions(*order).mapInPandas(_pack(width), layout).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    shelves = blocks.agg(F.max("shelf")).first()[0] + 1
    blocks.select("ids", "labels", "asks", "vectors").mapInPandas(
        _anchors(width, positives), "id long, label long, vector array<long>, low array<long>, high array<long>"
    ).write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")
    search(blocks, anchors, shelves, width, kind, True, positives).write.parquet(f"{folder}/positives")
    near = spark.read.parquet(f"{folder}/positives")
    least, of = closeness
    windows = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "score")))["score"].alias("high"))
    below = F.transform("high", lambda s: F.ceil(s * least / of))
    ranged = anchors.drop("low", "high").join(windows, F.col("id") == F.col("anchor")).withColumn("low", below)
    hard = search(blocks, ranged, shelves, width, kind, False, negatives)
    positive = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(positive, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
