"""Near copies by SimHash: fingerprints at most a few bits apart, and the groups they connect.

Exact copies share a fingerprint, so only distinct fingerprints are compared. Cut into one block more
than the bits that may differ, two close fingerprints agree in at least one block; those that agree are
compared exactly, tile by tile, with exclusive-or and bit counts. They are sorted by population count, and
tile pairs whose counts lie further apart than the radius are skipped. A block value that many fingerprints
share is dealt out as pairs of parts, so no task holds more than two parts. Each task sends on a spanning
forest of its links, which grows with the fingerprints and not with their pairs.

A text without words has fingerprint zero and links like any other; null text counts as empty. Null ids
sort last. Rows equal in id and text count as one document when copies are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.columns import whole_text

SHINGLE_WORDS = 3
MAX_BITS = 3
PART_ROWS = 20_000
TILE_ROWS = 1024


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's word shingles."""
    words = text.encode().lower().split()  # on bytes, both only know ASCII
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    ones, total = np.zeros(64, np.int64), 0
    while chunk := list(islice(shingles, 1 << 16)):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in chunk], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(chunk)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of every pair (a, b); ``root`` names each member's smallest one."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def close_links(prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is at most ``max_bits`` apart; ``prints`` is sorted by population count."""
    counts, root, n = np.bitwise_count(prints).astype(int), np.arange(len(prints)), len(prints)
    for i in range(0, n, TILE_ROWS):
        end = min(i + TILE_ROWS, n)
        for j in range(i, n, TILE_ROWS):
            if counts[j] - counts[end - 1] > max_bits:
                break
            a, b = np.nonzero(np.bitwise_count(prints[i:end, None] ^ prints[None, j : j + TILE_ROWS]) <= max_bits)
            apart = a + i < b + j
            _unite(root, a[apart] + i, b[apart] + j)
    linked = np.flatnonzero(root != np.arange(n))
    return prints[linked], prints[root[linked]]


def _link_parts(max_bits: int) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Links within each run of rows with the same ``part``; a run may span batches."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        edges = np.flatnonzero(np.diff(rows["part"].to_numpy(), prepend=-1, append=-1))
        found = [close_links(prints[i:j], max_bits) for i, j in zip(edges[:-1], edges[1:]) if j - i > 1]
        a, b = (np.concatenate([f[side] for f in found] or [prints[:0]]).view(np.int64) for side in (0, 1))
        return pd.DataFrame({"a": a, "b": b})

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            if len(rows):
                last = rows["part"].to_numpy() == rows["part"].iloc[-1]
                yield links(rows[~last])
                held = rows[last]
        if held is not None:
            yield links(held)

    return run


def find_links(prints: DataFrame, max_bits: int = MAX_BITS, part_rows: int = PART_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``max_bits`` apart."""
    blocks, width = max_bits + 1, 64 // (max_bits + 1)
    # The last block also takes the bits that are left over.
    value = [F.shiftrightunsigned("fingerprint", i * width) for i in range(blocks)]
    value = [v.bitwiseAND(F.lit((1 << width) - 1)) if i < blocks - 1 else v for i, v in enumerate(value)]
    shared = prints.select("fingerprint", F.posexplode(F.array(*value)).alias("block", "value"))
    crowded = shared.groupBy("block", "value").count().where(F.col("count") > part_rows)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / part_rows).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    dealt = (
        shared.join(crowded, ["block", "value"], "left")
        .select("fingerprint", "block", "value", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select(
            "fingerprint",
            F.shiftrightunsigned(F.xxhash64("block", "value", F.least("own", "other"), F.greatest("own", "other")), 1).alias("part"),
        )
    )
    sorted_parts = dealt.repartition("part").sortWithinPartitions("part", F.bit_count("fingerprint"))
    return sorted_parts.mapInPandas(_link_parts(max_bits), "a long, b long").distinct()


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links from each node's larger (or smaller) neighbours to its smallest neighbour, itself included."""
    ends = links.select("a", "b").union(links.select("b", "a")) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = ends.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    moved = ends.join(smallest, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.where("a != b").distinct()


def connect(links: DataFrame) -> DataFrame:
    """Each linked node ``a`` with the smallest node ``b`` that it reaches.

    Large and small stars in turn shorten all paths until every node hangs on its smallest one. Each
    round is written to the shared checkpoint folder, so a lost executor costs one round at most.
    """
    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    links = links.checkpoint()
    before, now = None, state(links)
    while now[0] and now != before:
        links = _star(_star(links, larger=True), larger=False).checkpoint()
        before, now = now, state(links)
    return links


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, part_rows: int = PART_ROWS) -> DataFrame:
    """Each document's ``key``, ``fingerprint`` and ``first``, the key of the first document it connects to.

    A key is (id is null, id, hash of the text).
    """
    key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64(whole_text()).alias("text_hash"))
    prints = docs.select(key.alias("key"), fingerprints(whole_text(), shingle_words).alias("fingerprint")).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    groups = connect(find_links(classes.select("fingerprint"), max_bits, part_rows)).select(F.col("a").alias("fingerprint"), F.col("b").alias("group"))
    grouped = classes.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    firsts = grouped.groupBy("group").agg(F.min("first").alias("first"))
    return prints.join(grouped.select("fingerprint", "group").join(firsts, "group").drop("group"), "fingerprint")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The first document of each group of near copies, with all its columns."""
    kept = near_copies(docs, shingle_words, max_bits).where("key = first").select(F.col("key").alias("_first")).distinct()
    own = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64(whole_text()).alias("text_hash"))
    return docs.withColumn("_key", own).join(kept, F.col("_key") == F.col("_first"), "left_semi").dropDuplicates(["_key"]).drop("_key")
