"""Benchmark decontamination by winnowing.

The smallest hash of a four-word gram in each window of ten words is that window's fingerprint. Windows
next to each other mostly share it, so a document is sent as one row per run of windows, and every
stretch of ten or more words shared with a benchmark item shares a fingerprint for certain. Matching runs
are extended to their windows, whose own hashes then have to match as well. An item of fewer than ten
words is one window of its own length and its own fingerprint.

The benchmark is broadcast if its windows are few, by count; otherwise both sides are shuffled. Null and
empty texts have no words and match nothing. Rows equal in id and text get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.columns import UPPER, broadcast_up_to, covered, let, row_key, split_words, whole_text, with_later

WINDOW_WORDS = 10
GRAM_WORDS = 4
#: ASCII characters that are neither letters nor digits; all others belong to words.
BETWEEN_WORDS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def _words(text: Column) -> Column:
    return split_words(text, also_lower=True, separators=BETWEEN_WORDS)


def _runs(words: Column, length: int) -> Column:
    """Runs of consecutive windows with one fingerprint: where each begins and its windows' hashes."""
    if length < WINDOW_WORDS:
        return let(with_later(words, range(1, length), F.xxhash64), lambda grams: F.transform(
            F.slice(grams, F.lit(1), F.greatest(F.size(grams) - (length - 1), F.lit(0))),
            lambda gram, at: F.struct(gram.alias("fingerprint"), at.alias("at"), F.array(gram).alias("windows")),
        ))
    spare = WINDOW_WORDS - GRAM_WORDS

    def cut(grams: Column, marks: Column) -> Column:
        count = F.size(grams) - (WINDOW_WORDS - 1)
        begins = F.array_compact(F.transform(
            marks, lambda mark, i: F.when((i < count) & ((i == 0) | (mark != F.get(marks, i - 1))), i)
        ))
        # Three overlapping grams cover a window's ten words.
        window = lambda i: F.xxhash64(F.get(grams, i), F.get(grams, i + spare // 2), F.get(grams, i + spare))
        return let(begins, lambda b: F.transform(b, lambda at, k: F.struct(
            F.get(marks, at).alias("fingerprint"),
            at.alias("at"),
            F.transform(F.sequence(at, F.coalesce(F.get(b, k + 1), count) - 1), window).alias("windows"),
        )))

    return let(
        with_later(words, range(1, GRAM_WORDS), F.xxhash64),
        lambda grams: let(with_later(grams, range(1, spare + 1), F.least), lambda marks: cut(grams, marks)),
    )


def _windows(rows: DataFrame, length: int, *keep: str) -> DataFrame:
    runs = rows.select(*keep, F.explode(_runs(F.col("words"), length)).alias("run"))
    return runs.select(*keep, "run.*", F.lit(length).alias("length"))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, broadcast_windows: int = 500_000) -> DataFrame:
    """One row per document that shares a window with the benchmark: ``key``, covered words and item ids."""
    items = benchmark.select("item_id", _words(whole_text()).alias("words")).withColumn("n", F.size("words")).where("n > 0")
    lengths = sorted({min(r.n, WINDOW_WORDS) for r in items.select(F.least("n", F.lit(WINDOW_WORDS)).alias("n")).distinct().collect()})
    texts = docs.select(row_key().alias("key"), _words(whole_text()).alias("words"))
    hits = None
    for length in lengths:
        chosen = items.where(F.least("n", F.lit(WINDOW_WORDS)) == length)
        wanted = (
            _windows(chosen, length, "item_id")
            .select("fingerprint", F.explode("windows").alias("window"), "item_id")
            .groupBy("fingerprint", "window")
            .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
        )
        marks = broadcast_up_to(wanted.select("fingerprint").distinct(), broadcast_windows)
        near = _windows(texts, length, "key").join(marks, "fingerprint", "left_semi")
        found = (
            near.select("key", "length", "fingerprint", "at", F.posexplode("windows").alias("i", "window"))
            .join(broadcast_up_to(wanted, broadcast_windows), ["fingerprint", "window"])
            .select("key", "length", (F.col("at") + F.col("i")).alias("at"), "items")
        )
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        return docs.select(row_key().alias("key"), F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items")).limit(0)
    # Every covered word once, then each document's words and items.
    places = hits.select("key", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("at")) if lengths != [WINDOW_WORDS] else hits
    words = places.groupBy("key").agg(F.array_sort(F.collect_set("at")).alias("starts"))
    words = words.select("key", covered(F.col("starts"), 1 if lengths != [WINDOW_WORDS] else WINDOW_WORDS).alias("n_hit"))
    named = hits.select("key", F.explode("items").alias("item")).distinct().groupBy("key").agg(F.array_sort(F.collect_list("item")).alias("items"))
    # Benchmark rows without an id have no name to list, but their passages count.
    return words.join(named, "key", "left").withColumn("items", F.coalesce("items", F.array().cast("array<string>")))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document with its words, the words inside benchmark windows, and the items they come from."""
    counted = docs.select("doc_id", row_key().alias("key"), F.size(_words(whole_text())).cast("long").alias("n_words"))
    return (
        counted.join(find_overlaps(docs, benchmark), "key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
        .withColumn("contaminated", F.col("n_hit") > 0)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns."""
    hit = find_overlaps(docs, benchmark).select(F.col("key").alias("_key"))
    return docs.withColumn("_row", row_key()).join(hit, F.col("_row") == F.col("_key"), "left_anti").drop("_row")
