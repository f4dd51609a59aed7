"""Removes lines that repeat an earlier line of the corpus, exactly or up to one edited character.

Lines are ordered by document id and place. A line goes if an earlier line is equal or, for lines of at
least ``NEAR_CHARS`` characters, one insertion, deletion or replacement away. Near lines meet by their
deletion neighbourhoods: each line is sent under its own hash and under the hash of every variant with
one character deleted. A pair then shares a hash, and its edit distance is verified on the texts.

Two lines one edit apart also share their first or their second half. Only lines that do so with another
line can have such a partner, so only they send their variants: no pair is lost. Lines sharing a variant
with the same place deleted differ in one character only, so their number is bounded by the alphabet.

Blank lines stay as they are. Null text stays null. Rows equal in id and text count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.llm.columns import broadcast_up_to, has_word, let, row_key, running, whole_text

NEAR_CHARS = 20


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank: where it stands, its text and a 128-bit key."""
    lines = docs.select(row_key().alias("document"), F.posexplode(F.split(whole_text(), "\n")).alias("line", "text"))
    return lines.where(has_word(F.col("text"))).select(
        F.struct("document", "line").alias("at"), "text", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")
    )


def _halves(text: Column) -> Column:
    """Hashes of the halves by which lines one edit apart meet, whether or not their lengths differ."""
    half = lambda shorter: F.greatest(F.floor((F.length(text) - shorter - 1) / 2), F.lit(0)).cast("int")
    return F.array_distinct(F.array(*(
        F.xxhash64(F.lit(side), part(text, half(shorter))) for shorter in (0, 1) for side, part in enumerate((F.left, F.right))
    )))


def _variants(text: Column) -> Column:
    """(place deleted, hash) of the line and of all its variants; the line's own place is -1.

    A line's hash is the exclusive-or over its characters and their places, so running totals from both
    ends give all variants of a long line in almost linear time.
    """
    def of(kept: Column, moved: Column) -> Column:
        last = F.size(kept) - 1
        variants = F.transform(moved, lambda x, i: F.struct(
            i.alias("place"),
            F.coalesce(F.get(kept, i - 1), F.lit(0)).bitwiseXOR(F.get(moved, last)).bitwiseXOR(x).alias("hash"),
        ))
        return F.concat(F.array(F.struct(F.lit(-1).alias("place"), F.get(kept, last).alias("hash"))), variants)

    total = lambda chars, shift: running(F.transform(chars, lambda c, i: F.xxhash64(i - shift, c)), lambda x, y: x.bitwiseXOR(y))
    characters = F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))
    return let(characters, lambda chars: let(total(chars, 0), lambda kept: let(total(chars, 1), lambda moved: of(kept, moved))))


def near_repeats(lines: DataFrame, broadcast_lines: int = 500_000) -> DataFrame:
    """Keys (a, b) of the distinct lines that have an earlier line one edit away."""
    long = lines.where(F.length("text") >= NEAR_CHARS)
    halves = long.select("a", "b", F.explode(_halves(F.col("text"))).alias("half"))
    shared = halves.groupBy("half").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low != high").select("half")
    meeting = halves.join(broadcast_up_to(shared.checkpoint(), broadcast_lines), "half", "left_semi").select("a", "b").distinct()
    candidates = long.join(broadcast_up_to(meeting.checkpoint(), broadcast_lines), ["a", "b"], "left_semi")
    # After a sort, the ids that Spark hands out keep the order of the lines.
    numbered = (
        candidates.groupBy("a", "b").agg(F.min("at").alias("first"), F.min("text").alias("text"))
        .sort("first").select("a", "b", "text", F.monotonically_increasing_id().alias("id")).checkpoint()
    )
    # A fixed number of partitions, since each line grows by its length.
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = numbered.repartition(partitions, "id").select("id", F.inline(_variants(F.col("text"))))
    same_hash, same_place = Window.partitionBy("hash"), Window.partitionBy("hash", "place")
    whole = F.col("place") == -1
    pairs = variants.select(
        "id",
        F.array(
            F.min("id").over(same_place),  # one character replaced
            F.min(F.when(whole, F.col("id"))).over(same_hash),  # a character more than the other
            F.when(whole, F.min("id").over(same_hash)),  # a character less
        ).alias("earlier"),
    ).select("id", F.explode("earlier").alias("earlier")).where("earlier < id").distinct()
    texts = numbered.select(F.col("id").alias("earlier"), F.col("text").alias("earlier_text"))
    close = F.levenshtein("text", "earlier_text", 1) >= 0
    return pairs.join(numbered, "id").join(texts, "earlier").where(close).select("a", "b").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """For each document that loses lines: its key and the places of those lines."""
    lines = _lines(docs)
    near = near_repeats(lines).withColumn("near", F.lit(True))
    firsts = lines.groupBy("a", "b").agg(F.min("at").alias("first"), F.count("*").alias("n")).join(near, ["a", "b"], "left")
    repeats = firsts.where("n > 1 or near").select("a", "b", "first", F.coalesce("near", F.lit(False)).alias("near"))
    gone = lines.select("at", "a", "b").join(repeats, ["a", "b"]).where("near or at != first")
    return gone.groupBy(F.col("at.document").alias("document")).agg(F.collect_set("at.line").alias("gone"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and how many lines each had and lost."""
    lines = F.split(F.col("text"), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    gone = repeated_lines(docs).toDF("_of", "_gone")
    joined = docs.withColumn("_document", row_key()).join(gone, F.col("_document") == F.col("_of"), "left")
    left = let(lines, lambda x: F.array_join(F.transform(kept, lambda i: F.get(x, i)), "\n"))
    return joined.select(
        *(c for c in docs.columns if c not in ("text", "n_lines", "n_removed")),
        F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"),
    )
