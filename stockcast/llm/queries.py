"""Each text operator applied to a folder of tables: functions of (session, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm import (
    decontaminate,
    language_id,
    license_scan,
    line_dedup,
    personal_data,
    quality_rules,
    sentence_pieces,
    simhash,
    source_mix,
    token_counts,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and in how many items' passages."""
    found = decontaminate.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures and verdict."""
    return quality_rules.quality_report(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of each document, against its source's target, and at which ``places``.

    Words are counted once and stored with the ids.
    """
    docs = _table(spark, folder, "documents").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", source_mix.text_size().alias("size")
    )
    positioned = source_mix.training_positions(docs.checkpoint())
    order = source_mix.numbered(source_mix.training_order(positioned))
    uses = order.groupBy("row").agg(F.sum("size").alias("taken"), F.sort_array(F.collect_list("place")).alias("places"))
    return positioned.join(uses, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "positions",
        F.coalesce("places", F.array().cast("array<bigint>")).alias("places"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near copies."""
    return simhash.near_copies(_table(spark, folder, "documents")).select(
        F.col("key.doc_id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, up to one edited character."""
    return line_dedup.dedup_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under the vocabulary in the folder that TOKENIZER_DIR names."""
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", token_counts.token_count(F.col("text"), vocabulary).alias("n_tokens"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's ids and decoded text, under the model in the folder that TOKENIZER_DIR names."""
    model = sentence_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = _table(spark, folder, "documents").select("doc_id", sentence_pieces.tokenized(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id",
        F.expr("octet_length(found.ids) div 4").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    base = [kind.name for kind in personal_data.KINDS]
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(personal_data.listed(*base), 256).alias("base_sha256"),
        personal_data.listed(*base, personal_data.SECRET.name).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from four fifths of the documents; ``held_out`` marks the others."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = language_id.train(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_id.predicted(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in each document and how much of the best one is there."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", license_scan.find_notices(F.col("text")).alias("notices"))
    return found.select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias("licenses"),
        F.coalesce(F.array_max("notices.coverage"), F.lit(0.0)).alias("coverage"),
        "notices",
    )
