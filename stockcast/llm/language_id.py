"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Character pairs and triples are hashed into ``BUCKETS`` features. Document frequencies cover all training
documents. The weights are learnt by follow-the-regularised-leader with an elastic-net penalty, which
leaves most of them at zero, on a sample of at most about ``SAMPLE_DOCS`` distinct labelled texts spread evenly
over the languages; a fifth of it is held back to calibrate the temperature of the scores.

A text that is null or has no letter gets ``und`` and score 0, as do all texts if nothing could be learnt.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
SAMPLE_DOCS = 4000
CHUNK = 1 << 20
UNKNOWN = "und"


def count_ngrams(text: str) -> np.ndarray:
    """How often each hashed pair or triple of characters occurs, case ignored, over the whole text."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), CHUNK):
        part = text[start : start + CHUNK + 2].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        pairs = codes[:-1] * np.uint32(2654435761) + codes[1:] * np.uint32(2246822519)
        triples = pairs[:-1] * np.uint32(3266489917) + codes[2:]
        for hashed in (pairs[:CHUNK], triples[:CHUNK]):
            counts += np.bincount((hashed * np.uint32(668265263)) >> np.uint32(18), minlength=BUCKETS)
    return counts


def features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's TF-IDF vector of length one: its features and their values."""
    counts = count_ngrams(text)
    used = np.flatnonzero(counts)
    values = np.log1p(counts[used]) * idf[used]
    return used, values / max(np.linalg.norm(values), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        used, values = features(text, self.idf)
        chances = _softmax(values @ self.weights[used] / self.temperature)
        return self.languages[int(chances.argmax())], float(chances.max())


def fit(
    examples: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int,
    epochs: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.01, l2: float = 0.01,
) -> np.ndarray:
    """Weights (feature, class) learnt one example at a time; coordinates under the l1 penalty stay zero."""
    z, n = np.zeros((BUCKETS, n_classes)), np.zeros((BUCKETS, n_classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    for _ in range(epochs):
        for (used, values), wanted in zip(examples, classes):
            w = weights(z[used], n[used])
            wrong = _softmax(values @ w)
            wrong[wanted] -= 1
            slope = values[:, None] * wrong
            z[used] += slope - (np.sqrt(n[used] + slope**2) - np.sqrt(n[used])) / alpha * w
            n[used] += slope**2
    return weights(z, n)


def calibrate(scores: np.ndarray, classes: np.ndarray) -> float:
    """The temperature under which held-back examples are most likely."""
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(classes)), classes] + 1e-12).mean()
    return float(min(np.geomspace(0.02, 5, 60), key=loss)) if len(classes) else 1.0


def _document_counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            seen += count_ngrams(text) > 0
    yield pd.DataFrame({"feature": np.arange(BUCKETS), "docs": seen})


def train(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null are left out."""
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("docs"), F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("texts")).collect()
    texts = {r.lang: r.texts for r in sizes}
    languages = sorted(texts)
    if not languages:
        return LanguageModel([], np.ones(BUCKETS), np.zeros((BUCKETS, 0)), 1.0)
    seen = labelled.select("text").mapInPandas(_document_counts, "feature int, docs long").groupBy("feature").agg(F.sum("docs").alias("docs")).toPandas()
    idf = np.ones(BUCKETS)
    idf[seen["feature"]] = 1 + np.log((1 + sum(r.docs for r in sizes)) / (1 + seen["docs"]))

    each = sample_docs / len(languages)
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, each / texts[lang]))))

    @F.pandas_udf("struct<used:binary,values:binary>")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        rows = [features(t, idf) for t in texts]
        return pd.DataFrame({"used": [u.astype(np.int32).tobytes() for u, _ in rows], "values": [v.astype(np.float32).tobytes() for _, v in rows]})

    # Each row is at most one value per bucket, however long its text.
    drawn = labelled.where(chance < share[F.col("lang")]).dropDuplicates(["lang", "text"])
    sample = drawn.select("lang", F.xxhash64("text", F.lit("order")).alias("order"), encoded("text").alias("x")).toPandas()
    sample = sample.sort_values(["order", "lang"]).groupby("lang").head(ceil(each))
    examples = [(np.frombuffer(x["used"], np.int32), np.frombuffer(x["values"], np.float32)) for x in sample["x"]]
    classes = sample["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(int)
    held = len(examples) // 5
    weights = fit(examples[held:], classes[held:], len(languages))
    scores = np.array([v @ weights[u] for u, v in examples[:held]]).reshape(held, len(languages))
    return LanguageModel(languages, idf, weights, calibrate(scores, classes[:held]))


def predicted(model: LanguageModel, text: Column) -> Column:
    """A struct of the language and its score."""
    @F.pandas_udf("struct<lang:string,score:double>")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return of(text)
