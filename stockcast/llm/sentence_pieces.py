"""Encodes texts into a sentencepiece model's ids and decodes them, with the same ids as the library gives.

White space becomes a marker at the start of the word after it. Where no piece of the model goes on past a word
into the next marker, words can't influence each other: every task keeps a table of the distinct marked words
it has met, segments each of them once, and joins their ids back in the order of the text. Other models, and
those that rewrite white space, get whole texts.

Null and empty texts have only the begin and end ids. Words of any length and repeated texts need nothing special;
the table is emptied when it is full and takes no very long words, so memory stays bounded.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKER = "▁"
#: Words kept per task, the longest one that is kept, and the texts whose new words are segmented together.
TABLE_WORDS, TABLE_CHARS, TEXTS_AT_ONCE = 300_000, 60, 200


def read_model(model_file: str) -> bytes:
    return sentencepiece.SentencePieceProcessor(model_file=model_file).serialized_model_proto()


def packed(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


class PieceEncoder:
    """One model with its table of words and their ids."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(len(self.model)))
        self.by_word = self.model.normalize(" a  b") == "▁▁a▁▁b" and not any(re.search(f"[^{MARKER}]{MARKER}", p) for p in pieces)
        self.begin, self.end = packed([self.model.bos_id()]), packed([self.model.eos_id()])
        # The model puts a word's first marker back, but not before an empty text.
        self.alone = {MARKER: packed(self.model.encode("a ")[len(self.model.encode("a")) :])}
        self.table: dict[str, bytes] = {}

    def segment(self, texts: list[str]) -> list[bytes]:
        return [packed(ids) for ids in self.model.encode(texts, num_threads=1)]

    def bodies(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text without begin and end."""
        if not self.by_word:
            yield from self.segment(texts)
            return
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            marked = [re.findall(f"{MARKER}*[^{MARKER}]+|{MARKER}+", self.model.normalize(t)) for t in texts[start : start + TEXTS_AT_ONCE]]
            if len(self.table) > TABLE_WORDS:
                self.table.clear()
            new = [word for word in set(chain.from_iterable(marked)) if word not in self.table]
            self.table.update(zip(new, self.segment([word[1:] for word in new])))
            self.table |= self.alone
            found = [b"".join(map(self.table.__getitem__, words)) for words in marked]
            for word in new:
                if len(word) > TABLE_CHARS:
                    del self.table[word]
            yield from found

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """All ids of each text, begin and end included, as little-endian 32-bit integers."""
        for body in self.bodies(texts):
            yield self.begin + body + self.end

    def decode(self, ids: bytes) -> str:
        return self.model.decode(array("i", ids).tolist())


def tokenized(text: Column, model: bytes) -> Column:
    """Each text's ``ids``, packed as 32-bit integers as training reads them, and the text ``decoded`` from them."""
    @F.pandas_udf("ids binary, decoded string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(model)
        for texts in batches:
            ids = list(encoder.encode(list(texts)))
            yield pd.DataFrame({"ids": ids, "decoded": map(encoder.decode, ids)}, dtype=object)

    return of(F.coalesce(text, F.lit("")))
