"""Token counts under a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a word; dynamic programming over the places
where pieces end carries the best score and its number of pieces. Ties are settled as tokenizers settle
them: of equal scores, the piece that starts first wins. A character without a piece costs the lowest score
less ten and counts as its bytes.

Words, each with the space before it, are cut first, so a task counts a frequent word once. Of a very long word
only the latest places are remembered. Null and empty texts have no tokens; repeated rows have equal counts, and an
empty table gives an empty result.
"""

import math
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Words kept per task, and the longest one that is kept.
CACHE_WORDS, CACHE_CHARS = 300_000, 40
#: Places of a word that are remembered.
RING_PLACES = 4096


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces that stand for text and their log-probabilities, from a sentencepiece file.

    Control strings and single bytes are left out: in a text they are ordinary characters. Files of merges hold whole
    numbers, an order of frequency, instead of probabilities; Zipf's law then gives those: the n-th piece is 1/n
    as likely as the first.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    apart = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
    ids = [i for i in range(model.get_piece_size()) if not any(of_kind(i) for of_kind in apart)]
    merges = all(model.get_score(i).is_integer() for i in ids)
    return [(model.id_to_piece(i), -math.log(i + 1) if merges else model.get_score(i)) for i in ids]


class TokenCounter:
    """Counts tokens of texts under one vocabulary."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.longest = max(len(piece) for piece, _ in vocabulary)
        self.characters = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces on the best path through one word, its leading space included."""
        # No piece reaches further back than the longest one, so places of a long word take turns in a ring.
        size = min(len(word) + 1, max(RING_PLACES, 2 * self.longest))
        best: list[float | None] = [0.0] + [None] * (size - 1)
        count, done = [0] * size, 0

        def settle(end: int) -> None:
            """Characters without a piece up to ``end`` can still be reached on their own."""
            for i in range(done, end):
                if word[i] not in self.characters:
                    score, at = best[i % size] + self.unknown, (i + 1) % size
                    if best[at] is None or score > best[at]:
                        best[at], count[at] = score, count[i % size] + len(word[i].encode("utf-8", "surrogatepass"))
                if size <= len(word):
                    best[(i - self.longest) % size] = None

        for last, (length, piece_score) in self.pieces.iter(word):  # longest piece first at each end
            if last > done:
                settle(last)
                done = last
            begin, at = (last + 1 - length) % size, (last + 1) % size
            score = best[begin] + piece_score
            if best[at] is None or score > best[at]:
                best[at], count[at] = score, count[begin] + 1
        settle(len(word))
        return count[len(word) % size]

    def count(self, text: str) -> int:
        if not text:
            return 0
        words = text.replace(SPACE, " ").removeprefix(" ").split(" ")
        total, known = 0, self.known
        for word in words:
            tokens = known.get(word)
            if tokens is None:
                tokens = self.count_word(SPACE + word)
                if len(word) <= CACHE_CHARS:
                    if len(known) >= CACHE_WORDS:
                        known.clear()
                    known[word] = tokens
            total += tokens
        return total


def token_count(text: Column, vocabulary: list[tuple[str, float]]) -> Column:
    """Tokens of each text; the vocabulary is read once and sent to the tasks."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return of(F.coalesce(text, F.lit("")))
