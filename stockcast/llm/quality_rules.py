"""Quality rules as a short-circuit cascade.

Each rule is an expression over a few measures of the text. A bounded sample shows how long each rule
takes and how many documents it rejects; the cascade then asks first the rules that reject most per
second, and a rejected document skips the rest. The order changes the cost, never the verdict.

Null text counts as empty. Rows are judged one by one, so repeated rows get equal verdicts, and an
empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.columns import WHITE_SPACE, covered, has_word, let, split_words, whole_text, with_later, without

SYMBOLS = "#*$%&|<>"
DIGITS = "0123456789"
REPEAT_WINDOW = 5


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), has_word)


def _repeated_starts(grams: Column) -> Column:
    """Where the windows begin that occur more than once, in order."""
    ranked = F.array_sort(F.transform(grams, lambda gram, at: F.struct(gram.alias("gram"), at.alias("at"))))
    return let(
        ranked,
        lambda r: F.array_sort(
            F.transform(
                F.filter(
                    r,
                    lambda x, i: (x["gram"] == F.get(r, i - 1)["gram"]) | (x["gram"] == F.get(r, i + 1)["gram"]),
                ),
                lambda x: x["at"],
            )
        ),
    )


def repeated_words(text: Column) -> Column:
    """Words inside five-word windows that occur at least twice in the text, the first one included."""
    grams = with_later(split_words(text), range(1, REPEAT_WINDOW), F.xxhash64)  # the last, shorter ones never repeat
    return let(
        grams,
        lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0).cast("long")).otherwise(
            covered(_repeated_starts(g), REPEAT_WINDOW)
        ),
    )


MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.size(split_words(text)).cast("long"),
    "word_chars": lambda text: F.length(without(text, WHITE_SPACE)).cast("long"),
    "n_symbols": lambda text: (F.length(text) - F.length(without(text, SYMBOLS))).cast("long"),
    "n_digits": lambda text: (F.length(text) - F.length(without(text, DIGITS))).cast("long"),
    "n_lines": lambda text: F.size(_lines(text)).cast("long"),
    "n_dup_lines": lambda text: let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    "n_repeat_words": repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """``rejects`` turns measures (looked up by name) into the condition under which a document goes."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


BASE_RULES = (
    Rule("too_few_words", lambda m: m("n_words") < 10),
    Rule("repeats_itself", lambda m: 100 * m("n_repeat_words") > 20 * m("n_words")),
)
RULES = (
    *BASE_RULES,
    Rule("many_symbols", lambda m: 10 * m("n_symbols") > m("word_chars")),
    Rule("mostly_digits", lambda m: 2 * m("n_digits") > m("word_chars")),
    Rule("very_short_words", lambda m: m("word_chars") < 2 * m("n_words")),
    Rule("mostly_repeated_lines", lambda m: 2 * m("n_dup_lines") > m("n_lines")),
)


def _of_text(name: str) -> Column:
    return MEASURES[name](whole_text())


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 500) -> list[Rule]:
    """The rules by rejected documents per second over up to ``sample_rows`` documents, best first."""
    sample = docs.select("text").limit(sample_rows).persist()
    try:
        sample.count()
        gain = {}
        for rule in rules:
            rejected = sample.select(F.count_if(rule.rejects(_of_text)))
            rejected.first()  # the first run also compiles the expression
            began = time.perf_counter()
            share = rejected.first()[0] / sample_rows
            gain[rule.name] = share / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule.name])


def passes(rules: list[Rule], measure: Callable[[str], Column] = _of_text) -> Column:
    """True if no rule rejects; rules after the first that does are not evaluated."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(measure), F.lit(False)).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    return docs.where(passes(order_rules(docs, rules)))


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document's measures, whether a base rule fails it, and the cascade's verdict."""
    order = order_rules(docs, rules)
    measured = docs.select("doc_id", *(measure(whole_text()).alias(name) for name, measure in MEASURES.items()))
    return measured.withColumns(
        {"base_failed": ~passes(list(BASE_RULES), F.col), "kept": passes(order, F.col)}
    )
