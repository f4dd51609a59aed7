"""Finds personal data in texts: e-mail and IP addresses, card and phone numbers, and secrets.

The first four kinds have firm rules: a pattern and a check of what it matches. Secrets such as passwords and
access tokens have none. Candidates are all long mixed strings and whatever follows = or :. Weak labelers, each
looking at something else (known formats, the mix of characters, a gazetteer of words that announce a secret,
the punctuation before), vote on every candidate. Expectation-maximisation over the counts of each combination of
votes estimates how reliable each labeler is, without any labelled text. A logistic regression over traits of the
spans, trained on its result, decides.

Offsets are code points, the end exclusive. Null text counts as empty. Rows are searched one by one, so
repeated rows get equal spans.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from math import prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.columns import let, running, whole_text

SPAN = "array<struct<start:int,end:int,text:string,before:string>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True if every second digit from the right, doubled, and the others sum to a multiple of ten."""
    def value(i: Column) -> Column:
        digit = F.substr(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, and what a match has to meet."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]


#: The looks behind let a match begin only where a run of its characters does (or where the last match
#: ended), which changes no match but keeps long runs from being tried again at every character.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda m: m.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15)),
)
#: Words that announce a secret, in English, German, French and Spanish.
SECRET_WORDS = (
    "token", "secret", "password", "passwd", "key", "apikey", "credential", "bearer",
    "passwort", "kennwort", "geheim", "clé", "mot de passe", "jeton", "clave", "contraseña",
)
#: What follows = or :, without quotes around it and punctuation after it.
ASSIGNED = r"(?<=[=:\x20\"'])(?<=[=:]\x20{0,3}[\"']?)[^\s\"'=:.,;)\]}>](?:[^\s\"']*[^\s\"'.,;:)\]}>])?"
LONG_MIXED = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+"
SECRET = Kind("secret", f"{ASSIGNED}|{LONG_MIXED}", lambda m: F.lit(True))


def _text_has(pattern: str) -> Callable[[Column], Column]:
    return lambda span: span["text"].rlike(pattern)


def _after(pattern: str) -> Callable[[Column], Column]:
    return lambda span: span["before"].rlike(f"(?:{pattern})$")


KNOWN_FORMAT = _text_has("^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$|^(?:sk|pk|ghp|xox[a-z])[_-]|^AKIA[0-9A-Z]{16}$|^eyJ")
#: Letters with digits or symbols between them, unlike words, numbers, addresses, paths and measures such as 12px.
#: Long strings count only if letters and digits take turns.
MIXED = _text_has(r"(?<![0-9])(?:[0-9]++[A-Za-z]++){3}|^(?![A-Za-z0-9_-]{16,}$)(?!\P{L}*\p{L}{1,3}$)(?![^/]*+/)(?![^@]*+@.*\.)(?=.*\p{L})(?=.*[^\p{L}_.:'’-])")
ANNOUNCED = _after(rf"(?iu)(?:{'|'.join(SECRET_WORDS)})[^\p{{L}}0-9]*")
ASSIGNED_VALUE = _after(r"[=:]\s*[\"']?")

#: Each looks at a candidate and votes for (1) or against (0) a secret.
LABELERS = (KNOWN_FORMAT, MIXED, ANNOUNCED, ASSIGNED_VALUE)
#: What the classifier sees of a span.
TRAITS = (
    MIXED, ANNOUNCED, ASSIGNED_VALUE,
    _text_has("^.{16}"), _text_has("^.{32}"), _text_has("(?<![0-9])(?:[0-9]++[A-Za-z]++){3}"), _text_has("^[A-Za-z0-9]+$"),
)


def find_spans(text: Column, kind: Kind) -> Column:
    """All valid matches from left to right, each with up to 40 characters before it."""
    def located(found: Column, gaps: Column) -> Column:
        ends = running(F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.length(m)), lambda a, b: a + b)
        return F.zip_with(ends, found, lambda end, m: F.struct((end - F.length(m)).alias("start"), end.alias("end"), m.alias("text")))

    def spans(found: Column) -> Column:
        return let(F.split(text, kind.pattern, -1), lambda gaps: F.transform(
            located(found, gaps),
            lambda s, i: F.struct(s["start"], s["end"], s["text"], F.right(F.get(gaps, i), F.lit(40)).alias("before")),
        ))

    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    valid = F.filter(let(found, spans), lambda s: kind.valid(s["text"]))
    return F.coalesce(F.when(text.rlike(kind.pattern), valid.cast(SPAN)), F.array().cast(SPAN))


def estimate_votes(counts: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """How likely each combination of votes is to mean a secret, by expectation-maximisation.

    Labelers vote independently given the truth. Each starts as right in four of five cases, which also
    weighs in later as ten cases.
    """
    labelers = range(len(counts[0][0]))
    prior, right = 0.5, [{1: 0.8, 0: 0.2} for _ in labelers]  # how often each votes 1, given the truth
    for _ in range(rounds):
        likely = []
        for votes, _n in counts:
            yes, no = (share * prod(right[k][truth] if votes[k] else 1 - right[k][truth] for k in labelers) for truth, share in ((1, prior), (0, 1 - prior)))
            likely.append(yes / (yes + no))
        weight = {1: [n * p for (_, n), p in zip(counts, likely)], 0: [n * (1 - p) for (_, n), p in zip(counts, likely)]}
        prior = (sum(weight[1]) + 5) / (sum(weight[0]) + sum(weight[1]) + 10)
        right = [
            {truth: (sum(w for (votes, _), w in zip(counts, weight[truth]) if votes[k]) + 10 * start) / (sum(weight[truth]) + 10) for truth, start in ((1, 0.8), (0, 0.2))}
            for k in labelers
        ]
    return likely


def _answers(questions: tuple[Callable[[Column], Column], ...], span: Column) -> Column:
    return F.array(*(question(span).cast("int") for question in questions))


def train_span_classifier(docs: DataFrame) -> Callable[[Column], Column]:
    """The condition under which a candidate span is a secret, learnt from the votes on all candidates."""
    spans = docs.select(F.explode(find_spans(whole_text(), SECRET)).alias("span"))
    alike = spans.groupBy(_answers(LABELERS, F.col("span")).alias("votes"), _answers(TRAITS, F.col("span")).alias("traits"))
    # Votes and traits are yes or no, so there are few combinations (under 500) however many spans.
    groups = [(tuple(r.votes), r.traits, r["count"]) for r in alike.count().orderBy("votes", "traits").collect()]
    if not groups:
        return lambda span: F.lit(False)
    counts = Counter()
    for votes, _, n in groups:
        counts[votes] += n
    likely = dict(zip(counts, estimate_votes(list(counts.items()))))
    rows = [
        (list(map(float, traits)), label, n * share)
        for votes, traits, n in groups for label, share in ((1.0, likely[votes]), (0.0, 1 - likely[votes]))
    ]
    table = docs.sparkSession.createDataFrame(rows, "traits array<double>, label double, weight double").coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=25).fit(table.withColumn("features", array_to_vector("traits")))
    weights = [float(w) for w in model.coefficients]
    return lambda span: sum((w * trait(span).cast("int") for w, trait in zip(weights, TRAITS)), F.lit(float(model.intercept))) > 0


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every document with its spans, one array column per kind."""
    is_secret = train_span_classifier(docs)
    found = {kind.name: find_spans(whole_text(), kind) for kind in KINDS}
    secrets = F.filter(find_spans(whole_text(), SECRET), lambda span: is_secret(span))
    return docs.select("doc_id", *(spans.alias(name) for name, spans in found.items()), secrets.alias(SECRET.name))


def listed(*kinds: str) -> Column:
    """The spans of the given array columns as kind:start:end, joined by commas."""
    one = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    return F.array_join(F.concat(*map(one, kinds)), ",")
