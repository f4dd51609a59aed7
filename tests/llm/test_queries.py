"""The columns that the text queries report, against plain Python over small tables made up for the tests."""

import hashlib
import random
import re

import pytest

from stockcast.llm import queries

WORDS = "river stone letter house green open market paper window silver".split()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_texts():
    """Texts that mix words with all kinds of fragments, among them almost valid addresses and numbers."""
    chance = random.Random(3)
    parts = [
        "a.b@c.de", "x@y", "@a.b", "a@b.c.", "é@é.fr", "%+-@-.-", "1.2.3.4", "01.002.3.255", "1.2.3.256", "1.2.3.4.5.6.7.8",
        "4539 1488 0343 6467", "4539-1488-0343-6468", "0000000000000", "12 34", "+1 (017) 555-7713", "+49 1", "+1+2 345 678 90", "++123456789",
        "\n", "\n\n", " \t", "#|$", "|", "😀", "<b>", "...", "9" * 40, *WORDS,
    ]
    texts = ["".join(chance.choice(parts) + chance.choice(["", " ", " ", "\n"]) for _ in range(chance.randrange(60))) for _ in range(400)]
    return [None, "", " \n ", *texts, texts[0], " ".join(WORDS * 4), "|".join(WORDS)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, [None, "b", "a", "a", "a"][i % 5]) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    return folder


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(rule, text) if valid(m[0])] for kind, (rule, valid) in rules.items()}


def test_personal_data_columns(spark, folder, texts):
    rows = {r.doc_id: r for r in queries.personal_data_spans(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        spans = plain_spans(text or "")
        listed = ",".join(s for kind in spans.values() for s in kind)
        row = rows[i]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [len(s) for s in spans.values()], text
        assert row.base_sha256 == sha(listed), text
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))


def test_quality_columns(spark, folder, texts):
    rows = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for i, text in texts.items():
        words = word.findall(text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if word.search(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        row = rows[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed,
        ), text
        assert not (failed and row.kept)


def test_mix_columns(spark, folder, texts):
    rows = {r.doc_id: r for r in queries.training_mix(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    source = {i: [None, "b", "a", "a", "a"][i % 5] for i in texts}
    total = {s: sum(n for i, n in sizes.items() if source[i] == s) for s in ("a", "b", None)}
    # Shares of 5, 2 and 1; what exceeds twice a source's size goes to the others.
    weights, targets, left = {"a": 5, "b": 2, None: 1}, {}, 1.5 * sum(total.values())
    while over := [s for s in weights if left * weights[s] / sum(weights.values()) > 2 * total[s]]:
        targets |= {s: 2 * total[s] for s in over}
        left -= sum(2 * total[s] for s in over)
        weights = {s: w for s, w in weights.items() if s not in over}
    targets |= {s: left * w / sum(weights.values()) for s, w in weights.items()}
    taken = dict.fromkeys(total, 0)
    for i, row in rows.items():
        assert (row.size, row.source_size, row.target) == (sizes[i], total[source[i]], pytest.approx(targets[source[i]]))
        assert row.taken <= 2 * row.size
        taken[source[i]] += row.taken
    assert all(abs(taken[s] - targets[s]) <= max(sizes.values()) for s in taken)


def test_secrets_are_told_from_other_values(spark, tmp_path):
    # Passwords, tokens and values made up for the test.
    chance = random.Random(5)
    password = lambda: "".join(chance.choices("abcdefghkmn", k=5)) + chance.choice("!#%$7") + str(chance.randrange(10, 99)) + "xy"
    secrets = [lambda: ('token = "%s"', sha(str(chance.random()))[:40]), lambda: ("password: %s.", password()), lambda: ("Passwort='%s'", password())]
    others = ["date: 2024-01-%02d", "size: %dpx", "http://example.org/a%d", "title: River %d", "the key: value %d", "file IMG_20240101_1234%02d_copy", "password: see page %d"]
    rows, planted = [], set()
    for i in range(900):
        before = " ".join(chance.choices(WORDS, k=8)) + " "
        if i % 3:
            rows.append((i, before + chance.choice(others) % chance.randrange(10, 60)))
        else:
            form, value = chance.choice(secrets)()
            rows.append((i, before + form % value + " and more"))
            start = rows[-1][1].index(value)
            planted.add((i, f"secret:{start}:{start + len(value)}"))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {(r.doc_id, s) for r in queries.personal_data_spans(spark, str(tmp_path)).collect() for s in r.spans.split(",") if s.startswith("secret")}
    assert len(found & planted) >= 0.95 * len(planted)
    assert len(found & planted) >= 0.95 * len(found)
