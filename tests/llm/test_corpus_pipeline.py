"""Every stage of the corpus pipeline on documents made up for the tests, odd ones among them."""

import pytest

import corpus_pipeline
from stockcast.llm import quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def letters(number):
    return "".join(chr(97 + number // 26**k % 26) for k in range(4))


def prose(seed, words=40):
    """Different words, none of them in the prose of another seed."""
    return " ".join(letters(seed * 1000 + i) if words < 1000 else f"long{letters(i)}" for i in range(words))


BENCHMARK = prose(99, 15)
SHARED = "This very line of text stands in several of the documents"
TEXTS = {
    1: prose(1), 2: prose(1), 3: None, 4: "", 5: " \n\t", 6: "too short", 7: f"{prose(7)}\n{SHARED}", 8: f"{prose(8)}\n{SHARED}",
    9: f"{SHARED}\nonly three words", 10: f"{prose(10)} {BENCHMARK} {prose(11)}", 12: prose(12, 20_000), 13: "one | two | three | " * 9, 14: f"{SHARED}\n\n",
}


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """What each stage made of its predecessor's documents."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, None, None if i == 12 else f"s{i % 2}", len(text or "")) for i, text in TEXTS.items()]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", BENCHMARK), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    made = {"folder": folder}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = made[name] = spark.read.parquet(f"{folder}/{name}")
    return made


def ids(docs):
    return sorted({r.doc_id for r in docs.collect()})


def test_each_stage_removes_what_it_is_for(stages):
    assert ids(stages["quality_rules"]) == [1, 2, 7, 8, 9, 10, 12, 14]
    assert ids(stages["line_dedup"]) == [1, 7, 8, 10, 12]  # 2 is a copy of 1; of 9 and 14 too little is left
    assert ids(stages["near_copies"]) == [1, 7, 8, 10, 12]
    assert ids(stages["decontamination"]) == ids(stages["source_mix"]) == [1, 7, 8, 12]


def test_stages_keep_the_columns_and_shortened_documents_are_good(spark, stages):
    given = spark.read.parquet(f"{stages['folder']}/documents.parquet")
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].columns == given.columns
        assert stages[name].where(~quality_rules.passes(list(quality_rules.RULES))).count() == 0
    cut = {r.doc_id: r for r in stages["line_dedup"].collect()}
    assert SHARED in cut[7].text and SHARED not in cut[8].text and cut[8].n_chars == len(cut[8].text)


def test_run_gives_the_mix_and_no_documents_give_none(spark, stages, tmp_path):
    found = corpus_pipeline.run(spark, stages["folder"])
    assert ids(found) == [1, 7, 8, 12] and "position" in found.columns
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{stages['folder']}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
