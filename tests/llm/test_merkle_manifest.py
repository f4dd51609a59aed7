"""The manifest against a plain tree built from the same rules, on rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from stockcast.llm import merkle_manifest as manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, root string, path string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(doc_id, source, lang, n_chars, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_tree(leaves):
    """The last node, and each leaf's siblings level by level."""
    level, at, paths = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for path, i in zip(paths, at):
            run = level[i // 16 * 16 : i // 16 * 16 + 16]
            path.append((run[: i % 16], run[i % 16 + 1 :]))
        at = [i // 16 for i in at]
        level = [digest(*level[i : i + 16]) for i in range(0, len(level), 16)]
    return level[0], paths


def plain_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in order:
        groups[source].sort(key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(*r[:5])))
        trees.append(plain_tree([plain_leaf(*r[:5]) for r in groups[source]]))
    root, above = plain_tree([subroot for subroot, _ in trees])
    found = []
    for source, (subroot, paths), rest in zip(order, trees, above):
        for row, path in zip(groups[source], paths):
            node = plain_leaf(*row[:4], row[5])
            for before, after in path + rest:
                node = digest(*before, node, *after)
            proof = digest(*(d for before, after in path + rest for d in before + after))
            found.append((row[0], plain_leaf(*row[:5]), subroot, root, proof, node, node == root))
    return found


def as_text(rows):
    return sorted(map(str, map(tuple, rows)))


@pytest.fixture(scope="module")
def rows():
    """A source of three levels, 17 small ones, null and empty sources, a null id, a long text, repeated rows."""
    some = [(i, "large", "en", 3, f"Text {i}", f"Text {i}", "r", "p") for i in range(290)]
    some += [(1000 + i, f"s{i}", None, None, None, None, "r", "p") for i in range(17)]
    some += [(2000, None, "de", 1, "Ä" * 50_000, "changed", "r", "p"), (2001, "", "de", 0, "", "", "r", "p")]
    some += [(None, "s1", "en", 1, "no id", "no id", "r", "p")]
    return some + [(3000, "twice", "en", 1, "same", "same", "r", "p")] * 20


def test_every_proof_equals_the_plain_tree(spark, rows):
    found = manifest.verified_documents(spark.createDataFrame(rows, SCHEMA).repartition(7), "received").collect()
    assert as_text(found) == as_text(plain_manifest(rows))
    assert [r.doc_id for r in found if not r.verified] == [2000]


def test_one_document_is_its_own_root_and_none_has_no_root(spark, rows):
    one = manifest.verified_documents(spark.createDataFrame(rows[:1], SCHEMA)).collect()
    assert one[0].leaf == one[0].subroot == one[0].root == one[0].folded_root and one[0].verified
    assert manifest.verified_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_membership_keeps_all_given_columns(spark, rows):
    leaves = spark.createDataFrame(rows[:20], SCHEMA).withColumns({"group": F.lit("x"), "rank": F.lit(-1), "leaf": manifest.leaf_digest("text")})
    found = manifest.membership(leaves.drop("root", "path"), "source", "doc_id", "leaf")
    assert found.columns == [*leaves.drop("root", "path").columns, "subroot", "root", "path"]
    assert {(r.group, r["rank"]) for r in found.collect()} == {("x", -1)}


def test_nothing_that_grows_with_the_rows_is_broadcast(spark, rows):
    plan = manifest.verified_documents(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" not in plan
    assert plan.count("Exchange hashpartitioning") <= 10  # one level of the tree, however many there are
