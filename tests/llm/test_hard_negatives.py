"""Hard negatives against a full comparison, on vectors made up for the tests."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockcast.llm import hard_negatives

SCHEMA = "id long, label int, vector array<float>, shelf int, window int"


def plain(rows, every, positives=5, negatives=5):
    known = {}
    for i, label, vector, *_ in rows:
        if i is not None and label is not None and vector and all(x is not None and np.isfinite(x) for x in vector):
            known[i] = (label, np.floor(256 * np.array(vector, "f4").astype(float)).astype(int))
    width = max(len(v) for _, v in known.values())
    known = {i: (label, np.pad(v, (0, width - len(v)))) for i, (label, v) in known.items()}
    found = set()
    for anchor in (i for i in known if i % every == 0):
        label, vector = known[anchor]
        scored = sorted((-int(v @ vector), i) for i, (_, v) in known.items() if i != anchor)
        same = [(-s, i) for s, i in scored if known[i][0] == label][:positives]
        for high, positive in same:
            fit = [(-s, i) for s, i in scored if known[i][0] != label and 80 * high <= -100 * s <= 100 * high]
            found |= {(anchor, positive, k, i, high, s) for k, (s, i) in enumerate(fit[:negatives], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Clusters, a vector that 60 rows share, repeated rows, a label with one row, and rows that can't take part."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 12))
    some = [(i, i % 4, (centres[i % 6] + draw.normal(scale=0.3, size=12)).tolist(), 0, 0) for i in range(500)]
    some += [(i, i % 3, [0.5] * 12, 0, 0) for i in range(500, 560)] + some[:30] + [(600, 77, [0.1] * 12, 0, 0), (610, 1, [0.7] * 5, 0, 0)]
    nothing = [(700, None, [1.0] * 12), (710, 1, None), (720, 1, [None] * 12), (730, 1, [float("nan")] * 12), (740, 1, [float("inf")] * 12), (750, 1, []), (None, 1, [1.0] * 12)]
    return some + [(*row, 0, 0) for row in nothing]


def test_equals_the_full_comparison(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain(rows, 10)


def test_large_components_stay_exact(spark):
    rows = [(i, i % 2, [1000.0 + i, 2000.0 - i], 0, 0) for i in range(40)]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == plain(rows, 10)


def test_nothing_usable_gives_nothing(spark, rows):
    for some in ([], rows[-7:]):
        assert hard_negatives.mine(spark.createDataFrame(some, SCHEMA), F.lit(True)).count() == 0


def test_the_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3), -1).reshape(-1, 3)
    order = np.lexsort(hard_negatives.curve_places(cells).T[::-1])
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_zone_maps_exclude_blocks_of_other_clusters():
    draw = np.random.default_rng(5)
    blocks = []
    for centre in (np.eye(8) * 100).astype(int):
        vectors = centre + draw.integers(-5, 6, (20, 8))
        blocks.append({"ids": np.arange(20), "labels": np.zeros(20), "vectors": vectors.ravel(), "low": vectors.min(0), "high": vectors.max(0)})
    shelf = hard_negatives.Shelf(pd.DataFrame(blocks), 8, "f8")
    needed = shelf.needed(np.eye(8) * 100, np.full((8, 1), 8_000), np.full((8, 1), 2**62))
    assert (needed == np.eye(8, dtype=bool)).all()
