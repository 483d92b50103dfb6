"""Hard negatives against a plain search over all pairs (all vectors are made up)."""

import numpy as np

from salesfold.llm import hard_negatives as module
from salesfold.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, anchor string"
COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def plain(rows, positives, negatives, percent):
    known = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label in rows if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for anchor, vector, own in sorted(known):
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, label) for i, v, label in known)
        for p, positive, _ in [x for x in scored if x[2] == own and x[1] != anchor][:positives]:
            near = [x for x in scored if x[2] != own and percent * -p <= 100 * -x[0] <= 100 * -p][:negatives]
            found += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(found)


def check(spark, rows, **options):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(4)
    got = hard_negatives(table, "vec_id % 10 = 0", **options)
    assert got.columns == COLUMNS
    want = plain(rows, options.get("positives", 5), options.get("negatives", 5), options.get("least_percent", 80))
    assert sorted(map(tuple, got.collect())) == want
    return want


def test_equals_a_search_over_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(0)
    # Few distinct vectors, so that many scores tie; odd rows among them.
    rows = [(i, rng.integers(-2, 3, 4).astype(float).tolist(), int(rng.integers(3))) for i in range(300)]
    rows += [(300, None, 1), (310, [1.0, None, 0.0, 1.0], 1), (320, [1.0] * 4, None), (330, [float("nan")] * 4, 0), (340, [float("inf")] * 4, 0), (350, [], 2), (-10, [2.0], 0)]
    assert len(check(spark, rows)) > 300
    assert check(spark, rows, positives=2, negatives=9, least_percent=50)
    monkeypatch.setattr(module, "ANCHORS_AT_ONCE", 7)
    monkeypatch.setattr(module, "ROWS_AT_ONCE", 16)
    assert check(spark, rows)


def test_equal_vectors_and_lone_labels(spark):
    alike = [(i, [1.0, 1.0], i % 2) for i in range(60)]
    assert check(spark, alike)
    assert check(spark, [(0, [1.0], 0), (1, [1.0], 1)]) == []


def test_repeated_rows_and_empty_tables(spark):
    rows = [(0, [1.0], 0), (0, [1.0], 0), (1, [1.0], 0), (2, [0.9], 1), (2, [0.9], 1)]
    table = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    got = sorted(map(tuple, hard_negatives(table, "vec_id = 0").select("anchor_id", "positive_id", "rank", "negative_id").collect()))
    assert got == [(0, 1, 1, 2), (0, 1, 2, 2)]
    none = hard_negatives(table.limit(0), "vec_id = 0")
    assert none.columns == COLUMNS and none.count() == 0
