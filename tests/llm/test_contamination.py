"""Benchmark items in documents against a plain tiling, with short items and repetitive texts (all texts are made up)."""

import random

from salesfold.llm import contamination
from salesfold.llm.contamination import LEAST, LEAST_COVERED, contaminated, uncontaminated


def tiling(item, text):
    """Greedy string tiling by comparing all places."""
    used_item, used_text, covered, count = set(), set(), 0, 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and i + n not in used_item and j + n not in used_text:
                    n += 1
                best = max(best, (n, -j, -i))
        n, j, i = best[0], -best[1], -best[2]
        if n < LEAST:
            return covered, count
        used_item |= set(range(i, i + n))
        used_text |= set(range(j, j + n))
        covered, count = covered + n, count + 1


def found(spark, docs, items, **options):
    texts = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(docs)], "doc_id long, text string, item string, key string").repartition(3)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.covered_words, r.n_tiles) for r in contaminated(texts, benchmark).collect()}
    clean = {r.doc_id for r in uncontaminated(texts, benchmark).collect()}
    assert clean == set(range(len(docs))) - {doc for doc, _ in got}
    return got


def test_equals_a_plain_tiling(spark, monkeypatch):
    rng = random.Random(1)
    phrase = lambda words, n: [rng.choice(words) for _ in range(n)]
    items = [phrase("abcdefghijklmnopqrst", n) for n in (5, 9, 12, 15, 24, 40, 60)] + [phrase("ab", 30)]
    docs = [None, "", "a b"]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 5)):
            item = rng.choice(items)
            at = rng.randint(0, len(item) - 4)
            parts += item[at : at + rng.randint(4, 40)] if rng.random() < 0.7 else phrase("abuvwxyz", rng.randint(1, 9))
        docs.append(" ".join(parts))
    want = {}
    for d, text in enumerate(docs):
        for i, item in enumerate(items):
            covered, count = tiling(item, (text or "").split())
            if covered and covered >= min(len(item), max(len(item) / 2, LEAST_COVERED)):
                want[d, i] = (covered, count)
    assert found(spark, docs, [" ".join(item).upper() for item in items]) == want and len(want) > 30
    monkeypatch.setattr(contamination, "PLACES_AT_ONCE", 7)
    monkeypatch.setattr(contamination, "PASS_BYTES", 100)
    assert found(spark, docs, [" ".join(item) for item in items]) == want


def test_common_words_of_short_items_prove_nothing(spark):
    items = ["What is the capital of Peru and who founded it?", "At the end of the day they know the answer to it."]
    docs = ["Many pupils ask what is the capital of Peru, and at the end of the day they know.", f"Quiz: {items[0]}"]
    assert list(found(spark, docs, items)) == [(1, 0)]


def test_a_million_equal_words(spark):
    assert found(spark, ["no " * 1_000_000, "yes " * 30], ["no " * 100, "maybe " * 100]) == {(0, 0): (100, 1)}
