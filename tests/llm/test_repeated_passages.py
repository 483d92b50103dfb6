"""Removed passages against brute force, with long runs of few characters (all texts are made up)."""

import hashlib
import random

from salesfold.llm.repeated_passages import without_repeats

LENGTH = 50


def plain(texts):
    first, found = {}, []
    data = [(t or "").encode() for t in texts]
    for i, d in enumerate(data):
        for p in range(len(d) - LENGTH + 1):
            first.setdefault(d[p : p + LENGTH], i)
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for p in range(len(d) - LENGTH + 1):
            if first[d[p : p + LENGTH]] < i:
                gone[p : p + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not before for before, g in zip(b"\0" + bytes(gone), gone))
        found.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return found


def digests(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(3)
    got = without_repeats(docs, LENGTH, with_text=False)
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    return [tuple(r)[1:] for r in got.orderBy("doc_id").collect()]


def test_all_columns_equal_brute_force(spark):
    rng = random.Random(1)
    passages = [" ".join(rng.choice("abcdefgé") * rng.randint(1, 4) for _ in range(40)) for _ in range(5)]

    def part():
        kind = rng.random()
        if kind < 0.3:
            return rng.choice("-= ") * rng.randint(1, 300)
        if kind < 0.5:
            return rng.choice(["ab", "-=", "abc ", "0123456789"]) * rng.randint(1, 90)
        if kind < 0.8:
            return rng.choice(passages)[rng.randint(0, 20) : rng.randint(40, 120)]
        return "".join(rng.choice("xyz") for _ in range(rng.randint(1, 200)))

    texts = [None, "", *("".join(part() for _ in range(rng.randint(0, 6))) for _ in range(150))]
    assert digests(spark, texts) == plain(texts)


def test_long_runs_that_two_documents_share(spark):
    n = 5_000_000
    got = digests(spark, ["-" * n, "a" + "-" * (n - 5) + "b" * 70, "ab" * 400_000, "c" + "ab" * 400_001])
    assert [row[:3] for row in got] == [(n, 0, 0), (n + 66, n - 5, 1), (800_000, 0, 0), (800_003, 800_002, 1)]
