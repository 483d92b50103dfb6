"""Similar documents against a comparison of all pairs, on texts made up for the tests."""

import random

from salesfold.llm.similar_documents import similar_documents

SCHEMA = "doc_id long, text string"


def shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def brute_force(rows, words=5):
    sets = [shingles(text, words) for _, text in rows]
    label = [i for i, _ in rows]
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), c) for (i, _), s, c in zip(rows, sets, label, strict=True)}


def found(spark, rows, words=5):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), words=words).collect()}


def test_chains_of_copies_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(1000, None), (1001, ""), (1002, "one two"), (1003, "ONE two")]
    texts = [[f"w{rng.randrange(60)}" for _ in range(rng.randrange(8, 60))] for _ in range(12)]
    for i in range(220):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(60)}"
        if rng.random() < 0.3:
            words = words[: len(words) - rng.randrange(4)]
        texts.append(words)
        rows.append((i, " ".join(words)))
    assert found(spark, rows) == brute_force(rows)


def test_sets_with_equal_prefix_and_size_are_told_apart(spark):
    # Words of a head are in fewer texts than those of the tails, so all texts with one head have the same prefix.
    tails = [" ".join(f"t{k}_{i}" for i in range(6)) for k in range(12)]
    rng = random.Random(2)
    rows = []
    for i in range(60):
        head = " ".join(f"h{i % 3}_{j}" for j in range(18))
        rows.append((i, " ".join([head, *(tails[k] for k in sorted(rng.sample(range(12), 8)))])))
    want = brute_force(rows, words=1)
    assert 3 < len({c for _, c in want.values()}) < 60
    assert found(spark, rows, words=1) == want
