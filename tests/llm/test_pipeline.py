"""The corpus pipeline as a whole on nulls, repeated rows and an empty table (all texts are made up)."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_removed string"


def write(spark, folder, docs):
    item = " ".join(f"question{i}" for i in range(30))
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, item), (1, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(d[0], int(d[0] % 4 > 0), 0) for d in docs if d[0] is not None and d[0] < 150]
    spark.createDataFrame(sorted(set(labels)), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return item


def test_odd_rows_go_through_all_stages(spark, tmp_path):
    rng = random.Random(1)
    words = ["".join(rng.choice("aeioubdgklmnrst") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    prose = lambda mark: " ".join(rng.choice(words) + mark for _ in range(80))
    docs = [(i, prose("" if i % 4 else "$%#"), "en", "web", 1, "own") for i in range(200)]
    item = " ".join(f"question{i}" for i in range(30))
    good = docs[161][1]
    docs += [(200, good, None, None, None, None), (200, good, None, None, None, None), (None, prose(""), "en", None, 1, None), (201, None, None, None, None, None)]
    docs += [(202, f"{prose('')} {item} {prose('')}", "en", "web", 1, None), (203, f"{prose('')} {docs[162][1][:300]} {prose('')}", "en", "web", 1, None)]
    write(spark, tmp_path, docs)
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = kept.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == columns, name
    found = {r.doc_id: r for r in kept.collect()}
    assert {161, 162, 163, None, 203} <= set(found) and not {160, 164, 168, 200, 202} & set(found)
    assert docs[162][1][:300] not in found[203].text and found[161].text == good and found[161].n_removed == "own"
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(found)


def test_empty_table(spark, tmp_path):
    write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
