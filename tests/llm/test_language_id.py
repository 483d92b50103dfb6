"""Language identification on held-out texts of four made-up languages, and on odd rows."""

import numpy as np
import pytest

from salesfold.llm.language_id import fit_languages, languages

SYLLABLES = {"xa": "ka to mi ru se", "xb": "schen ung ver ich ein", "xc": "ção ães lho que nh", "xd": "ов ить ная при ст"}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(5)
    word = lambda lang: "".join(rng.choice(SYLLABLES[lang].split(), rng.integers(1, 4)))
    rows = [(i, " ".join(word(lang) for _ in range(rng.integers(5, 120))), lang, "own") for i in range(600) for lang in [sorted(SYLLABLES)[i % 4]]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(3).cache()


@pytest.fixture(scope="module")
def model(labelled):
    return fit_languages(labelled.where("doc_id % 3 > 0"))


def test_held_out_texts(labelled, model):
    want = {r.doc_id: r.lang for r in labelled.where("doc_id % 3 = 0").collect()}
    got = languages(labelled.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([r.lang_pred == want[r.doc_id] for r in got]) > 0.98
    assert all(0 <= r.score <= 1 for r in got) and np.mean([r.accepted for r in got]) > 0.9


def test_unlike_texts_are_not_accepted_as_often(spark, labelled, model):
    rng = np.random.default_rng(6)
    other = [(i, " ".join("".join(rng.choice(list("zwxqyjfpgb"), 6)) for _ in range(60))) for i in range(50)]
    got = languages(spark.createDataFrame(other, "doc_id long, text string"), model).collect()
    assert np.mean([r.accepted for r in got]) < 0.5


def test_odd_rows(spark, model):
    texts = [None, "", "12 + 3!", "при" * 100_000, "ка", "́", "ICH VERSCHEN"]
    rows = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(texts)] + [(1, "")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.lang_pred, r.score) for r in languages(rows, model).collect())
    assert [x[1] for x in got] == ["und", "und", "und", "und", "xd", "xd", "und", "xb"]
    assert all(score == 0 for _, lang, score in got if lang == "und")


def test_nothing_to_learn_from(spark, labelled):
    none = fit_languages(labelled.withColumn("lang", labelled.lang.substr(9, 1)).where("lang is null"))
    assert none is None
    assert {r.lang_pred for r in languages(labelled.limit(5), none).collect()} == {"und"}
    assert languages(labelled.limit(0), none).count() == 0
    one = fit_languages(labelled.where("lang = 'xb'"))
    assert {(r.lang_pred, r.score) for r in languages(labelled.limit(5), one).collect()} == {("xb", 1.0)}
