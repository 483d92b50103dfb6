"""The corpus operators against brute-force versions, round trips and odd rows (all texts are made up)."""

import os
import re
import zlib

import numpy as np
import pytest

from salesfold.llm.contamination import contaminated, uncontaminated
from salesfold.llm.license_scan import license_notices
from salesfold.llm.packing import packed_sequences
from salesfold.llm.quality_model import fit, good_texts, quality_scores
from salesfold.llm.quality_rules import judged
from salesfold.llm.repeated_passages import without_repeats
from salesfold.llm.similar_documents import similar_documents, without_similar
from salesfold.llm.suffix_sort import suffix_order
from salesfold.llm.token_counts import token_counts
from salesfold.llm.token_files import look_up, read_token_files, write_token_files

PASSAGE = "a passage of many words that several of these documents have in common with each other, word for word"
TEXTS = [
    None, "", "   ", "one two", "one two", "x" * 400, PASSAGE, f"first {PASSAGE} end", f"Second: {PASSAGE}",
    " ".join(f"word{i}" for i in range(60)), " ".join(f"word{i}" for i in range(58)), "é ü\n\n日本 語 <|endoftext|> it's, ok!! ",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_bytes string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, None, "own") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(name):
    from tokenizers import Tokenizer

    return [x.ids for x in Tokenizer.from_file(tokenizer(name)).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_suffix_order_is_sorted():
    rng = np.random.default_rng(0)
    for _ in range(50):
        text = rng.integers(97, 97 + rng.integers(1, 4), rng.integers(1, 60)).astype(np.uint8)
        assert suffix_order(text, 64).tolist() == sorted(range(len(text)), key=lambda i: text.tobytes()[i:])


def test_repeated_passages_match_brute_force(docs):
    first, want = {}, {}
    for i, t in enumerate(TEXTS):
        data = (t or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], i)
        gone = {q for p in range(len(data) - 49) if first[data[p : p + 50]] < i for q in range(p, p + 50)}
        want[i] = bytes(b for q, b in enumerate(data) if q not in gone).decode()
    got = without_repeats(docs)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_similar_documents(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert [got[i] for i in (0, 1, 2, 3, 4, 9, 10)] == [(0, 0), (0, 1), (0, 2), (1, 3), (1, 3), (56, 9), (54, 9)]
    assert got[6][1] == 6 and got[11][1] == 11


def test_one_row_of_each_similar_group_stays(spark):
    a, b, c, d = (" ".join(f"{mark}{i}" for i in range(60)) for mark in "abcd")
    rows = [(1, a), (1, a), (2, a + " more"), (2, b), (None, c), (None, c), (None, c + " more"), (None, d), (5, d), (6, None), (6, None)]
    table = spark.createDataFrame([(*row, "own", "own") for row in rows], "doc_id long, text string, _row string, stays string")
    got = without_similar(table).collect()
    assert {(r._row, r.stays) for r in got} == {("own", "own")}
    assert sorted((r.doc_id or 0, (r.text or "-")[0]) for r in got) == [(0, "c"), (1, "a"), (2, "b"), (5, "d"), (6, "-"), (6, "-")]


def test_token_counts_equal_the_library(docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(docs, tokenizer("piece_bpe_32k.model"), 10).collect()}
    assert got == {i: (len((t or "").encode()), n := len(model.encode(t or "")), n > 10) for i, t in enumerate(TEXTS)}


def test_token_files_round_trip(spark, docs, tmp_path):
    path, start = str(tmp_path / "ids"), 0
    write_token_files(docs, tokenizer("word_bpe_49k.json"), 2, path)
    got = {r.key: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(spark, path).collect()}
    for i, ids in enumerate(encoded("word_bpe_49k.json")):
        assert got[i] == (start, [*ids, 2])
        start += len(ids) + 1
    assert {r.key: np.frombuffer(r.ids, "<u4").tolist() for r in look_up(spark, path, [3, 9, 77]).collect()} == {k: got[k][1] for k in (3, 9)}


def test_packing_keeps_every_token_once(docs):
    ids = [[*x, 0] for x in encoded("byte_bpe_50k.json")]
    rows = packed_sequences(docs, tokenizer("byte_bpe_50k.json"), 0, 16).collect()
    for i, own in enumerate(ids):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [x for r in mine for x in np.frombuffer(r.ids, "<u4").tolist()] == own
        assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in mine)
    places = sorted((r.sequence_id * 16 + r.offset, r.length) for r in rows)
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))


def test_reordered_benchmark_item_is_found(spark):
    item = " ".join(f"w{i}" for i in range(40))
    moved = " ".join([*(f"w{i}" for i in range(20, 40)), "and then", *(f"W{i}" for i in range(20))])
    docs = spark.createDataFrame([(1, moved), (2, "nothing of it w1 w2 w3 w4 w5 w6"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    got = contaminated(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.covered_words, r.n_tiles) for r in got] == [(1, 7, 40, 2)]
    assert sorted(r.doc_id for r in uncontaminated(docs, items).collect()) == [2, 3]
    assert uncontaminated(docs, items.where("text is null")).count() == 3


def test_license_notices(spark):
    docs = spark.createDataFrame([(1, "Text. Licensed under the apache license, version 2.0"), (2, "free text"), (3, None)], "doc_id long, text string")
    assert [(r.doc_id, r.license) for r in license_notices(docs).collect()] == [(1, "Apache-2.0")]


def test_related_licenses_keep_their_own_names(spark):
    from salesfold.llm.license_texts import NOTICES

    cases = [(name, text) for name, texts in NOTICES.items() for text in texts]
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version. "
    cases += [("GPL-2.0", gnu.format("", 2)), ("LGPL-3.0", gnu.format("Lesser ", 3)), ("AGPL-3.0", gnu.format("Affero ", 3))]
    cases += [("GPL-2.0 LGPL-3.0", gnu.format("", 2) + gnu.format("Lesser ", 3)), ("Apache-2.0 MIT", "Released under the MIT License. Licensed under the Apache License, Version 2.0.")]
    docs = spark.createDataFrame([(i, f"Some words before. {text} And some after.") for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    got = {}
    for r in license_notices(docs).collect():
        got.setdefault(r.doc_id, []).append(r.license)
    assert [" ".join(sorted(got.get(i, []))) for i in range(len(cases))] == [name for name, _ in cases]
    assert {"GPL-2.0", "LGPL-2.1", "AGPL-3.0", "ISC", "CC0-1.0", "Unlicense", "EPL-2.0", "CC-BY-ND-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0"} <= set(NOTICES)


def test_short_marks_and_other_versions_of_licenses(spark):
    cases = {
        "Creative Commons Attribution-ShareAlike 3.0 Unported": [("CC-BY-SA-3.0", 0, 7)],
        "Published under the Apache License, Version 1.1": [("Apache-1.1", 3, 5)],
        "# SPDX-License-Identifier: Apache-2.0": [("Apache-2.0", 1, 5)],
        "A tool. License: MIT": [("MIT", 2, 2)],
        "license: mit": [("MIT", 0, 2)],
        "SPDX-License-Identifier: GPL-2.0-or-later.": [("GPL-2.0", 1, 7)],
        "License: BSD-3-Clause": [("BSD", 0, 4)],
        "She lost her license: mitigating facts": [],
        "a driving license:": [],
        "MIT has a license for it": [],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string").coalesce(1)
    got = {}
    for r in license_notices(docs).collect():
        got.setdefault(r.doc_id, []).append((r.license, r.first_word, r.n_words))
    assert [got.get(i, []) for i in range(len(cases))] == list(cases.values())


def test_quality_rules_keep_prose(spark, docs):
    got = {r.doc_id: r for r in judged(docs).collect()}
    assert [got[i].n_words for i in (0, 1, 2, 3)] == [0, 0, 0, 2] and got[0].base_failed and got[9].kept
    assert all(got[i].n_words == len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(TEXTS))


def prose(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgh"), rng.integers(3, 8))) for _ in range(n))


def test_quality_rules_compare_rare_sources_with_their_language(spark):
    rng = np.random.default_rng(3)
    rows = [(i, prose(rng, 90), "en", "large") for i in range(300)]
    rows += [(300 + i, " ".join(w + " ## $$ ||" for w in prose(rng, 40).split()), "en", "junk") for i in range(30)]
    rows += [(330, rows[300][1], "fr", "lone"), (331, prose(rng, 90), "fr", "lone too")]
    got = judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("not base_failed").collect()
    assert len(got) == len(rows) and all(r.kept == (r.doc_id < 300 or r.doc_id == 331) for r in got)


def test_quality_rules_reject_texts_with_many_symbols(spark):
    rng = np.random.default_rng(4)
    rows = [(i, prose(rng, 74)) for i in range(250)] + [(250, prose(rng, 74).replace(" ", "# ", 28))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' as lang", "'web' as source")
    assert [r.doc_id for r in judged(docs).where("not base_failed and not kept").collect()] == [250]


def plain_counts(text):
    """The five counts of a text, word by word."""
    found = [m.group() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_plain_version(spark):
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(["a", "b ", "é", "# ", "\n", " \t", "a b a b a ", "\x0b", "|", "\u2003"], rng.integers(0, 60))) for _ in range(150)]
    got = judged(spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string"))
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got.collect()} == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_one_more_text_hardly_moves_distances(spark):
    rng = np.random.default_rng(6)
    rows = [(i, prose(rng, 90), "en", "large") for i in range(400)] + [(400 + i, prose(rng, 60) + " #" * (i % 5), "en", "small") for i in range(201)]
    table = lambda n: spark.createDataFrame(rows[:n], "doc_id long, text string, lang string, source string")
    one, two = ({r.doc_id: r.distance for r in judged(table(n)).collect()} for n in range(599, 601))
    assert all(abs(two[i] - one[i]) <= 0.1 * max(1, one[i]) for i in one)


def test_quality_scores_hold_out(spark):
    rng = np.random.default_rng(1)
    prose = lambda mark: " ".join(rng.choice(["the", "river", "stone", "light", "under", "walks"]) + mark for _ in range(80))
    rows = [(i, prose("" if i % 2 else "%%%"), i % 2) for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit(labelled.where("doc_id < 150"), "doc_id", "text", "quality")
    got = {r.doc_id: r.score for r in quality_scores(labelled.where("doc_id >= 150"), model).collect()}
    assert all((score > 0.5) == bool(i % 2) for i, score in got.items())
    kept = good_texts(labelled, model, 0.5)
    assert kept.columns == labelled.columns and {r.quality for r in kept.collect()} == {1}


def test_quality_scores_keep_the_share_of_good_texts_in_small_samples(spark, tmp_path, monkeypatch):
    from salesfold.llm import quality_model, queries

    rng = np.random.default_rng(2)
    words = [[f"{mark}{i * 7919 % 1000}" for i in range(40)] for mark in ("river", "stone")]
    # Classes overlap: a text has words of both kinds, good ones on average more of the first.
    text = lambda good: " ".join(words[int(rng.random() > share)][rng.integers(40)] for share in [np.clip(rng.normal(0.55 if good else 0.45, 0.1), 0, 1)] for _ in range(80))
    rows = [(i, text(i % 7 > 0), int(i % 7 > 0)) for i in range(1400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labelled.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    labelled.select("doc_id", "quality").write.parquet(str(tmp_path / "labels.parquet"))
    for module in (quality_model, queries):
        monkeypatch.setattr(module, "SAMPLE", 60)
    models = [queries.taught_quality_model(spark, str(tmp_path)), fit(labelled, "doc_id", "text", "quality")]
    for model in models:
        scores = [r.score for r in quality_scores(labelled, model).collect()]
        assert abs(np.mean(scores) - 6 / 7) < 0.08


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    found = [without_repeats(none), similar_documents(none), judged(none), token_counts(none, tokenizer("piece_bpe_32k.model"), 9), packed_sequences(none, tokenizer("byte_bpe_50k.json"), 0)]
    assert [df.count() for df in found] == [0] * 5
