"""Token files read through their index (all texts are made up)."""

import os

import numpy as np

from salesfold.llm import perfect_hash
from salesfold.llm.token_files import look_up, read_token_files, write_token_files


def test_every_key_has_a_slot_of_its_own():
    rng = np.random.default_rng(0)
    for n in (0, 1, 2, 63, 64, 65, 1000, 50_000):
        keys = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        tables = perfect_hash.build(keys)
        assert sorted(perfect_hash.slots(tables, keys).tolist()) == list(range(len(keys)))


def test_repeated_keys_and_empty_tables(spark, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(5, "one"), (5, "one two three"), (-3, None), (9, "four")], "doc_id long, text string")
    write_token_files(docs, tokenizer, 2, str(tmp_path / "ids"))
    rows = sorted((r.start, r.key, r.n_tokens) for r in read_token_files(spark, str(tmp_path / "ids")).collect())
    assert [key for _, key, _ in rows] == [-3, 5, 5, 9] and [start for start, _, _ in rows] == np.cumsum([0, *(n for _, _, n in rows)])[:-1].tolist()
    assert sorted(r.key for r in look_up(spark, str(tmp_path / "ids"), [5, -3, 4]).collect()) == [-3, 5]
    write_token_files(docs.limit(0), tokenizer, 2, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
