"""From raw documents to training sequences: drop poor, similar, repeated and leaked text, then pack.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
corpus tables. All but the last return the columns of ``documents``.

Null texts count as empty ones. An empty text is scored like any other, resembles nothing and holds nothing that is
repeated or leaked; what is left of it at the end is packed as its end id. Null ids are kept and count as the largest. Of
rows with equal id and text one stays. An empty table goes through all stages.
"""

from __future__ import annotations

import os
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfold.llm.contamination import uncontaminated
from salesfold.llm.packing import packed_sequences
from salesfold.llm.quality_model import good_texts
from salesfold.llm.queries import GOOD_FROM, REPEATED_BYTES, SEQUENCE_TOKENS, taught_quality_model
from salesfold.llm.repeated_passages import DIGEST, without_repeats
from salesfold.llm.similar_documents import without_similar
from salesfold.llm.staging import Scratch
from salesfold.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model takes for good ones."""
    return good_texts(docs, taught_quality_model(spark, sf_dir), GOOD_FROM)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id. Documents without words stay."""
    return without_similar(docs)


def unrepeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing left go."""
    others = {c: f"{c} of the row" for c in docs.columns if c not in ("doc_id", "text")}  # apart from the result's columns
    cut = without_repeats(docs.withColumnsRenamed(others), REPEATED_BYTES)
    left = cut.where((F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0)).drop(*DIGEST)
    back = left.withColumnsRenamed({new: old for old, new in others.items()})
    return (back.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in others else back).select(docs.columns)


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return uncontaminated(docs, read_table(spark, sf_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the remaining documents, with their token ids, in sequences of equal length."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 0, SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", good_documents),
    ("similar documents", one_of_similar),
    ("repeated passages", unrepeated_text),
    ("benchmark decontamination", unleaked_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn; each one's result is written to the shared folder for the next, then deleted."""
    docs, before = read_table(spark, sf_dir, "documents"), ExitStack()
    for name, stage in STAGES:
        result = ExitStack()
        docs = result.enter_context(Scratch())(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        before.close()
        before = result
    return docs
