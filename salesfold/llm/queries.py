"""The corpus operators applied to the tables of one folder, each to its whole table.

A query takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Tokenizer files come from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfold.llm.contamination import contaminated
from salesfold.llm.language_id import fit_languages, languages
from salesfold.llm.license_scan import license_notices
from salesfold.llm.packing import packed_sequences
from salesfold.llm.quality_model import SAMPLE, QualityModel, fit, quality_scores
from salesfold.llm.quality_rules import judged
from salesfold.llm.repeated_passages import without_repeats
from salesfold.llm.similar_documents import similar_documents
from salesfold.llm.token_counts import token_counts
from salesfold.llm.token_files import read_token_files, write_token_files
from salesfold.session import shared_path
from salesfold.sources.tables import read_table

CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 1024
GOOD_FROM = 0.3
REPEATED_BYTES = 50


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents exceed the context length, by the 32k-piece tokenizer."""
    return token_counts(read_table(spark, sf_dir, "documents"), _tokenizer("piece_bpe_32k.model"), CONTEXT_TOKENS)


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token id files, then list them from those files with a checksum each."""
    path = shared_path(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), _tokenizer("word_bpe_49k.json"), 2, path)
    return read_token_files(spark, path, with_ids=False).withColumnRenamed("key", "doc_id")


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each part of each document lies when all are packed into training sequences."""
    docs = read_table(spark, sf_dir, "documents")
    return packed_sequences(docs, _tokenizer("byte_bpe_50k.json"), 0, SEQUENCE_TOKENS, with_ids=False)


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return judged(read_table(spark, sf_dir, "documents")).drop("distance")


def held_out() -> Column:
    """A fifth of the documents, by a checksum of their id: their labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def taught_quality_model(spark: SparkSession, sf_dir: str, docs: DataFrame | None = None) -> QualityModel:
    """The quality model fitted to the labelled documents that aren't held out."""
    docs = read_table(spark, sf_dir, "documents") if docs is None else docs
    labels = read_table(spark, sf_dir, "labels").where(~held_out()).select("doc_id", "quality")
    good, bad = (labels.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id")).limit(2 * SAMPLE) for q in (1, 0))
    chosen = F.broadcast(good.unionByName(bad))  # 4 * SAMPLE ids at most
    totals = {r["quality"]: r["count"] for r in labels.where("quality in (0, 1)").groupBy("quality").count().collect()}
    return fit(docs.select("doc_id", "text").join(chosen, "doc_id"), "doc_id", "text", "quality", totals)


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document and the class it means."""
    scores = quality_scores(read_table(spark, sf_dir, "documents"), taught_quality_model(spark, sf_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without the 50-byte strings that earlier documents have."""
    return without_repeats(read_table(spark, sf_dir, "documents"), REPEATED_BYTES, with_text=False)


def document_similarity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents belong together because their five-word shingles are 80 percent the same."""
    return similar_documents(read_table(spark, sf_dir, "documents"))


def documents_with_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, also in another order."""
    return contaminated(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold which licence notices."""
    return license_notices(read_table(spark, sf_dir, "documents"))


def languages_held_out() -> Column:
    """A quarter of the documents, by a checksum of their id: their languages are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document."""
    docs = read_table(spark, sf_dir, "documents")
    found = languages(docs, fit_languages(docs.where(~languages_held_out())))
    return found.select("doc_id", languages_held_out().alias("held_out"), "lang_pred", "score", "accepted")
