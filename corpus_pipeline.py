"""Preparing a text corpus for training: from raw documents to packed sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps,
with the columns they came with; the last returns their tokens, packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.llm import decontamination, language, packing, quality, simhash
from staffline.llm.tables import read_corpus, stored
from staffline.llm.tokens import vocabulary_path


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps documents written in a language that the labelled ones teach."""
    return language.keep_identified(docs, language.fit_languages(docs))


def select_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps documents that the quality model does not reject."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_corpus(spark, base_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_corpus(spark, base_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' token ids and their places in training sequences."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("language", identify_language),
    ("quality", select_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``, each stored before the next."""
    docs = read_corpus(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), f"corpus_{name}")
    return STAGES[-1][1](spark, docs, base_dir)
