"""From raw documents to packed training tokens, in stages that are each stored.

``run(spark, data_dir)`` reads the tables documents, labels and benchmark below
``data_dir``. Every stage gets all documents that the one before it kept, and its
result is written as Parquet before the next begins, so lost executors never
repeat an earlier stage. All stages but the last return the columns of
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railyard.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from railyard.llm.queries import tokenizer_file
from railyard.llm.tables import read_corpus_table
from railyard.sources.store import materialize, run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that a lexicon learned from the labels rejects."""
    model = toxicity.learn_toxicity(docs, read_corpus_table(spark, data_dir, "labels"), ~toxicity.held_out())
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, percent=80, size=5)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that contain ten consecutive words of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the target share of its source asks for."""
    return mixing.take_mixture(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Store the token ids of all documents, and list where each document lies in them."""
    return token_files.token_file_report(docs, run_dir(spark, "training_tokens"), tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixture", mix_sources),
    ("token_files", store_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``."""
    docs, folder = read_corpus_table(spark, data_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
