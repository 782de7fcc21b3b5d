"""Corpus jobs over the tables of a data folder; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from railyard.llm import (
    conversations,
    decontamination,
    manifest,
    mixing,
    near_duplicates,
    neighbours,
    passages,
    personal_data,
    quality,
    token_files,
    tokens,
    toxicity,
    url_filter,
)
from railyard.llm.tables import read_corpus_table
from railyard.sources.store import run_dir

#: Hosts and path beginnings with the verdict on the pages below them.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names on every machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once passages of 35 or more repeated words are gone."""
    return passages.repeated_passage_report(read_corpus_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix with set shares for the sources."""
    return mixing.mixture_report(read_corpus_table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced.

    The secret ``spark.railyard.pseudonymKey`` gives the same pseudonyms in every
    run. Without one a random key is drawn, and values are linked within this
    result only.
    """
    key = spark.conf.get("spark.railyard.pseudonymKey", None) or secrets.token_hex(32)
    return personal_data.pseudonymise(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of each document, and which documents exceed a context of 1,024."""
    return tokens.token_count_report(read_corpus_table(spark, data_dir, "documents"), tokenizer_file())


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by nine tenths of their three-word shingles."""
    return near_duplicates.link_near_duplicates(read_corpus_table(spark, data_dir, "documents"), percent=90, size=3)


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as packed token ids, and read back where each one lies."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return token_files.token_file_report(documents, run_dir(spark, "token_table"), tokenizer_file())


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(read_corpus_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how much of them."""
    documents, benchmark = (read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.contamination_report(documents, benchmark)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    documents, labels = (read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    return toxicity.toxicity_report(documents, labels)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(read_corpus_table(spark, data_dir, "pages"), rules, run_dir(spark, "url_rules"))


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return conversations.repair_report(turns, turns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    documents, labels = (read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    return quality.quality_report(documents, labels, run_dir(spark, "quality_scores"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One digest for all documents, and for each a proof that it belongs to them."""
    return manifest.document_proofs(read_corpus_table(spark, data_dir, "documents"), run_dir(spark, "document_manifest"))
