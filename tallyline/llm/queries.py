"""Corpus jobs over the project's tables, with production settings.

Each takes the session and the folder that holds the tables. Tokenizer files are taken from
the folder that the environment variable TOKENIZER_DIR names unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyline.llm import (
    embedding_dedup, encoding, fingerprints, mixing, quality, simhash, site_style,
    suffix_dedup, token_counts, toxicity, url_filter, vector_codes,
)
from tallyline.llm.url_filter import Rule
from tallyline.sources.tables import read_table

#: Tokens that fit the context of the model to be trained.
TOKEN_LIMIT = 2048
URL_RULES = [
    Rule("com", "/", allow=True), Rule("example.com", "/en/", allow=False), Rule("www.example.com", "/en/", allow=True),
    Rule("net", "/es/", allow=False), Rule("net", "/fr/", allow=False),
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """MinHash fingerprints of all documents, and how they react to edits."""
    return fingerprints.edit_likeness(read_table(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What goes from each document when passages of 400 bytes that occur twice are removed."""
    return suffix_dedup.removal_report(read_table(spark, tables, "documents"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all pages."""
    return site_style.main_text(read_table(spark, tables, "pages"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels that are not held out."""
    return toxicity.score_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def token_round_trip(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of all documents' token ids, and of the texts these decode to."""
    return encoding.round_trip(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash groups of near-duplicate documents."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"))


def document_token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, and which exceed the model's context."""
    return token_counts.count_documents(
        read_table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers), TOKEN_LIMIT)


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The documents replicated so that sources weigh as the square root of their size."""
    return mixing.mix_sources(read_table(spark, tables, "documents"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages to keep, by their URLs."""
    return url_filter.judge(read_table(spark, tables, "pages"), URL_RULES)


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return embedding_dedup.near_duplicates(read_table(spark, tables, "embeddings"))


def compressed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Four-byte codes of all embeddings, with what each label loses by them."""
    return vector_codes.compress(read_table(spark, tables, "embeddings"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of all documents, learnt from the labels that are not held out."""
    return quality.score_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
