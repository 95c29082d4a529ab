"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Every stage takes the session, the documents that the one before it kept, and the folder
of the tables. All but the last return documents with the columns they came with, whatever
their names. An empty table gives an empty result. Rows with a null doc_id stay separate
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import encoding, mixing, simhash, suffix_dedup, toxicity
from tallyline.llm.queries import tokenizer_file
from tallyline.session import work_dir
from tallyline.sources.tables import read_table

#: Words of the shortest passage that goes when documents share it.
PASSAGE_WORDS = 51


def drop_toxic(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model does not reject. Null and empty texts are never toxic; repeated rows stay."""
    return toxicity.without_toxic(documents, read_table(spark, tables, "labels"))


def drop_near_copies(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies. Null and empty texts are copies of each other."""
    return simhash.first_of_each_group(documents).select(documents.columns)


def drop_repeated_passages(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """All documents, without the passages of over 50 words that they share. A null text becomes an empty one."""
    cleaned = suffix_dedup.without_repeats(documents, length=PASSAGE_WORDS, in_words=True)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))


def mix(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the weight of their source asks for, in random order. A null source is one of its own."""
    return mixing.mix_sources(documents)


def to_tokens(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, ids, text): token ids and the text they decode to, none for a null text."""
    return encoding.encode_documents(documents, tokenizer_file("byte_bpe_50k.json"), ("doc_id", "lang", "source"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table. Each stage's result is written to the shared folder and read again."""
    documents = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        folder = work_dir(spark, "corpus")
        stage(spark, documents, tables).write.parquet(folder)
        documents = spark.read.parquet(folder)
    return documents
