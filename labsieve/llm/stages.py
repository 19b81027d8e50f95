"""Steps of the corpus pipeline, each ``(spark, docs, folder) -> DataFrame``
over documents with the columns ``doc_id, text, lang, source, n_chars``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsieve.llm.byte_bpe import encode_column
from labsieve.llm.language import UNKNOWN, identify_language, learn_languages
from labsieve.llm.near_copies import near_copy_groups
from labsieve.llm.repeated_passages import remove_repeated_passages
from labsieve.llm.source_mixing import repeat_documents

# Below this mean probability, a text is in none of the known languages.
LEAST_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a letter, and unlabelled ones in no known language; names the
    language of those that lack it.  The labelled documents teach the languages."""
    found = identify_language(docs, learn_languages(docs))
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang").isNotNull() | (F.col("score") >= LEAST_SCORE)))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-copies."""
    copies = near_copy_groups(docs).where("doc_id != group_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that a document with a smaller id already holds; documents
    with nothing else in them go."""
    left = remove_repeated_passages(docs).where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources come near their weights."""
    return repeat_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, source, ids, n_tokens`` of each document in the mix."""
    return encode_column(docs.select("doc_id", "source", "text")).select("doc_id", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))
