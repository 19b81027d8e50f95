"""Jobs over a folder of corpus tables, each ``(spark, folder) -> DataFrame``.

They apply the operators of this package to whole tables with their
production settings and return compact digests of the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsieve.llm.byte_bpe import decode_column, encode_column
from labsieve.llm.collocations import best_collocations, mine_collocations
from labsieve.llm.language import identify_language, learn_languages
from labsieve.llm.licences import scan_licences
from labsieve.llm.near_copies import near_copy_groups
from labsieve.llm.neighbours import nearest_vectors
from labsieve.llm.perspectives import rotate_perspectives
from labsieve.llm.repeated_passages import remove_repeated_passages
from labsieve.llm.source_mixing import mix_sources
from labsieve.llm.token_shards import read_shards, write_shards
from labsieve.llm.vector_links import link_vectors
from labsieve.llm.web_archive import find_captures, write_archives
from labsieve.session import run_dir
from labsieve.sources.lab_tables import read_table


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are removed."""
    out = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "), F.lit(" "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    out = decode_column(encode_column(docs).drop("text"))
    return out.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all documents by source weights takes of each document."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"), "source")


def token_shard_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of each document as read back from compressed shards."""
    path = run_dir(spark, "token-shards")
    write_shards(read_table(spark, data_dir, "documents"), path)
    return read_shards(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to, and the one document to keep of it."""
    return near_copy_groups(read_table(spark, data_dir, "documents")).withColumn("kept", F.col("doc_id") == F.col("group_id"))


def vector_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near-duplicates each embedding has, and which of each group to keep."""
    return link_vectors(read_table(spark, data_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), "id % 20 = 0")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    network = learn_languages(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "text", "held_out"), network).drop("text")


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    out = scan_licences(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    return out.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training text from each speaker's side."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in the web archives tells it, looked up by address."""
    pages, path = read_table(spark, data_dir, "pages"), run_dir(spark, "web-archives")
    write_archives(pages, path)
    return find_captures(spark, path, pages.select("url")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language in the documents."""
    found = best_collocations(mine_collocations(read_table(spark, data_dir, "documents")), 2000)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
