"""The corpus operators, applied to the tables of one folder.

Each function takes a session and the folder that holds ``documents``, ``labels``,
``benchmark`` and ``embeddings`` as Parquet tables, and returns the operator's full result
over the whole table.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.llm import (archives, decontamination, language, licenses, packing, ranking, secrets, simhash,
                          substrings, token_counts, toxicity, vectors)
from leadline.llm.tokens import default_tokenizer
from leadline.sources.checkpoints import shared_checkpoint_dir
from leadline.sources.tables import read_table

LONGEST_SEQUENCE = 2048


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document the classifier chain rejects, with the probability of each category."""
    return toxicity.toxic_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"),
                                    toxicity.QUALITY_FIRST)


def toxic_share_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Share of toxic documents per source and language, to see which sources to leave out."""
    return toxicity.toxic_share(read_table(spark, root, "documents"), read_table(spark, root, "labels"),
                                ["source", "lang"], toxicity.QUALITY_FIRST)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of credentials of each known shape, and the spans of all secrets."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    counts = [secrets.spans_of_kind("spans", kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
                        secrets.span_list(F.col("spans")).alias("spans"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document and benchmark item it holds, with the passage's place and edit distance."""
    return decontamination.benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document its SimHash fingerprint and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_distance=2)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices per document."""
    return licenses.find_licenses(read_table(spark, root, "documents"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per vector its near-duplicates of the same label, and whether it is the one to keep."""
    return vectors.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is kept out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    languages, weights = language.train(docs.where(~F.col("held_out")))
    found = language.predict(docs.drop("lang"), languages, weights)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage that also stands in another document."""
    return substrings.repeated_passages(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents as training sequences of power-of-two length."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), default_tokenizer("byte_bpe_50k.json"),
                                    LONGEST_SEQUENCE)
    return packing.number_sequences(pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document its size in bytes and tokens, and how many of its characters fit into one sequence."""
    counted = token_counts.prefix_counts(read_table(spark, root, "documents"), default_tokenizer("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LONGEST_SEQUENCE).alias("over_limit"),
                          token_counts.characters_within("prefixes", LONGEST_SEQUENCE).alias("characters_within_limit"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives all web pages below the shared folder and returns the records read back from there."""
    path = os.path.join(shared_checkpoint_dir(spark), "archives", uuid.uuid4().hex)
    archives.write_archive(read_table(spark, root, "pages"), path, dt.datetime.now(dt.timezone.utc))
    return archives.read_archive(spark, path, payloads=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item."""
    return ranking.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), 50)
