"""Turns raw documents into training sequences, stage by stage.

``STAGES`` lists the stages in order. Each is a function of the session, the documents left
by the stage before, and the folder of the other tables. Every stage but the last returns
documents with the columns it was given: toxic documents, all but one of each group of
near-duplicates, and documents with benchmark passages are dropped; secrets are masked.
The last stage packs what is left into sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.llm import decontamination, packing, secrets, simhash, toxicity
from leadline.llm.tokens import default_tokenizer
from leadline.sources.checkpoints import ScratchTables
from leadline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a null text stay."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"), toxicity.QUALITY_FIRST)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents without words, null texts included, one stays."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_distance=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a null text stay."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``n_chars`` follows the masked text."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A null text is packed as an empty one."""
    return packing.number_sequences(packing.pack_documents(docs, default_tokenizer("byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the documents in ``sf_dir``; each result is stored and read again."""
    tables, docs = ScratchTables(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        before, docs = docs, tables.write(stage(spark, docs, sf_dir), name)
        tables.drop(before)
    return docs
