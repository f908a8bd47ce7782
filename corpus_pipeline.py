"""Turns a folder's ``documents`` table into packed training sequences.

Each stage reads what the one before it kept and is written as Parquet before the next
begins, so a lost executor costs tasks of one stage only:

1. quality rules drop documents that mostly repeat themselves or hold too few words;
2. exact deduplication keeps one of equal texts;
3. near-deduplication keeps one document of each group of similar fingerprints;
4. personal data are replaced by placeholders such as ``<EMAIL>``;
5. packing tokenises the rest into sequences of 2048 tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.digest_index import keep_first_copies, passing_index
from wayfarer.llm.packing import pack
from wayfarer.llm.personal_data import mask_personal_data
from wayfarer.llm.repetition import keep_good_documents
from wayfarer.llm.simhash import keep_one_of_each_component
from wayfarer.workspace import save_for_run


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with enough words and little repetition; null and empty texts go."""
    return keep_good_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of equal texts: the longest as written, then the smallest id, then the first of repeated rows."""
    with passing_index(spark) as index:
        return keep_first_copies(docs, index, "corpus")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar fingerprints, that with the smallest id; rows without an id stay."""
    return keep_one_of_each_component(docs, shingle_words=3, max_distance=2)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal data masked; null texts stay null."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences; a null text is its end token alone."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("personal data", mask_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages in order; returns the pieces of all packed sequences with their token ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save_for_run(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
