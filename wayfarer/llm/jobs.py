"""Each text operator applied to the ``documents`` table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import language, toxicity
from wayfarer.llm.chunked_bpe import decode, encode_texts, listed
from wayfarer.llm.digest_index import deduplicate, passing_index
from wayfarer.llm.lexical_search import search
from wayfarer.llm.maxent_lm import score_texts
from wayfarer.llm.ngram_join import similar_documents
from wayfarer.llm.packing import pack
from wayfarer.llm.personal_data import personal_data
from wayfarer.llm.repetition import quality_report
from wayfarer.llm.simhash import near_duplicates
from wayfarer.llm.token_files import read_token_files, write_token_files
from wayfarer.workspace import run_folder


def _fold(doc_id: Column, folds: int) -> Column:
    """A document's fold for training and testing, by the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and the keep-or-reject verdict of every document."""
    return quality_report(_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays among its exact copies, by way of a new digest index."""
    with passing_index(spark) as index:
        return deduplicate(_documents(spark, data_dir), index, "all")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the component of near-duplicates it belongs to."""
    return near_duplicates(_documents(spark, data_dir), shingle_words=3, max_distance=2)


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place and checksum in token files written from the whole table, with 0 as end id."""
    folder = run_folder(spark, "token-files")
    write_token_files(_documents(spark, data_dir), folder, _tokenizer("byte_bpe_50k.json", tokenizer_dir), end_id=0)
    return read_token_files(spark, folder)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with 1 as end id."""
    pieces = pack(_documents(spark, data_dir), _tokenizer("byte_bpe_50k.json", tokenizer_dir), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens")


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids in the many-language vocabulary and of the bytes they decode to."""
    ranks_file = _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    found = encode_texts(_documents(spark, data_dir), ranks_file)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2(listed("ids"), 256).alias("ids_sha256"),
        F.sha2(decode("ids", ranks_file), 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(_documents(spark, data_dir))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def predicted_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(_fold(docs["doc_id"], 4) == 2, F.lit(False))
    trees = language.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(docs, trees).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(_fold(docs["doc_id"], 5) == 0, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.train(docs, labels.filter(_fold(labels["doc_id"], 5) != 0))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document, learned from four of five folds."""
    docs = _documents(spark, data_dir)
    scored = score_texts(docs, training=F.coalesce(_fold(docs["doc_id"], 5) != 1, F.lit(True)))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for the text of each benchmark item."""
    return search(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), limit=10)


def ngram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of five-word shingles of every document, and its component of documents that share 80 % of them."""
    return similar_documents(_documents(spark, data_dir), size=5, percent=80)
