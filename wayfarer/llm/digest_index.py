"""Exact deduplication against a persistent index of text digests.

The index is a catalog table bucketed and sorted by digest. A delivery is reduced to
one row per distinct digest, joined against the index by a sort-merge anti-join, and
only digests that the index lacks are appended, so each delivery costs work in
proportion to its own size plus one ordered read of the digests.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.workspace import save_for_run

INDEX_SCHEMA = "text_sha256 string, keep_id bigint, keep_row bigint, group_size bigint, delivery string"
HOT_SHARE = 1000  # digests with more than one in so many rows: at most so many exist, so they are broadcast


def text_digest(text):
    """SHA-256 of a text without its ASCII white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def create_index(spark: SparkSession, table: str, buckets: int = 64) -> str:
    """Creates the index table if it is missing. More buckets suit larger corpora."""
    if not spark.catalog.tableExists(table):
        empty = spark.createDataFrame([], INDEX_SCHEMA)
        empty.write.bucketBy(buckets, "text_sha256").sortBy("text_sha256").saveAsTable(table)
    return table


@contextmanager
def passing_index(spark: SparkSession) -> Iterator[str]:
    """The name of an index for one corpus, dropped after the block. Results stay: they are read from files."""
    table = f"digest_index_{uuid.uuid4().hex[:12]}"
    try:
        yield create_index(spark, table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _append(fresh: DataFrame, table: str) -> None:
    stored = fresh.sparkSession.sql(f"DESCRIBE EXTENDED {table}").filter("col_name = 'Num Buckets'").first()
    buckets = int(stored.data_type)
    placed = fresh.repartition(buckets, "text_sha256")  # a bucket is one file for each delivery
    placed.write.mode("append").bucketBy(buckets, "text_sha256").sortBy("text_sha256").saveAsTable(table)


def deduplicate(docs: DataFrame, table: str, delivery: str) -> DataFrame:
    """Adds a delivery to the index and says for each of its rows which document stays.

    Of equal texts new to the index, the one with the most code points stays, then the
    smallest ``doc_id``, then the first row. Texts that the index holds from other
    deliveries are all dropped in favour of the document it names. A ``delivery`` that is
    run again, after a failure or on purpose, keeps the same rows again. ``group_size``
    counts the delivery's equal rows. A null id is the largest; null texts equal empty ones.
    """
    spark = docs.sparkSession
    create_index(spark, table)
    text = docs["text"]
    rows = save_for_run(
        docs.select(
            docs["doc_id"].cast("bigint").alias("doc_id"),
            text_digest(text).alias("text_sha256"),
            F.char_length(F.coalesce(text, F.lit(""))).alias("n_chars"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    best = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = (
        rows.groupBy("text_sha256")
        .agg(F.min(best).alias("best"), F.count("*").alias("group_size"))
        .select("text_sha256", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"), "group_size")
    )
    groups = save_for_run(groups, "digest-groups")
    known = spark.table(table)
    before = save_for_run(
        known.filter(~F.col("delivery").eqNullSafe(delivery)).join(groups.hint("merge"), "text_sha256", "left_semi").select("text_sha256", F.col("keep_id").alias("known_id")),
        "known-digests",
    )
    _append(groups.join(known.hint("merge"), "text_sha256", "left_anti").withColumn("delivery", F.lit(delivery)), table)

    decided = groups.join(before, "text_sha256", "left").select(
        "text_sha256",
        F.coalesce("known_id", "keep_id").alias("keep_id"),
        F.when(F.col("known_id").isNull(), F.col("keep_row")).alias("keep_row"),
        "group_size",
    )
    hot = F.broadcast(decided.filter(F.col("group_size") > rows.count() / HOT_SHARE))
    spread = rows.join(hot, "text_sha256")
    rest = rows.join(hot.select("text_sha256"), "text_sha256", "left_anti").join(decided, "text_sha256")
    kept = F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept")
    return spread.unionByName(rest).select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def keep_first_copies(docs: DataFrame, table: str, delivery: str) -> DataFrame:
    """The rows of a delivery that stay, with all their columns.

    Null and empty texts are equal, so one of them stays; ties go as in ``deduplicate``.
    """
    columns = docs.columns
    kept = deduplicate(docs, table, delivery).filter("kept").select(F.concat_ws(":", "doc_id", "text_sha256").alias("kept_key"))
    named = docs.toDF(*(f"c{i}" for i in range(len(columns))))
    doc_id, text = (F.col(f"c{columns.index(x)}") for x in ("doc_id", "text"))
    keyed = named.withColumn("kept_key", F.concat_ws(":", doc_id.cast("bigint"), text_digest(text)))
    # Repeated rows share their key; dropDuplicates reuses the join's partitioning.
    return keyed.join(kept, "kept_key", "left_semi").dropDuplicates(["kept_key"]).drop("kept_key").toDF(*columns)
