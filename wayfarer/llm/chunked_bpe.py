"""Byte-level BPE of texts of any length, encoded in overlapping chunks, and back to bytes.

Long texts are dealt out as chunks that overlap. Each chunk is pre-tokenised on its own;
where a chunk's pre-token boundaries meet those of the chunk before it, both agree from
there on, so the text is cut there and the pieces are encoded in parallel. Texts of one
chunk are encoded where they are read.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.workspace import save_for_run

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(PATTERN)


@dataclass(frozen=True)
class Chunks:
    """Characters in a chunk and how many of the next chunk's it also reads."""

    size: int = 32768
    overlap: int = 512


@lru_cache(maxsize=2)
def encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(ranks_file: str) -> list[bytes]:
    """Each id's bytes."""
    known = encoding(ranks_file)
    return [known.decode_single_token_bytes(i) for i in range(known.n_vocab)]


def _encode(text: Column, ranks_file: str) -> Column:
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        known = encoding(ranks_file)
        return pa.array([np.array(known.encode_ordinary(t.as_py() or ""), "<u4").tobytes() for t in texts], pa.binary())

    return encode(text)


def boundaries(text: str) -> list[int]:
    """Starts of pre-tokens. The last pre-token may be cut short, but it begins where it should."""
    return [m.start() for m in _SPLIT.finditer(text)]


def _deal(long: DataFrame, chunks: Chunks) -> DataFrame:
    """Chunks of each text with their pre-token boundaries inside the two overlaps."""

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row, doc_id, text in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py()
                for k, at in enumerate(range(0, len(text), chunks.size)):
                    chunk = text[at : at + chunks.size + chunks.overlap]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row]), pa.array([doc_id], pa.int64()), pa.array([k], pa.int32()), pa.array([chunk])], names=["row", "doc_id", "k", "chunk"]
                    )

    edge = pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))])

    @F.arrow_udf("struct<head:array<int>,tail:array<int>>")
    def edges(texts: pa.Array) -> pa.Array:
        found = [boundaries(t.as_py()) for t in texts]
        return pa.array([{"head": [b for b in f if b < chunks.overlap], "tail": [b - chunks.size for b in f if b >= chunks.size]} for f in found], edge)

    spread = long.mapInArrow(cut, "row bigint, doc_id bigint, k int, chunk string").repartition("row", "k")
    return save_for_run(spread.withColumn("edges", edges("chunk")), "text-chunks")


def _stitch(dealt: DataFrame, chunks: Chunks) -> DataFrame:
    """Pieces that can be encoded alone. From a chunk that never falls into step, the rest is one piece."""
    order = Window.partitionBy("row").orderBy("k")
    met = F.array_min(F.array_intersect(F.lag("edges.tail").over(order), F.col("edges.head")))
    marks = dealt.select("row", "k", F.when(F.col("k") == 0, 0).otherwise(met).alias("begin"))  # compared without their text
    lost = F.max(F.col("begin").isNull()).over(order)
    marks = marks.select("row", "k", F.when(~lost, F.col("begin")).alias("begin"))
    marks = marks.select("row", "k", "begin", F.count("begin").over(order).alias("piece"), F.lead("begin").over(order).alias("next"))
    first = F.coalesce("begin", F.lit(0))
    text = F.col("chunk").substr(first + 1, F.lit(chunks.size) + F.coalesce("next", F.lit(0)) - first)
    parts = dealt.join(marks, ["row", "k"]).select("row", "doc_id", "piece", F.struct("k", text.alias("text")).alias("part"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["text"]), "")
    return parts.groupBy("row", "doc_id", "piece").agg(joined.alias("text"))


def encode_texts(docs: DataFrame, ranks_file: str, chunks: Chunks = Chunks()) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every document.

    Null texts count as empty. Rows that share an id stay apart.
    """
    rows = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    size = F.char_length("text")
    short = rows.filter(size <= chunks.size).select("doc_id", _encode(F.col("text"), ranks_file).alias("ids"))
    long = rows.filter(size > chunks.size).withColumn("row", F.monotonically_increasing_id())
    pieces = _stitch(_deal(long, chunks), chunks).withColumn("ids", _encode(F.col("text"), ranks_file))
    in_order = F.array_sort(F.collect_list(F.struct("piece", F.hex("ids").alias("ids"))))
    whole = pieces.groupBy("row", "doc_id").agg(F.unhex(F.array_join(F.transform(in_order, lambda p: p["ids"]), "")).alias("ids"))
    return short.unionByName(whole.drop("row"))


def decode(ids: Column | str, ranks_file: str) -> Column:
    """The bytes that an ids column stands for; a text's own bytes if the ids came from it."""

    @F.arrow_udf("binary")
    def joined(column: pa.Array) -> pa.Array:
        tokens = token_bytes(ranks_file)
        return pa.array([b"".join(map(tokens.__getitem__, np.frombuffer(i.as_py() or b"", "<u4").tolist())) for i in column], pa.binary())

    return joined(ids)


def listed(ids: Column | str) -> Column:
    """Decimal ids joined by commas."""

    @F.arrow_udf("string")
    def joined(column: pa.Array) -> pa.Array:
        return pa.array([",".join(map(str, np.frombuffer(i.as_py() or b"", "<u4").tolist())) for i in column], pa.string())

    return joined(ids)
