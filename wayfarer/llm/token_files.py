"""Token ids of a corpus in flat binary files that training reads by memory mapping.

A folder holds, for each part, ``NAME.tokens`` (unsigned integers, the smallest type
that holds the vocabulary), ``NAME.offsets`` (unsigned 64-bit: where each document
begins in the part, and the part's length) and ``NAME.ids`` (signed 64-bit document
ids), all little-endian. ``parts.json`` gives the token type and each part's place in
the corpus, a prefix sum of the parts before it. The folder must be on storage that the
driver and all executors mount, as memory mapping needs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import urlparse
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wayfarer.llm.tokens import batches, encoder

NO_ID = np.iinfo(np.int64).min  # stands for a null document id


def _mounted(folder: str) -> str:
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"Memory-mapped token files need a mounted folder, not {folder}")
    return url.path


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Writes every document's ids and ``end_id`` in ascending order of ``doc_id``.

    Null ids come first and null texts count as empty. A task that runs again replaces
    its files as a whole.
    """
    folder = _mounted(folder)
    os.makedirs(folder, exist_ok=True)
    kind = "<u2" if max(end_id + 1, encoder(tokenizer_file).vocabulary_size) <= 1 << 16 else "<u4"

    def write(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        name = f"part-{context.partitionId():06d}"
        draft = os.path.join(folder, f".{name}-{context.taskAttemptId()}")
        ids, lengths, end = [], [], np.array([end_id], "<u4")
        with open(draft + ".tokens", "wb") as out:
            for batch in rows:
                pairs = zip((x.as_py() for x in batch.column("text")), batch.column("doc_id").to_pylist())
                for group in batches(pairs):
                    for (_, doc_id), tokens in zip(group, encoder(tokenizer_file).encode([t for t, _ in group])):
                        out.write(np.append(tokens, end).astype(kind))
                        ids.append(NO_ID if doc_id is None else doc_id)
                        lengths.append(len(tokens) + 1)
        np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype("<u8").tofile(draft + ".offsets")
        np.array(ids, dtype="<i8").tofile(draft + ".ids")
        for ending in (".tokens", ".offsets", ".ids"):
            os.replace(draft + ending, os.path.join(folder, name + ending))
        yield pa.RecordBatch.from_pydict({"part": [name], "n_docs": [len(ids)], "n_tokens": [sum(lengths)]})

    ordered = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"]).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = sorted(ordered.mapInArrow(write, "part string, n_docs bigint, n_tokens bigint").collect())  # a row for each file
    starts = accumulate((p.n_tokens for p in parts), initial=0)
    listed = [{"name": p.part, "start": start, "n_docs": p.n_docs, "n_tokens": p.n_tokens} for p, start in zip(parts, starts)]
    with open(os.path.join(folder, "parts.json"), "w") as out:
        json.dump({"type": kind, "parts": listed}, out)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` in the corpus, ``n_tokens`` and ``ids_crc32`` of every stored document."""
    folder = _mounted(folder)
    with open(os.path.join(folder, "parts.json")) as listed:
        stored = json.load(listed)
    kind = stored["type"]

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, start in ((r["name"], r["start"]) for batch in rows for r in batch.to_pylist()):
            path = os.path.join(folder, name)
            offsets, ids = np.fromfile(path + ".offsets", "<u8").astype(np.int64), np.fromfile(path + ".ids", "<i8")
            if not len(ids):
                continue
            tokens = np.memmap(path + ".tokens", dtype=kind, mode="r")
            sums = [crc32(tokens[a:b].astype("<u4")) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, mask=ids == NO_ID), pa.array(offsets[:-1] + start), pa.array(np.diff(offsets)), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    places = spark.createDataFrame([(p["name"], p["start"]) for p in stored["parts"]], "name string, start bigint")
    return places.repartition(max(1, len(stored["parts"]))).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
