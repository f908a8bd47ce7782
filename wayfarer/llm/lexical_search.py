"""Ranked lexical search: the best documents for each item of a query set.

Documents are reduced to bags: how often they hold each term of the items, and a length
factor. Documents with equal bags score alike for every item, so they form one class,
found by hash and verified by value. Each class is scored once for all items, and only
then expanded into its members. Copies of one text, however many, cost one scoring.

Items are taken in blocks of bounded size, so any number of them fits in memory; each
block reads the documents once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from wayfarer.workspace import save_for_run

ITEMS_AT_A_TIME, ITEM_CHARS_AT_A_TIME = 1024, 1 << 20
PRODUCTS_AT_A_TIME = 1 << 20  # term matches added up at a time in a task
BAG = "doc_id bigint, n bigint, terms array<int>, counts array<int>"

# ASCII other than digits and letters separates terms; A-Z become lower case.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _blocks(items: Iterable[Row]) -> Iterator[list[Row]]:
    block, size = [], 0
    for item in items:
        block.append(item)
        size += len(item["text"] or "")
        if len(block) == ITEMS_AT_A_TIME or size >= ITEM_CHARS_AT_A_TIME:
            yield block
            block, size = [], 0
    if block:
        yield block


def _bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Every document's number of terms, and its counts of those in the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, bags = [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                bags.append(sorted(found.items()))
            ends = np.cumsum([0, *map(len, bags)])
            flat = np.fromiter(chain.from_iterable(chain.from_iterable(bags)), np.int32, 2 * ends[-1]).reshape(-1, 2)
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat[:, i])) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])

    return docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"]).mapInArrow(run, BAG)


class _Best:
    """The best classes of each item so far: by score, then by smallest member."""

    def __init__(self, items: int, limit: int):
        self.limit, self.least = limit, np.ones(items, dtype=np.int64)
        self.item, self.score, self.first = (np.zeros(0, np.int64) for _ in range(3))
        self.members = np.zeros(0, object)

    def add(self, scores: np.ndarray, first: np.ndarray, members: np.ndarray) -> None:
        if len(scores) > self.limit:  # what falls behind within these classes alone can't rank
            self.least = np.maximum(self.least, np.partition(scores, -self.limit, axis=0)[-self.limit])
        at, item = np.nonzero(scores >= self.least)
        item, score = np.append(self.item, item), np.append(self.score, scores[at, item])
        first, members = np.append(self.first, first[at]), np.append(self.members, members[at])
        order = np.lexsort((first, -score, item))
        place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        last = order[place == self.limit - 1]
        self.least[item[last]] = score[last]
        kept = order[place < self.limit]
        self.item, self.score, self.first, self.members = item[kept], score[kept], first[kept], members[kept]


def _best_classes(classes: DataFrame, bags: list[Counter], weights: np.ndarray, limit: int) -> DataFrame:
    """The best classes of each item among those that a task reads."""
    postings = sorted((term, item, count) for item, bag in enumerate(bags) for term, count in bag.items())
    term, asks, times = np.array(postings, dtype=np.int64).reshape(-1, 3).T
    begin = np.searchsorted(term, np.arange(len(weights) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(bags), limit)
        for batch in batches:
            held, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy()
            ends, held = np.append(0, np.cumsum(held.value_lengths().to_numpy())), held.flatten().to_numpy()
            m = np.repeat(batch.column("m").to_numpy(), np.diff(ends))
            worth = weights[held] * ((1_000_000_000 * counts.astype(np.int64)) // (1000 * counts.astype(np.int64) + 8 * m))
            members = np.empty(len(batch), object)
            for i, ids in enumerate(batch.column("members").to_pylist()):
                members[i] = ids
            first = np.array([x[0] for x in members], dtype=np.int64)
            matches = begin[held + 1] - begin[held]
            done = np.append(0, np.cumsum(matches))[ends]  # matches before each class
            i = 0
            while i < len(batch):
                j = max(i + 1, int(np.searchsorted(done, done[i] + PRODUCTS_AT_A_TIME, "right")) - 1)
                j = min(j, i + max(1, PRODUCTS_AT_A_TIME // len(bags)))
                part = slice(ends[i], ends[j])
                size = matches[part]
                steps = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                at = np.repeat(begin[held[part]], size) + steps
                row = np.repeat(np.repeat(np.arange(j - i), np.diff(ends[i : j + 1])), size)
                scores = np.zeros((j - i) * len(bags), dtype=np.int64)
                np.add.at(scores, row * len(bags) + asks[at], np.repeat(worth[part], size) * times[at])
                best.add(scores.reshape(j - i, -1), first[i:j], members[i:j])
                i = j
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.item), pa.array(best.score), pa.array(list(best.members), pa.list_(pa.int64()))], names=["item", "score", "members"]
        )

    return classes.mapInArrow(run, "item bigint, score bigint, members array<bigint>")


def _search_block(docs: DataFrame, items: list[Row], limit: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    asked = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms(item["text"])) for item in items]
    bags = save_for_run(_bags(docs, vocabulary), "term-bags")

    held, total = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    frequency = np.zeros(len(vocabulary), dtype=np.int64)
    for term, count in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the block's terms
        frequency[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * held + 2) / (2 * int(f) + 1))) for f in frequency], dtype=np.int64)

    bag = ["hash", "m", "terms", "counts"]
    m = F.lit(25) + F.expr(f"(75 * n * {held}L) div {max(total or 0, 1)}L")
    named = bags.filter("doc_id is not null and size(terms) > 0").withColumn("m", m)
    named = named.withColumn("hash", F.xxhash64("terms", "counts", "m"))
    place = F.row_number().over(Window.partitionBy(*bag).orderBy("doc_id"))  # cut before the shuffle, so a class of any size is cheap
    first = named.withColumn("place", place).filter(F.col("place") <= limit)
    classes = first.groupBy(*bag).agg(F.sort_array(F.collect_list("doc_id")).alias("members"))

    found = _best_classes(classes.drop("hash"), asked, weights, limit).select("item", "score", F.explode("members").alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).filter(F.col("rank") <= limit)
    names = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(items)], "item bigint, item_id bigint")
    return save_for_run(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "ranked-documents")


def search(docs: DataFrame, items: DataFrame, limit: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's best documents.

    A term's weight falls with the number of documents that hold it; its worth in a
    document grows with its count there, ever slower, and less so in long documents.
    Whole numbers throughout, so the result is the same on every machine. Only scores
    above 0 are ranked, equal ones by ``doc_id``.

    Null and empty texts hold no term: such documents are never found and such items find
    none. Documents without an id count in the statistics but aren't ranked. Repeated rows
    each count and rank on their own, whether documents or items.
    """
    wanted = items.select(items["item_id"].cast("bigint").alias("item_id"), items["text"])
    parts = [_search_block(docs, block, limit) for block in _blocks(wanted.toLocalIterator())]
    return reduce(DataFrame.unionByName, parts, docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint"))
