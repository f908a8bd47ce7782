"""Links texts by the Jaccard similarity of their word n-gram sets, by a blocked sparse matrix product.

The matrix has a row for each distinct set and a column for each n-gram; its product with
itself counts the n-grams that two sets share. Few rows need multiplying:

1. Texts with equal sets are one row, whatever their number.
2. A set that holds more n-grams of its own than the similarity lets two sets differ in
   has no partner. Long texts that merely quote a common passage end here.
3. Similar sets share one of their rarest n-grams, so the remaining rows fall into groups
   that meet in such n-grams.

A group is multiplied in blocks of bounded size. Each block also takes the group's
leaders, which connects most of a large group at once; only rows still apart from its
first then meet all blocks. Blocks pass on one link a row, never all pairs.

Sets and n-grams go by 64-bit hashes, so among n different ones two are confused with a
probability below n * n / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.arrays import mix, slices, split_words
from wayfarer.llm.components import connected_components
from wayfarer.workspace import save_for_run

LOW_GRAMS = 2**64 // 3  # n-grams with smaller hashes usually suffice to find partners
BLOCK_ROWS, BLOCK_GRAMS = 1024, 1 << 21
MOST_SENT_ROWS = 1 << 21  # of up to 32 bytes
LEADERS = 32
MERGES = 2
PRODUCTS_AT_A_TIME = 1 << 21
_ROLL = np.uint64(0x9E3779B97F4A7C15)


def gram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct word n-grams; a shorter text is one n-gram."""
    for part in slices(texts):
        words = split_words(part, lower=True)
        first, count = words.first, np.diff(words.first)
        grams = hashes = words.hashes()
        short = np.zeros(len(part), dtype=np.uint64)
        for n in range(1, size + 1):
            if n > 1:
                grams = grams[:-1] * _ROLL + hashes[n - 1 :]
            if n < size:
                short[count == n] = mix(grams[first[:-1][count == n]] + np.uint64(n))
        grams = mix(grams + np.uint64(size))
        for i, n in enumerate(count):
            yield np.unique(grams[first[i] : first[i + 1] - size + 1]) if n >= size else short[i : i + (n > 0)]


def _set_id(grams: np.ndarray) -> int:
    """A hash of a whole set."""
    total = np.sum(mix(grams ^ _ROLL), keepdims=True)
    return int(mix(total + np.uint64(len(grams))).view(np.int64)[0])


def _differing(n: int, percent: int) -> int:
    """How many members of a set of ``n`` may be missing from a similar set."""
    return n * (100 - percent) // 100


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def _leading_grams(grams: np.ndarray, percent: int) -> np.ndarray:
    """The n-grams with low hashes; all of them where fewer are low than may differ."""
    low = int(np.searchsorted(grams, np.uint64(LOW_GRAMS)))
    return grams[:low] if low > _differing(len(grams), percent) else grams


def _sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``set_id``, ``n`` and leading ``grams`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, leading = [], [], []
            for grams in gram_sets(batch.column("text"), size):
                ids.append(_set_id(grams) if len(grams) else None)
                sizes.append(len(grams))
                leading.append(_leading_grams(grams, percent))
            columns = [batch.column("doc_id"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), _lists(leading)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "set_id", "n", "grams"])

    return docs.mapInArrow(run, "doc_id bigint, set_id bigint, n bigint, grams array<bigint>")


def _light(table: DataFrame) -> DataFrame:
    """A saved table of narrow rows, sent to every executor if it is small enough, else merged."""
    return F.broadcast(table) if table.count() <= MOST_SENT_ROWS else table.hint("merge")


def _open_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id``, its smallest ``reader`` and ``places`` of the sets that may have a partner.

    Take one order of all n-grams: low hashes first, among them rare ones first. Two
    similar sets then share one of the first ``differing + 1`` n-grams of each. N-grams
    that a single set holds come first of all; ``places`` counts what they leave.
    """
    low = sets.select("set_id", F.explode("grams").alias("gram")).filter(F.col("gram").between(0, LOW_GRAMS - 1))
    owners = low.groupBy("gram").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
    own = owners.filter("set_id = other").groupBy("set_id").agg(F.count("*").alias("own"))
    classes = sets.groupBy("set_id").agg(F.max("n").alias("n"), F.min("doc_id").alias("reader"))
    places = F.floor(F.col("n") * (100 - percent) / 100) + 1 - F.coalesce("own", F.lit(0))
    return save_for_run(classes.join(own, "set_id", "left").select("set_id", "reader", places.alias("places")).filter("places > 0"), "open-sets")


def _groups(sets: DataFrame, open_sets: DataFrame) -> DataFrame:
    """``set_id`` and ``group``: similar sets share a group, and a set may be in several."""
    read = open_sets.select(F.col("set_id").alias("open_id"), "reader", "places")
    once = sets.join(_light(read), (sets["set_id"] == read["open_id"]) & sets["doc_id"].eqNullSafe(read["reader"]))
    held = save_for_run(once.select("set_id", "places", F.explode("grams").alias("gram")), "shared-grams")
    shared = held.groupBy("gram").agg(F.count("*").alias("sets")).filter("sets > 1")
    low = F.col("gram").between(0, LOW_GRAMS - 1)
    place = F.row_number().over(Window.partitionBy("set_id").orderBy(F.desc(low), "sets", "gram"))
    first = held.join(shared.hint("merge"), "gram").withColumn("place", place).filter("place <= places")
    first = save_for_run(first.select("set_id", "gram"), "rarest-shared-grams")
    leaders = first.groupBy("gram").agg(F.min("set_id").alias("leader"), F.count("*").alias("sets")).filter("sets > 1")
    groups = save_for_run(first.join(leaders, "gram").select("set_id", "leader", F.col("leader").alias("group")).distinct(), "leaders")
    # Sets that share an n-gram share its leader. Naming leaders after smaller ones that they meet keeps that, and merges groups.
    for _ in range(MERGES):
        smallest = F.min("group").over(Window.partitionBy("set_id"))  # a set has few leaders
        met = groups.withColumn("group", smallest).groupBy("leader").agg(F.min("group").alias("group"))
        groups = save_for_run(groups.drop("group").join(met, "leader"), "leaders")
    return save_for_run(groups.select("set_id", "group").distinct(), "groups")


def _similar_rows(rows: pa.Table, percent: int) -> pa.Table:
    """Links between the rows of a block: every row that asks is multiplied with all rows.

    Each row passes on one link at most, to the smallest row that links reach.
    """
    rows = rows.sort_by("set_id")
    ids, n, asks = (rows.column(c).to_numpy() for c in ("set_id", "n", "asks"))
    lists = rows.column("grams").combine_chunks()
    owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
    _, column, held_by = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    by_column = owner[np.argsort(column, kind="stable")]
    begin = np.cumsum(held_by) - held_by
    shared = held_by[column] > 1
    owner, column = owner[shared], column[shared]
    entries = np.searchsorted(owner, np.arange(len(ids) + 1))

    label = np.arange(len(ids))
    tile = max(1, PRODUCTS_AT_A_TIME // len(ids))
    asking = np.flatnonzero(asks)
    for lo in range(0, len(asking), tile):
        part = asking[lo : lo + tile]
        overlap = np.zeros(len(part) * len(ids), dtype=np.int64)
        held = np.concatenate([np.arange(entries[i], entries[i + 1]) for i in part])
        row = np.repeat(np.arange(len(part)), entries[part + 1] - entries[part])
        size = held_by[column[held]]
        done = np.cumsum(size)
        i = 0
        while i < len(held):
            j = max(i + 1, int(np.searchsorted(done, done[i] - size[i] + PRODUCTS_AT_A_TIME, "right")))
            steps = np.arange(size[i:j].sum()) - np.repeat(done[i:j] - size[i:j] - (done[i] - size[i]), size[i:j])
            partner = by_column[np.repeat(begin[column[held[i:j]]], size[i:j]) + steps]
            overlap += np.bincount(np.repeat(row[i:j], size[i:j]) * len(ids) + partner, minlength=len(overlap))
            i = j
        # shared / all >= percent / 100, where all = n + n - shared
        similar = (100 + percent) * overlap.reshape(len(part), -1) >= percent * (n[part][:, None] + n)
        for at, partners in zip(part, similar):
            met = np.unique(label[np.append(np.flatnonzero(partners), at)])
            if len(met) > 1:
                label[np.isin(label, met)] = met[0]
    linked = label != np.arange(len(ids))
    return pa.table({"u": ids[linked], "v": ids[label[linked]]})


def _multiply(blocks: DataFrame, keys: list[str], percent: int) -> DataFrame:
    named = blocks.select(*keys, "set_id", "n", "asks", "grams")
    return save_for_run(named.groupBy(*keys).applyInArrow(lambda rows: _similar_rows(rows, percent), "u bigint, v bigint"), "similar-sets")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets of each group; ``sets`` has ``group``, ``set_id``, ``n`` and ``grams``."""
    count = F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n") / BLOCK_GRAMS)).cast("int")
    blocks = sets.groupBy("group").agg(count.alias("blocks"), F.min("set_id").alias("first"))
    blocks = _light(save_for_run(blocks, "group-sizes"))
    placed = save_for_run(sets.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int")), "blocks-of-sets")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))

    large = placed.filter("blocks > 1")
    if large.isEmpty():
        return _multiply(placed.withColumn("asks", F.lit(True)), ["group", "block"], percent)
    place = F.row_number().over(Window.partitionBy("group").orderBy("set_id"))
    leaders = large.select("group", "set_id").withColumn("place", place).filter(F.col("place") <= LEADERS).drop("place")
    guests = large.join(leaders, ["group", "set_id"], "left_semi").withColumn("guest_of", every_block).filter("guest_of <> block")
    guests = guests.withColumn("block", F.col("guest_of")).drop("guest_of")
    links = _multiply(placed.unionByName(guests).withColumn("asks", F.lit(True)), ["group", "block"], percent)

    # Rows linked to the group's first are one component; the rest is multiplied with every block, in blocks of its own.
    apart = (large["set_id"] == links["u"]) & (large["first"] == links["v"])
    rest = save_for_run(large.join(links, apart, "left_anti").filter("set_id <> first"), "sets-apart-from-the-first")
    own = rest.select("group", F.col("block").alias("rest_block")).distinct()
    asking = rest.withColumn("rest_block", F.col("block")).withColumn("block", every_block).withColumn("asks", F.lit(True))
    asked = large.join(own, "group").withColumn("asks", F.lit(False))
    return links.unionByName(_multiply(asking.unionByName(asked), ["group", "rest_block", "block"], percent))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their sets of word n-grams of ``size`` share at least
    ``percent`` of what they hold together; ``component_id`` is the smallest id that
    links reach. A shorter text is one n-gram. Null texts and texts without a word have
    an empty set and no link. Documents without an id link others; repeated rows are
    equal to each other and share a component.
    """
    texts = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"])
    sets = save_for_run(_sets(texts, size, percent), "gram-sets")
    named = sets.filter("set_id is not null")
    open_sets = _open_sets(named, percent)
    groups = _groups(named, open_sets)
    readers = save_for_run(open_sets.join(groups, "set_id", "left_semi").select("reader").distinct(), "documents-to-compare")
    again = texts.join(_light(readers), texts["doc_id"].eqNullSafe(readers["reader"]), "left_semi")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                found = [g for g in gram_sets(part, size) if len(g)]
                columns = [pa.array([_set_id(g) for g in found], pa.int64()), pa.array([len(g) for g in found], pa.int64()), _lists(found)]
                yield pa.RecordBatch.from_arrays(columns, names=["set_id", "n", "grams"])

    compared = save_for_run(again.select("text").mapInArrow(whole, "set_id bigint, n bigint, grams array<bigint>").join(_light(groups), "set_id"), "sets-to-compare")
    found = connected_components(_links(compared, percent))

    classes = named.groupBy("set_id").agg(F.min("doc_id").alias("least_id"))
    linked = save_for_run(classes.join(found, classes["set_id"] == found["node"], "left").select("set_id", "least_id", F.coalesce("component", "set_id").alias("component")), "linked-sets")
    first = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    placed = save_for_run(linked.join(first, "component").select("set_id", "component_id"), "set-components")
    marked = sets.select("doc_id", "set_id", F.col("n").alias("n_shingles")).join(placed, "set_id", "left")
    return marked.select("doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
