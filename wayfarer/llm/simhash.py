"""Near-duplicates by SimHash fingerprints, linked by way of pivot distance tables.

Fingerprints that differ in few bits agree on most of several bit bands, so they meet
in a block of equal bands. There, each fingerprint's Hamming distances to a table of
reference fingerprints (pivots) discard pairs: distances to any pivot differ by no more
than the pair's own distance. Survivors are verified bit by bit. Blocks too large to
compare pair by pair are linked through shared neighbouring fingerprints instead, which
is exact as well and costs the same for each fingerprint, however many there are.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.components import connected_components
from wayfarer.workspace import save_for_run

PIVOTS = [int(x) for x in np.random.default_rng(64).integers(-(2**63), 2**63, 16)]
SPARE_BANDS = 3  # bands that stay equal beside those that differing bits can touch
PAIRWISE_BLOCK = 256  # larger blocks are linked through neighbours
SHINGLES_AT_A_TIME = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64 majority bits of the hashes of all word shingles; 0 for a text without a word."""
    words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    digest, n = xxhash.xxh64_intdigest, min(shingle_words, len(words))
    ones, count = np.zeros(64, dtype=np.int64), len(words) - n + 1
    for lo in range(0, count, SHINGLES_AT_A_TIME):
        part = words[lo : lo + SHINGLES_AT_A_TIME + n - 1]
        hashes = np.array([digest(b" ".join(s), 42) for s in zip(*(part[i:] for i in range(n)))], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text)


def _bits(positions) -> int:
    value = sum(1 << p for p in positions)
    return value - 2**64 if value >= 2**63 else value


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _blocks(prints: DataFrame, max_distance: int) -> DataFrame:
    """Each fingerprint with every choice of ``SPARE_BANDS`` equal bands."""
    cuts = np.linspace(0, 64, max_distance + SPARE_BANDS + 1).round().astype(int)
    bands = [range(a, b) for a, b in zip(cuts, cuts[1:])]
    masks = [_bits(p for band in choice for p in band) for choice in combinations(bands, SPARE_BANDS)]
    keys = F.array(*(F.struct(F.lit(i).alias("bands"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)))
    return prints.select("print", F.explode(keys).alias("block"))


def _pairwise_links(shared: DataFrame, max_distance: int) -> DataFrame:
    """Links within blocks: pivot distances discard pairs before bits are compared."""
    table = shared.select("block", "print", *(_distance(F.col("print"), F.lit(p)).alias(f"p{i}") for i, p in enumerate(PIVOTS)))
    a, b = table.alias("a"), table.alias("b")
    apart = F.greatest(*(F.abs(F.col(f"a.p{i}") - F.col(f"b.p{i}")) for i in range(len(PIVOTS))))
    near = (apart <= max_distance) & (_distance(F.col("a.print"), F.col("b.print")) <= max_distance)
    return a.join(b, (F.col("a.block") == F.col("b.block")) & (F.col("a.print") < F.col("b.print")) & near).select(
        F.col("a.print").alias("u"), F.col("b.print").alias("v")
    )


def _neighbour_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links through fingerprints that lie between two others.

    Two fingerprints are within the distance if and only if some value is within half of
    it, rounded down, of one and half, rounded up, of the other.
    """
    inner, outer = max_distance // 2, (max_distance + 1) // 2
    flips = [(_bits(c), k <= inner) for k in range(outer + 1) for c in combinations(range(64), k)]
    steps = F.array(*(F.struct(F.lit(m).alias("flip"), F.lit(close).alias("close")) for m, close in flips))
    around = prints.select("print", F.explode(steps).alias("step")).select(
        F.col("print").bitwiseXOR(F.col("step.flip")).alias("between"), "print", "step.close"
    )
    centre = around.groupBy("between").agg(F.min(F.when(F.col("close"), F.col("print"))).alias("centre"), F.count("*").alias("n"))
    return around.join(centre.filter("n > 1 and centre is not null"), "between").select(F.col("print").alias("u"), F.col("centre").alias("v"))


def _placed(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """``doc_id`` and ``print`` of every document, and ``first``: both of its component's first document.

    Links join fingerprints, not ids, so different texts that share an id stay apart.
    """
    rows = save_for_run(docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), simhash(docs["text"], shingle_words).alias("print")), "fingerprints")
    prints = save_for_run(rows.groupBy("print").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")

    blocks = _blocks(prints.filter("least_id is not null"), max_distance)
    sizes = blocks.groupBy("block").count().filter("count > 1")
    shared = save_for_run(blocks.join(sizes, "block"), "shared-blocks")
    large = shared.filter(F.col("count") > PAIRWISE_BLOCK).select("print").distinct()
    links = _pairwise_links(shared.filter(F.col("count") <= PAIRWISE_BLOCK), max_distance).unionByName(_neighbour_links(large, max_distance))

    found = connected_components(links)
    linked = prints.join(found, prints["print"] == found["node"], "left").select("print", "least_id", F.coalesce("component", "print").alias("component"))
    linked = save_for_run(linked, "linked-fingerprints")  # from files, the joins can split a large component and a frequent fingerprint
    first = linked.groupBy("component").agg(F.min(F.struct(F.col("least_id").alias("doc_id"), "print")).alias("first"))
    placed = save_for_run(linked.join(first, "component").select("print", "first"), "fingerprint-components")
    return rows.join(placed, "print")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` in hex and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    a component is named by the smallest id that links reach. Null and empty texts have
    fingerprint 0 and are linked like others. Documents without an id join no component
    of their own: theirs is that of their fingerprint, or null.
    """
    placed = _placed(docs, shingle_words, max_distance)
    return placed.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def keep_one_of_each_component(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Documents without those that have a near-duplicate of smaller id; rows without an id stay.

    Different texts that share an id are kept or dropped each by its own fingerprint.
    """
    columns = docs.columns
    repeats = _placed(docs, shingle_words, max_distance).filter("doc_id <> first.doc_id or print <> first.print")
    dropped = repeats.select(F.col("doc_id").alias("dropped_id"), F.col("print").alias("dropped_print")).distinct()
    named = docs.toDF(*(f"c{i}" for i in range(len(columns))))
    named = named.withColumn("print", simhash(f"c{columns.index('text')}", shingle_words))
    same = (named[f"c{columns.index('doc_id')}"] == dropped["dropped_id"]) & (named["print"] == dropped["dropped_print"])
    return named.join(dropped, same, "left_anti").drop("print").toDF(*columns)
