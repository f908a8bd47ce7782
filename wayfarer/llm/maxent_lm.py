"""Scores texts by a hashed maximum-entropy language model over a tree of words.

A word is reached by binary decisions. The first ones choose its class, a hashed word
ending, and the others the word inside the class, until the tree has about one leaf for
every distinct word. Each decision is a maximum-entropy model of its own: the odds that
the word counts give it, plus weights of hashed features, which are the previous word,
the one before that (a skip feature) and both together. So the words before a word weigh
every word of the vocabulary, not only its class.

Training sums gradients over Spark tasks and takes one step of all weights for each slice
of the corpus. Word counts cover the whole corpus: frequent words, of which there can only
be so many, are looked up where texts are read, all others by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.arrays import in_slices, mix, slices, split_words, sums_between
from wayfarer.workspace import save_for_run

CLASSES = 32  # the first is the end of a text, the others are hashed word endings
LEVELS = (5, 20)  # fewest, which choose the class, and most; the vocabulary decides
ROW_BITS = 16  # of the hashed rows that the features of one level share
FREQUENT = 1 << 20  # words with more than one in so many tokens are looked up directly
ROUNDS = 5
RATE = 0.5  # of a step, which several features share
SMOOTH = 10.0  # holds back weights of features that were seen a few times
SLICE = 1 << 20  # bytes of text, and tokens, whose arrays stay in a core's cache
TOKENS_AT_A_TIME = 1 << 14
TOKENS_OF_TASK = 1 << 22  # that a training task reads at least, as it sends sums of all weights
SPREAD = np.uint64(0x9E3779B97F4A7C15)
END = np.uint64(0x1D8E4E27C47D1240)


@dataclass
class Tokens:
    """Word and end tokens of a batch; text i has tokens ``first[i]`` to ``first[i + 1]``.

    A word is the hash of its bytes with its class in the lowest bits. ``features`` holds
    the hash of each feature (rows) before each token (columns).
    """

    words: np.ndarray
    features: np.ndarray
    first: np.ndarray


def _tokens(texts: pa.Array) -> Tokens:
    found = split_words(texts, lower=True)
    n = len(found.starts) + len(texts)
    first = found.first + np.arange(len(texts) + 1)
    ends = first[1:] - 1
    is_word = np.ones(n, dtype=bool)
    is_word[ends] = False
    words = np.full(n, END)
    last = found.data[found.ends - 1].astype(np.uint64)
    last += np.where(found.ends - found.starts > 1, found.data[found.ends - 2], 0).astype(np.uint64) << np.uint64(8)
    ending = mix(last + np.uint64(1)) % np.uint64(CLASSES - 1) + np.uint64(1)
    words[is_word] = found.hashes() // np.uint64(CLASSES) * np.uint64(CLASSES) + ending
    past = [words]
    for _ in range(2):
        before = np.concatenate([[END], past[-1][:-1]])
        before[first[:-1]] = END
        past.append(before)
    _, one, two = past
    features = np.stack([mix(one), mix(two + np.uint64(7)), mix(one * np.uint64(3) + mix(two))])
    return Tokens(words, features, first)


def _nodes(words: np.ndarray, level: int) -> np.ndarray:
    """The node of the tree's level that each word is under."""
    return (words & np.uint64((1 << level) - 1)).view(np.int64)


def _classes(words: np.ndarray) -> np.ndarray:
    return _nodes(words, LEVELS[0])


@dataclass
class Tree:
    """For each level, the log odds of a set bit at its nodes by word counts, and the feature weights."""

    odds: list[np.ndarray]
    weights: np.ndarray


def tree_of(mass: np.ndarray) -> Tree:
    """The tree over leaves of this mass, without weights; a leaf's number holds its words' lowest bits."""
    odds = []
    while len(mass) > 1:
        unset, is_set = mass.reshape(2, -1)
        odds.insert(0, np.log(is_set / unset).astype(np.float32))
        mass = unset + is_set
    return Tree(odds, np.zeros((len(odds), 1 << ROW_BITS), dtype=np.float32))


def _decisions(words: np.ndarray, features: np.ndarray, tree: Tree) -> Iterator[tuple[np.ndarray, ...]]:
    """For each level: the features' rows, each word's bit, and its log odds by counts and by the model."""
    for level, (odds, weights) in enumerate(zip(tree.odds, tree.weights)):
        node = _nodes(words, level)
        rows = ((features ^ node.view(np.uint64)) * SPREAD >> np.uint64(64 - ROW_BITS)).view(np.int64)
        usual = odds.take(node)
        yield rows, (words >> np.uint64(level) & np.uint64(1)).astype(np.float32), usual, usual + weights.take(rows).sum(axis=0)


def _gains(words: np.ndarray, features: np.ndarray, tree: Tree) -> np.ndarray:
    """How much likelier each word is after the words before it than by counts alone, as a natural logarithm."""
    gain = np.zeros(len(words), dtype=np.float32)
    for _, bit, usual, odds in _decisions(words, features, tree):
        sign = 1 - 2 * bit
        gain += np.log((1 + np.exp(sign * usual)) / (1 + np.exp(sign * odds)))
    return gain


def _add_gradients(total: np.ndarray, tokens: Tokens, tree: Tree) -> None:
    """Adds each weight's gradient and curvature over the tokens to the two parts of ``total``."""
    for lo in range(0, len(tokens.words), TOKENS_AT_A_TIME):
        part = slice(lo, lo + TOKENS_AT_A_TIME)
        for level, (rows, bit, _, odds) in enumerate(_decisions(tokens.words[part], tokens.features[:, part], tree)):
            p = 1 / (1 + np.exp(-odds))
            for to, each in zip(total, (bit - p, p * (1 - p))):
                to[level] += np.bincount(rows.ravel(), np.tile(each, len(rows)), 1 << ROW_BITS)


def _step(total: np.ndarray) -> np.ndarray:
    gradient, curvature = total
    return (RATE * gradient / (curvature + SMOOTH)).astype(np.float32)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and count ``n`` of every distinct token of the texts."""

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            words = [_tokens(part).words for part in slices(batch.column("text"), SLICE)]
            distinct, n = np.unique(np.concatenate(words), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": distinct.view(np.int64), "n": n})

    return docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _gathered(docs: DataFrame, tree: Tree, tasks: int) -> np.ndarray:
    """Gradient and curvature of every weight, summed over at most so many tasks."""
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(tree)
    shape, blocks = (2, *tree.weights.shape), 64

    def gather(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for part in (part for batch in rows for part in slices(batch.column("text"), SLICE)):
            _add_gradients(total, _tokens(part), shared.value)
        sums = pa.FixedSizeListArray.from_arrays(total.astype(np.float32).ravel(), total.size // blocks).cast(pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(blocks)), sums], ["block", "sums"])

    texts = docs.select("text")
    tasks = min(tasks, texts.rdd.getNumPartitions())
    parts = texts.coalesce(max(1, tasks)).mapInArrow(gather, "block bigint, sums array<float>")
    if tasks > 1:
        parts = parts.repartition("block")  # before the summarizer makes doubles of them
    summed = parts.groupBy("block").agg(Summarizer.sum(array_to_vector("sums")).alias("sums"))
    found = summed.select("block", vector_to_array("sums").alias("sums")).toArrow().sort_by("block")
    sums = found["sums"].combine_chunks().flatten().to_numpy()
    return sums.reshape(shape) if len(sums) else np.zeros(shape)


def fit_tree(docs: DataFrame, mass: np.ndarray) -> Tree:
    """The tree with its feature weights; every document is used in one of the rounds."""
    tree = tree_of(mass)
    tokens = int(mass.sum()) // ROUNDS
    tasks = min(tokens // TOKENS_OF_TASK, docs.sparkSession.sparkContext.defaultParallelism)
    for i in range(ROUNDS):
        part = docs.filter(F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(ROUNDS)) == i)
        tree.weights += _step(_gathered(part, tree, tasks))
    return tree


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of every document, learned from those for which ``training`` holds.

    ``base_score`` is that of single words by their smoothed share of all training
    tokens, ``score`` the model's. ``n_known`` counts tokens that occur in training.
    Null texts count as empty; every text ends with one end token.
    """
    rows = docs.select(docs["doc_id"], docs["text"], F.coalesce(training, F.lit(False)).alias("training"))
    learned = rows.filter("training")
    vocabulary = save_for_run(count_words(learned), "word-counts")
    n_train, kinds = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    leaves = 1 << min(max(kinds.bit_length(), LEVELS[0]), LEVELS[1])
    leaf = F.col("word").bitwiseAND(F.lit(leaves - 1)).alias("leaf")
    filled = vocabulary.groupBy(leaf).agg(F.sum(F.col("n") + 0.5).alias("mass")).toArrow()
    mass = np.full(leaves, 0.5)  # for the words of a leaf that training hasn't seen
    mass[filled["leaf"].to_numpy()] += filled["mass"].to_numpy()
    tree = fit_tree(learned, mass)

    often = F.col("n") > n_train / FREQUENT
    frequent = vocabulary.filter(often).select("word", "n").orderBy("word").toPandas()
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((frequent["word"].to_numpy(), np.log10(frequent["n"].to_numpy() + 0.5), tree))

    def measure(texts: pa.Array) -> pa.Array:
        words, logs, tree = shared.value
        tokens = _tokens(texts)
        hashes = tokens.words.view(np.int64)
        at = np.minimum(np.searchsorted(words, hashes), max(0, len(words) - 1))
        known = words[at] == hashes if len(words) else np.zeros(len(hashes), dtype=bool)
        found = np.where(known, logs[at], 0) if len(words) else np.zeros(len(hashes))
        gain = np.empty(len(hashes))
        for lo in range(0, len(hashes), TOKENS_AT_A_TIME):
            part = slice(lo, lo + TOKENS_AT_A_TIME)
            gain[part] = _gains(tokens.words[part], tokens.features[:, part], tree) / np.log(10)
        rare = np.concatenate([[0], np.cumsum(~known)])[tokens.first]
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(tokens.first)), pa.array(sums_between(found, tokens.first)), pa.array(sums_between(gain, tokens.first)), pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(hashes[~known]))],
            names=["n_tokens", "logs", "gain", "rare"],
        )

    @F.arrow_udf("struct<n_tokens:bigint,logs:double,gain:double,rare:array<bigint>>")
    def measures(texts: pa.Array) -> pa.Array:
        return in_slices(texts, measure, SLICE)

    scored = rows.select("doc_id", "training", F.monotonically_increasing_id().alias("row"), measures.asNondeterministic()("text").alias("m"))
    scored = save_for_run(scored.select("doc_id", "training", "row", "m.*", F.size("m.rare").alias("n_rare")), "word-lookups")
    matched = scored.select("row", F.explode("rare").alias("word")).join(vocabulary.filter(~often), "word")
    matched = matched.groupBy("row").agg(F.count("*").alias("n"), F.sum(F.log10(F.col("n") + 0.5)).alias("rare_logs"))
    unknown = F.col("n_rare") - F.coalesce("n", F.lit(0))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + unknown * float(np.log10(0.5))
    return scored.join(matched, "row", "left").select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("n_tokens") - unknown).alias("n_known"),
        F.lit(n_train).cast("bigint").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(n_train + 0.5 * (kinds + 1)))).alias("base_score"),
        (logs + F.col("gain") - F.col("n_tokens") * float(np.log10(mass.sum()))).alias("score"),
    )
