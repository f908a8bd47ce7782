"""Language identification by prediction by partial matching.

For each language, a context tree over bytes holds how often each byte followed the one
to three bytes before it. Escape probabilities mix every context with the next shorter
one, which gives each byte a code length; the language with the shortest code for the
whole text wins. The trees are frozen after training and compiled into one lookup table,
so a text is scored by two array lookups a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.arrays import TO_LOWER, in_slices, sums_between, utf8

UNKNOWN = "und"
SPACE = 32


@dataclass(frozen=True)
class TreeSize:
    """Bounds of the model: training documents for each language (drawn by a hash of the
    id, about so many), byte classes (rarer bytes share one) and contexts of three bytes."""

    documents: int = 1000
    classes: int = 128
    long_contexts: int = 8192


def _before(symbols: np.ndarray, starts: np.ndarray, blank: int) -> np.ndarray:
    """The symbol before each one; ``blank`` where a text begins."""
    out = np.empty_like(symbols)
    out[1:] = symbols[:-1]
    out[starts] = blank
    return out


def _contexts(texts: pa.Array, classes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Each byte's class, those of the three bytes before it (nearest first), and text offsets."""
    data, offsets = utf8(texts)
    now = classes[TO_LOWER[data]].astype(np.int64)
    starts = offsets[:-1][np.diff(offsets) > 0]
    past = [now]
    for _ in range(3):
        past.append(_before(past[-1], starts, int(classes[SPACE])))
    return now, past[1:], offsets


def _sequences(sample: DataFrame) -> DataFrame:
    """How often each run of four bytes occurs in each language."""
    plain = np.arange(256)

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in sorted(set(langs)):
                texts = batch.column("text").filter(pa.array(langs == lang))
                now, (a, b, c), _ = _contexts(texts, plain)
                codes, n = np.unique(((c * 256 + b) * 256 + a) * 256 + now, return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(codes), "code": codes, "n": n})

    return sample.mapInArrow(count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))


class ContextTrees:
    """Code lengths in bits for every context, byte class and language."""

    def __init__(self, langs: list[str], lang: np.ndarray, code: np.ndarray, n: np.ndarray, size: TreeSize):
        self.langs = langs
        grams = [code >> s & 255 for s in (24, 16, 8, 0)]
        used = np.argsort(-np.bincount(grams[3], n, 256), kind="stable")[: size.classes - 1]
        used = used[np.bincount(grams[3], n, 256)[used] > 0]
        self.classes = np.zeros(256, dtype=np.uint8)  # class 0: rare and unseen bytes
        self.classes[used] = np.arange(1, len(used) + 1)
        k, n_langs = len(used) + 1, len(langs)
        c, b, a, now = (self.classes[g].astype(np.int64) for g in grams)

        def mixed(context: np.ndarray, n_contexts: int, shorter: np.ndarray) -> np.ndarray:
            counts = np.bincount((context * k + now) * n_langs + lang, n, n_contexts * k * n_langs).reshape(n_contexts, k, n_langs)
            kinds = (counts > 0).sum(axis=1, keepdims=True)
            total = counts.sum(axis=1, keepdims=True)
            return np.where(total > 0, (counts + kinds * shorter) / np.maximum(total + kinds, 1), shorter)

        flat = np.full((1, k, n_langs), 1 / k)
        zero = mixed(np.zeros_like(a), 1, flat)
        one = mixed(a, k, zero)
        two = mixed(b * k + a, k * k, np.tile(one, (k, 1, 1)))
        triple = (c * k + b) * k + a
        often = np.bincount(triple, n, k**3)
        chosen = np.argsort(-often, kind="stable")[: size.long_contexts]
        chosen = np.sort(chosen[often[chosen] > 0])
        self.node = np.tile(np.arange(k * k, dtype=np.int32), k)
        place = np.full(k**3, -1)
        place[chosen] = np.arange(len(chosen))
        inside = place[triple] >= 0
        lang, n, now = lang[inside], n[inside], now[inside]
        three = mixed(place[triple[inside]], len(chosen), two[chosen % (k * k)])
        self.node[chosen] = k * k + np.arange(len(chosen))
        self.bits = -np.log2(np.concatenate([two, three])).astype(np.float32).reshape(-1, n_langs)
        self.k = k

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits for each text and language."""
        now, (a, b, c), offsets = _contexts(texts, self.classes)
        bits = self.bits[self.node[(c * self.k + b) * self.k + a] * np.int64(self.k) + now]
        return np.stack([sums_between(bits[:, i], offsets) for i in range(len(self.langs))], axis=1)


def train(labelled: DataFrame, size: TreeSize = TreeSize()) -> ContextTrees | None:
    """Learns from ``doc_id``, ``text`` and ``lang``; rows without a text or language are passed over."""
    usable = labelled.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    share = usable.groupBy("lang").agg((F.lit(size.documents * 1e6) / F.count("*")).alias("share"))
    drawn = usable.join(F.broadcast(share), "lang").filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share"))
    found = _sequences(drawn).toPandas()  # bounded by the sample
    if found.empty:
        return None
    langs = sorted(found["lang"].unique())
    return ContextTrees(langs, found["lang"].map(langs.index).to_numpy(), found["code"].to_numpy(), found["n"].to_numpy(), size)


def language(docs: DataFrame, trees: ContextTrees | None) -> Column:
    """``lang`` and ``score`` (its share of belief, 0 to 1) of the text column.

    Texts that are null or have no letter, and all texts without a model, are ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        lettered = [model is not None and t.is_valid and any(map(str.isalpha, t.as_py())) for t in texts]
        if not any(lettered):
            return pa.array([{"lang": UNKNOWN, "score": 0.0}] * len(texts), kind)
        bits = model.code_lengths(texts)
        best = bits.argmin(axis=1)
        score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        rows = zip(lettered, best.tolist(), score.tolist())
        return pa.array([{"lang": model.langs[i], "score": s} if ok else {"lang": UNKNOWN, "score": 0.0} for ok, i, s in rows], kind)

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        return in_slices(texts, predict, 1 << 20)

    return identify.asNondeterministic()(docs["text"])
