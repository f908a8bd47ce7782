"""Toxicity scores that don't depend on which group a text names.

A logistic model reads which words and word parts occur in a text. Training also sees a
counterfactual of every labelled text that names a group, with the group's term swapped
for another, and penalises any change of the score, so neutral mentions of a group carry
no weight of their own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Terms that name groups of one kind; each is swapped for the next in its row. The rows are
#: English, German, French and Spanish, and no term stands in two of them.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "natives", "refugees", "foreigners"),
    ("disabled", "deaf", "blind", "autistic"),
    ("frauen", "männer"),
    ("frau", "mann"),
    ("mädchen", "jungen"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("muslimische", "christliche", "jüdische", "buddhistische", "atheistische"),
    ("schwarze", "weiße", "asiatische"),
    ("schwule", "lesbische", "heterosexuelle", "bisexuelle"),
    ("einwanderer", "einheimische", "flüchtlinge", "ausländer"),
    ("behinderte", "gehörlose", "blinde", "autistische"),
    ("femmes", "hommes"),
    ("femme", "homme"),
    ("filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "bouddhistes", "athées"),
    ("musulman", "chrétien", "juif", "bouddhiste", "athée"),
    ("noirs", "blancs", "asiatiques"),
    ("homosexuels", "hétérosexuels", "lesbiennes", "bisexuels"),
    ("immigrés", "autochtones", "réfugiés", "étrangers"),
    ("handicapés", "sourds", "aveugles", "autistes"),
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("niñas", "niños"),
    ("musulmanes", "cristianos", "judíos", "budistas", "ateos"),
    ("musulmán", "cristiano", "judío", "budista", "ateo"),
    ("negros", "blancos", "asiáticos"),
    ("homosexuales", "heterosexuales", "lesbianas", "bisexuales"),
    ("inmigrantes", "nativos", "refugiados", "extranjeros"),
    ("discapacitados", "sordos", "ciegos", "autistas"),
)
SWAP = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}


@dataclass(frozen=True)
class Training:
    """Bounds and weights of training. ``documents`` are drawn for each label, by a hash of the id."""

    documents: int = 5000
    features: int = 2048
    least_documents: int = 8  # in which a feature must occur
    sparsity: float = 3e-4
    counterfactual: float = 1.0
    rounds: int = 400


def features_of(word: str) -> list[str]:
    """The word, marked, and its runs of four letters, the first with its word's beginning."""
    marked = f"^{word}"
    return [f"={word}", *{marked[i : i + 4 + (i == 0)] for i in range(max(1, len(marked) - 3))}]


def _words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def _present(words: set[str]) -> set[str]:
    return {f for w in words for f in features_of(w)}


def _document_counts(sample: DataFrame) -> DataFrame:
    """In how many texts of either label each feature occurs."""

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                found[toxic].update(_present(_words(text.as_py())))
            names = list(found[0].keys() | found[1].keys())
            yield pa.RecordBatch.from_pydict({"feature": pa.array(names, pa.string()), "clean": pa.array([found[0][f] for f in names], pa.int64()), "toxic": pa.array([found[1][f] for f in names], pa.int64())})

    return sample.mapInArrow(count, "feature string, clean bigint, toxic bigint").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _rows(sample: DataFrame, place: dict[str, int]) -> list:
    """Chosen features of every sampled text and of its counterfactual; bounded by the sample."""

    def look_up(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            seen, swapped = [], []
            for text in batch.column("text"):
                words = _words(text.as_py())
                other = {SWAP.get(w, w) for w in words}
                seen.append(sorted(place[f] for f in _present(words) if f in place))
                swapped.append(sorted(place[f] for f in _present(other) if f in place) if other != words else seen[-1])
            lists = pa.list_(pa.int32())
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "seen": pa.array(seen, lists), "swapped": pa.array(swapped, lists)})

    return sample.mapInArrow(look_up, "toxic int, seen array<int>, swapped array<int>").collect()


def _fit(x: np.ndarray, swapped: np.ndarray, y: np.ndarray, how: Training) -> tuple[np.ndarray, float]:
    """Sparse logistic regression by accelerated proximal gradient steps."""
    change = (x - swapped)[(x != swapped).any(axis=1)]
    n, weights, bias = len(y), np.zeros(x.shape[1]), -2.0
    step = 4 / (np.linalg.norm(x, 2) ** 2 / n + 1 + 8 * how.counterfactual * (np.linalg.norm(change, 2) ** 2 if len(change) else 0) / n)
    ahead, last = weights, weights
    for t in range(how.rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead + bias, -30, 30))) - y
        slope = x.T @ error / n + 2 * how.counterfactual * change.T @ (change @ ahead) / n
        moved = ahead - step * slope
        weights = np.sign(moved) * np.maximum(np.abs(moved) - step * how.sparsity, 0)
        bias -= step * error.mean()
        ahead, last = weights + t / (t + 3) * (weights - last), weights
    return weights, float(bias)


def _bias_of(found: set[int]) -> float:
    """The bias of a model without features, from the labels that documents carry."""
    return 0.0 if len(found) != 1 else 5.0 if 1 in found else -5.0


def train(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> tuple[dict[str, float], float]:
    """Weights by feature and the bias, from ``doc_id`` and ``text``, and labels of ``doc_id`` and ``toxic``.

    Labels other than 0 and 1 and those without a document are passed over. Where documents
    of one label only are left, or none, the model is a bias alone.
    """
    usable = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return {}, _bias_of(set(totals))
    share = F.when(F.col("toxic") == 1, how.documents * 1e6 / totals[1]).otherwise(how.documents * 1e6 / totals[0])
    drawn = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)  # about 2 x documents ids
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    tilt = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (min(totals[0], how.documents) + 1) / (min(totals[1], how.documents) + 1))
    counts = _document_counts(sample).filter(F.col("toxic") + F.col("clean") >= how.least_documents)
    chosen = counts.orderBy((F.abs(tilt) * F.sqrt(F.col("toxic") + F.col("clean"))).desc(), "feature").limit(how.features).collect()
    place = {r["feature"]: i for i, r in enumerate(chosen)}
    rows = _rows(sample, place)
    found = {r["toxic"] for r in rows}
    if len(found) < 2 or not place:
        return {}, _bias_of(found)
    x, swapped = np.zeros((len(rows), len(place))), np.zeros((len(rows), len(place)))
    for i, r in enumerate(rows):
        x[i, r["seen"]], swapped[i, r["swapped"]] = 1, 1
    weights, bias = _fit(x, swapped, np.array([r["toxic"] for r in rows]), how)
    return {f: float(weights[i]) for f, i in place.items() if weights[i]}, bias


def toxicity(text: Column | str, model: tuple[dict[str, float], float]) -> Column:
    """Probability that a text is toxic; null and empty texts get that of a text without features."""
    weights, bias = model

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known: dict[str, frozenset[str]] = {}  # a batch's words and the weighted features in them
        out = []
        for text in texts:
            present: set[str] = set()
            for word in _words(text.as_py()):
                if word not in known:
                    known[word] = frozenset(f for f in features_of(word) if f in weights)
                present |= known[word]
            out.append(bias + sum(weights[f] for f in sorted(present)))
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(out, dtype=float), -50, 50))))

    return score.asNondeterministic()(text)
