"""Personal data in texts: fixed patterns, plus spans that weak labelers agree on.

Four patterns find e-mail addresses, IP addresses, payment cards and telephone numbers;
their matches always count. Looser patterns propose further candidates. Three labelers
vote on every candidate: the fixed pattern with its check, a gazetteer (top-level
domains, address ranges, card issuers, country codes) and the words before the span.
A labeler that can't judge a span's form casts no vote, which counts neither way.
Expectation-maximisation estimates how reliable each labeler is from the vote counts of
the whole corpus, and its posteriors train a classifier of spans. Votes and features
form few distinct patterns, so only their counts reach the driver.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
SURE = 0.9  # probability from which a span beyond the fixed patterns counts
NO, NONE, YES = range(3)  # votes

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}){1,8}")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")

#: Common top-level domains, calling codes and first digits of card issuers.
DOMAINS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "it", "nl", "eu", "us", "ca", "au", "ch", "at", "br", "jp", "in", "cn"}
CALLING_CODES = ("1", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49", "51", "52", "54", "55", "56", "57", "60", "61", "62", "63", "64", "65", "66", "7", "81", "82", "84", "86", "90", "91", "92", "351", "352", "353", "358", "380", "420", "421", "971", "972")
ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "35", "36", "38", "30", "6011", "65", "22", "23", "24", "25", "26", "27")
#: Words before a span that speak for its kind, and words that speak against any.
FOR = (
    re.compile(r"\b(e-?mail|contact|write|mail|correo|courriel|adresse)\b", re.I),
    re.compile(r"\b(ip|address|host|server|login|adresse|client)\b", re.I),
    re.compile(r"\b(card|visa|mastercard|amex|payment|karte|carte|tarjeta|credit)\b", re.I),
    re.compile(r"\b(phone|tel|call|mobile|fax|telefon|téléphone|teléfono|whatsapp)\b", re.I),
)
AGAINST = re.compile(r"\b(version|release|isbn|order|invoice|serial|build|section|token|part)\b", re.I)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+`` in linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            end = m.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _candidates(text: str) -> Iterator[tuple[int, int, int, int]]:
    """(start, kind, end, vote of the fixed pattern) for fixed and loose patterns."""
    for start, end in _emails(text):
        yield start, EMAIL, end, YES
    for m in _IP.finditer(text):
        yield m.start(), IP, m.end(), YES if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")) else NO
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if len(m[0]) >= 12 else ""
        if 12 <= len(digits) <= 19:
            yield m.start(), CARD, m.end(), YES if _luhn(digits) else NO
    for m in _PHONE.finditer(text):
        yield m.start(), PHONE, m.end(), YES if 9 <= sum(map(str.isdigit, m[0])) <= 15 else NO
    if "at)" in text or "at]" in text:
        for m in _SPELLED_EMAIL.finditer(text):
            yield m.start(), EMAIL, m.end(), NONE
    for m in _LOCAL_PHONE.finditer(text):
        yield m.start(), PHONE, m.end(), NONE


def _matches(text: str) -> list[tuple[int, int, int, int]]:
    """The candidates without those that lie inside a span of a fixed pattern."""
    found = list(_candidates(text))
    fixed = sorted((start, end) for start, _, end, vote in found if vote == YES)
    if not fixed or len(fixed) == len(found):
        return found
    starts, reach = [start for start, _ in fixed], [0, *accumulate((end for _, end in fixed), max)]
    return [m for m in found if m[3] == YES or reach[bisect_right(starts, m[0])] < m[2]]


def _gazetteer(kind: int, span: str) -> bool | None:
    """Whether the span begins or ends like real ones; None for telephone numbers without a calling code."""
    if kind == PHONE and span[0] != "+":
        return None
    if kind == EMAIL:
        return re.split(r"[^A-Za-z]+", span.rstrip(")]-"))[-1].lower() in DOMAINS
    digits = re.sub(r"[^0-9]", "", span)
    if kind == IP:
        return span.split(".")[0].lstrip("0") not in ("", "10", "127") and int(span.split(".")[0][-3:]) < 224
    return digits.startswith(ISSUERS if kind == CARD else CALLING_CODES)


def _pattern(text: str, start: int, kind: int, end: int, fixed: int) -> int:
    """Votes and features of a span as one small number."""
    before = text[max(0, start - 40) : start]
    context = YES if FOR[kind].search(before) else NO if AGAINST.search(before) else NONE
    apart = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
    votes = (fixed, {True: YES, False: NO, None: NONE}[_gazetteer(kind, text[start:end])], context)
    return kind + 4 * (votes[0] + 3 * (votes[1] + 3 * (votes[2] + 3 * apart)))


def _unpack(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kind, rest = patterns % 4, patterns // 4
    return kind, np.stack([rest % 3, rest // 3 % 3, rest // 9 % 3], axis=1), rest // 27


def _posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a span with these votes is personal data, by expectation-maximisation."""
    belief = np.clip(votes.mean(axis=1) / 2, 0.05, 0.95)
    for _ in range(rounds):
        log_odds = np.log((counts @ belief + 1) / (counts @ (1 - belief) + 1))
        for j in range(votes.shape[1]):
            yes, no = (np.bincount(votes[:, j], counts * b, minlength=3) + 1 for b in (belief, 1 - belief))
            says = np.log(yes / (yes[NO] + yes[YES]) / (no / (no[NO] + no[YES])))
            log_odds = log_odds + np.where(votes[:, j] == NONE, 0, says[votes[:, j]])
        belief = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return belief


def _classify(features: np.ndarray, target: np.ndarray, counts: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method on weighted rows; returns fitted probabilities."""
    weights, share = np.zeros(features.shape[1]), counts / counts.sum()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (share * (p - target)) + 1e-3 * weights
        curve = (features.T * (share * p * (1 - p))) @ features + 1e-3 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def learn(docs: DataFrame) -> frozenset[int]:
    """The span patterns beyond the fixed ones that count as personal data in this corpus.

    At least one labeler must speak for them.
    """

    @F.arrow_udf("array<int>")
    def patterns(texts: pa.Array) -> pa.Array:
        return pa.array([[_pattern(t, *m) for m in _matches(t)] for t in (x.as_py() or "" for x in texts)], pa.list_(pa.int32()))

    found = docs.select(F.explode(patterns(docs["text"])).alias("pattern")).groupBy("pattern").count().collect()  # at most 216 rows
    if not found:
        return frozenset()
    seen, counts = np.array([r["pattern"] for r in found]), np.array([r["count"] for r in found], dtype=float)
    kind, votes, apart = _unpack(seen)
    belief = _posteriors(votes, counts)
    features = np.column_stack([np.eye(4)[kind], np.eye(3)[votes].reshape(len(seen), -1), apart])
    sure = _classify(features, belief, counts) >= SURE
    return frozenset(seen[sure & (votes[:, 0] != YES) & (votes == YES).any(axis=1)].tolist())


def spans(text: str | None, learned: frozenset[int]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans (start, kind, end) of the fixed patterns, and all spans with those that were learned."""
    base, more = [], []
    for start, kind, end, fixed in _matches(text or ""):
        if fixed == YES:
            base.append((start, kind, end))
        elif learned and _pattern(text, start, kind, end, fixed) in learned:
            more.append((start, kind, end))
    base.sort()
    return base, sorted(set(base + more))


def _written(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def personal_data(docs: DataFrame) -> DataFrame:
    """For every document, spans as ``kind:start:end`` in code points, and counts by kind.

    ``base`` has those of the fixed patterns, which the counts are of; ``spans`` has all.
    Null texts count as empty.
    """
    learned = learn(docs)

    @F.arrow_udf("struct<counts:array<bigint>,base:string,spans:string>")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            base, every = spans(text.as_py(), learned)
            rows.append({"counts": [sum(k == kind for _, k, _ in base) for kind in range(4)], "base": _written(base), "spans": _written(every)})
        return pa.array(rows, pa.struct([("counts", pa.list_(pa.int64())), ("base", pa.string()), ("spans", pa.string())]))

    found = docs.select(docs["doc_id"], find.asNondeterministic()(docs["text"]).alias("found"))
    counts = (F.col("found.counts")[i].alias(f"n_{kind}") for i, kind in enumerate(KINDS))
    return found.select("doc_id", *counts, "found.base", "found.spans")


def mask(text: str | None, learned: frozenset[int]) -> str | None:
    """The text with each span replaced by its kind, such as ``<EMAIL>``; overlapping spans share the first's."""
    found = spans(text, learned)[1]
    if not found:
        return text
    reach = list(accumulate((end for _, _, end in found), max, initial=0))
    out = []
    for (start, kind, _), done in zip(found, reach):
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind].upper()}>"]
    return "".join([*out, text[reach[-1] :]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with masked texts; texts without personal data and all other columns stay as they are."""
    learned = learn(docs)

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([mask(t.as_py(), learned) for t in texts], pa.string())

    columns = docs.columns
    text: Column = masked(docs["text"])
    return docs.select(*(text.alias(c) if c == "text" else docs[c] for c in columns))
