"""Quality rules on repetition: how much of a text lies in n-grams and lines that recur in it.

Word hashes roll into hashes of several n-gram lengths in numpy. Every word inside an
n-gram that occurs twice or more in its text counts as covered, the first occurrence
included; coverage is measured in characters. Nothing is shuffled: the rules read one
text at a time, and a text costs time and memory in proportion to its length.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.arrays import hash_slices, in_slices, mix, split_words, sums_between

SYMBOLS = b"#*$%&|<>"
_ROLL = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the verdict. ``covered`` maps an n-gram length in words to the largest
    share of a text's word characters that may lie inside its repeated n-grams."""

    min_words: int = 20
    max_repeated_words_pct: int = 30
    covered: dict[int, float] = field(default_factory=lambda: {3: 0.6, 5: 0.45, 8: 0.35, 10: 0.3})
    line_chars: float = 0.5


MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, line_share double, gram_shares array<double>, base_failed boolean, kept boolean"


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    at = np.searchsorted(twice, keys)
    at[at == len(twice)] = 0
    return twice[at] == keys


def _covered_words(grams: np.ndarray, n: int, text_of: np.ndarray) -> np.ndarray:
    """Words inside an n-gram that recurs in its text; grams[i] hashes words i to i + n - 1."""
    whole = text_of[: len(grams)] == text_of[n - 1 :]
    starts = np.flatnonzero(whole)
    starts = starts[_repeated(grams[starts] ^ mix(text_of[starts].astype(np.uint64) + np.uint64(1)))]
    change = np.zeros(len(text_of) + 1, dtype=np.int64)
    change[starts] += 1
    np.add.at(change, starts + n, -1)
    return np.cumsum(change[:-1]) > 0


def measure(texts: pa.Array, rules: RepetitionRules) -> pa.Array:
    """One struct of measures and verdicts for each text."""
    words = split_words(texts)
    first, text_of = words.first, words.text_of
    n_words = np.diff(first)

    chars = np.zeros(len(words.data) + 1, dtype=np.int64)  # code points begin at other than 10xxxxxx
    np.cumsum((words.data & 0xC0) != 0x80, out=chars[1:])
    length = chars[words.ends] - chars[words.starts]
    word_chars = sums_between(length, first)
    symbol = np.zeros(256, dtype=bool)
    symbol[list(SYMBOLS)] = True
    n_symbols = sums_between(symbol[words.data], words.offsets)

    breaks = np.flatnonzero(words.data == 10)
    starts = np.union1d(words.offsets[:-1], breaks + 1)
    starts = starts[starts < len(words.data)]
    ends = np.append(starts[1:], len(words.data))
    ends = ends - ((ends > starts) & (words.data[ends - 1] == 10)) if len(ends) else ends
    held = np.searchsorted(words.starts, np.append(starts, len(words.data)))
    line = np.diff(held) > 0
    starts, ends, held = starts[line], ends[line], held[:-1][line]
    owner = text_of[held]
    keys = hash_slices(words.data, starts, ends) ^ mix(owner.astype(np.uint64) + np.uint64(1))
    _, earliest = np.unique(keys, return_index=True)
    later = np.ones(len(keys), dtype=bool)
    later[earliest] = False
    n_dup_lines = np.bincount(owner[later], minlength=len(texts))
    line_chars = np.bincount(owner[later], (chars[ends] - chars[starts])[later], minlength=len(texts))

    most = np.maximum(word_chars, 1)
    hashes = words.hashes()
    grams, shares, n_repeat_words = hashes, [], np.zeros(len(texts), dtype=np.int64)
    for n in range(2, max(8, *rules.covered) + 1):
        grams = grams[:-1] * _ROLL + hashes[n - 1 :]
        if n == 8 or n in rules.covered:
            covered = _covered_words(grams, n, text_of) if len(grams) else np.zeros(len(hashes), dtype=bool)
            if n == 8:
                n_repeat_words = sums_between(covered, first)
            if n in rules.covered:
                shares.append(sums_between(length * covered, first) / most)

    base_failed = (n_words < rules.min_words) | (100 * n_repeat_words > rules.max_repeated_words_pct * n_words)
    line_share = line_chars / most
    bad = base_failed | (line_share > rules.line_chars)
    for share, limit in zip(shares, (rules.covered[n] for n in sorted(rules.covered)), strict=True):
        bad |= share > limit
    lists = pa.ListArray.from_arrays(
        pa.array(np.arange(len(texts) + 1) * len(shares), pa.int32()), pa.array(np.array(shares).T.ravel(), pa.float64())
    )
    names = [x.split()[0] for x in MEASURES.split(", ")]
    return pa.StructArray.from_arrays(
        [pa.array(x) for x in (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, line_share)]
        + [lists, pa.array(base_failed), pa.array(~bad)],
        names=names,
    )


def repetition(text: Column | str, rules: RepetitionRules | None = None) -> Column:
    """A struct of measures for a text column.

    Null and empty texts have no word, so they fail the shortest-text rule. The share
    of repeated lines counts every occurrence after the first.
    """
    rules = rules or RepetitionRules()

    @F.arrow_udf(MEASURES)
    def measures(texts: pa.Array) -> pa.Array:
        return in_slices(texts, lambda part: measure(part, rules), 1 << 20)

    return measures.asNondeterministic()(text)  # so that a filter on the result doesn't run it twice


def quality_report(docs: DataFrame, rules: RepetitionRules | None = None) -> DataFrame:
    """``doc_id`` and the measures of every document, null and repeated ids included."""
    return docs.select("doc_id", repetition(docs["text"], rules).alias("m")).select("doc_id", "m.*")


def keep_good_documents(docs: DataFrame, rules: RepetitionRules | None = None) -> DataFrame:
    """The documents that pass, with their own columns; texts stay in the JVM beside the verdict."""
    columns = docs.columns
    marked = docs.toDF(*(f"c{i}" for i in range(len(columns))))
    text = marked[f"c{columns.index('text')}"]
    kept = marked.withColumn("verdict", repetition(text, rules)).filter("verdict.kept").drop("verdict")
    return kept.toDF(*columns)
