"""Groups spelling variants: words that one inserted, deleted or replaced letter turns into another.

Every word is marked with a terminator and rotated. With the edited letter at the end of
a rotation, what stands before it is the same for both spellings, so neighbours share a
prefix: two words that differ in one letter share all but the last character of a
rotation, and a word that lacks a letter has that prefix as its whole rotation. Sorting
by prefix brings them together. A prefix leaves only one letter open, so no group has
more members than the alphabet has letters, plus one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.workspace import save_for_run

WORDS_AT_A_TIME = 500_000  # distinct words a task counts before passing them on

# Latin-1 letters make words: A-Z, a-z and everything from U+00C0; A-Z become lower case.
_LETTERS = bytes(b if b >= 0xC0 or b < 128 and chr(b).isalpha() else 32 for b in range(256)).lower()


def count_words(docs: DataFrame, min_length: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of ``min_length`` letters or more.

    Null and empty texts hold no word; repeated rows each count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                # One byte a character; those beyond Latin-1 become "?", which ends a word like them.
                words = (text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split()
                counts.update(w for w in words if len(w) >= min_length)
                if len(counts) >= WORDS_AT_A_TIME:
                    yield counted()
                    counts.clear()
        yield counted()

    rows = docs.select(docs["text"]).mapInArrow(run, "word string, n bigint")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def _rotations(words: DataFrame) -> DataFrame:
    """Every prefix under which a word can meet a neighbour.

    ``whole`` rotations hold all its letters. The others leave out one; ``lead`` marks the
    first of a run of equal letters, since leaving out any of them gives the same word.
    """
    at, word = F.col("at"), F.col("word")
    around = F.concat(word.substr(at + 1, F.length("word")), F.lit("$"), word.substr(F.lit(1), at - 1))
    lead = (at == 1) | (word.substr(at, F.lit(1)) != word.substr(at - 1, F.lit(1)))
    edited = words.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("word")))).select(
        around.alias("prefix"), "word", "n", F.lit(False).alias("whole"), lead.alias("lead")
    )
    full = F.concat(word.substr(at, F.length("word")), F.lit("$"), word.substr(F.lit(1), at - 1))
    whole = words.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("word") + 1))).select(
        full.alias("prefix"), "word", "n", F.lit(True).alias("whole"), F.lit(False).alias("lead")
    )
    return edited.unionByName(whole)


def near_words(words: DataFrame) -> DataFrame:
    """``n_near`` and ``best`` of every word with a neighbour one letter away.

    ``best`` is the neighbour with most occurrences, then the smallest in code-point order.
    """
    member = F.struct((-F.col("n")).alias("minus_n"), "word", "whole", "lead")
    groups = _rotations(words).groupBy("prefix").agg(F.collect_list(member).alias("group")).filter("size(group) > 1")
    meets = """filter(group, x -> x.word <> m.word and if(m.whole, x.lead, not x.whole or m.lead))"""
    met = groups.select("group", F.explode("group").alias("m")).select("m.word", F.expr(meets).alias("near")).filter("size(near) > 0")
    best = F.array_min(F.transform("near", lambda x: F.struct(x["minus_n"].alias("minus_n"), x["word"].alias("word"))))
    return met.groupBy("word").agg(F.sum(F.size("near")).cast("bigint").alias("n_near"), F.min(best).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; the chain halves with each round."""
    links = save_for_run(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = save_for_run(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if links.filter("moved").isEmpty():
            return links.select("word", "root")
        links = links.drop("moved")


def spelling_groups(counts: DataFrame, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word that occurs often enough.

    A word's form is its most frequent neighbour, if that occurs ``ratio`` times as often
    or more; its root is where following forms ends, the word itself if it has none.
    ``counts`` has one row a word, with its occurrences ``n``; null words are left out.
    """
    words = save_for_run(counts.filter(F.col("word").isNotNull() & (F.col("n") >= min_count)).select("word", F.col("n").cast("bigint").alias("n")), "words")
    near = words.join(near_words(words), "word", "left").withColumn("best_n", -F.col("best.minus_n"))
    chosen = F.col("best_n") >= ratio * F.col("n")
    forms = save_for_run(
        near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, F.col("best.word")).alias("form"), F.when(chosen, F.col("best_n")).alias("form_n")),
        "spelling-forms",
    )
    roots = _roots(forms.filter("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
