"""Lexical search, n-gram similarity and spelling variants against brute-force versions."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wayfarer.llm import lexical_search, ngram_join
from wayfarer.llm.lexical_search import search
from wayfarer.llm.ngram_join import similar_documents
from wayfarer.llm.spelling import count_words, spelling_groups


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _plain_ranking(texts, items, limit):
    found = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _lower(t)) for t in texts]
    held, total = sum(map(bool, found)), sum(map(len, found))
    frequency = Counter(t for words in found for t in set(words))
    out = set()
    for item_id, text in items:
        scores = []
        for doc_id, words in enumerate(found):
            counts, m = Counter(words), 25 + 75 * len(words) * held // total
            score = 0
            for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _lower(text)):
                weight = math.floor(1000 * math.log((2 * held + 2) / (2 * frequency[t] + 1)))
                score += weight * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m)) if counts[t] else 0
            if score > 0:
                scores.append((-score, doc_id))
        out |= {(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:limit])}
    return out


@pytest.mark.parametrize("items_at_a_time", [1024, 2])
def test_search_ranks_like_a_plain_scan(spark, make_docs, texts, monkeypatch, items_at_a_time):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_A_TIME", items_at_a_time)
    rare = [f"rare{i} Ünder alpha" for i in range(4)]
    texts = [*texts, *rare, *rare[:2] * 9]
    items = [(1, "Alpha alpha THE of naïve"), (2, "漢字 rare1,rare2"), (3, None), (4, "nowhere"), (5, ""), (6, "rare0 under ünder")]
    docs = make_docs([*enumerate(texts), (None, "quite new words")])
    got = {tuple(r) for r in search(docs, spark.createDataFrame(items, "item_id bigint, text string"), 5).collect()}
    want = _plain_ranking([*texts, "quite new words"], items, 5)
    assert got == want and {i for i, *_ in got} == {1, 2, 6}


def test_search_in_empty_tables(spark, make_docs):
    docs, items = make_docs([(1, "one")]), spark.createDataFrame([(1, "one")], "item_id bigint, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _plain_components(texts):
    sets = [_shingles(t) for t in texts]
    smallest = list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 80 * len(a | b)]
    moved = True
    while moved:
        moved = False
        for i, j in links:
            low = min(smallest[i], smallest[j])
            moved |= smallest[i] != low or smallest[j] != low
            smallest[i] = smallest[j] = low
    return {(i, len(s), c) for i, (s, c) in enumerate(zip(sets, smallest))}


def _edited_copies(n, seed=3):
    """Invented texts that share a passage, and copies of some of them with a few words changed."""
    rnd = random.Random(seed)
    passage = " ".join(f"shared{i}" for i in range(60))
    out = []
    for i in range(n):
        base = (passage + " " + " ".join(f"own{i}_{j}" for j in range(rnd.choice([8, 60, 200])))).split()
        for _ in range(rnd.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = f"edit{rnd.random()}"
            out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("block_rows, leaders", [(1024, 32), (3, 1)])
def test_similar_documents_match_all_pairs(make_docs, texts, monkeypatch, block_rows, leaders):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(ngram_join, "LEADERS", leaders)
    texts = [*texts, "a b c d", "A b c  d", "a b c", "a b c d e", *_edited_copies(30)]
    got = {tuple(r) for r in similar_documents(make_docs(enumerate(texts))).collect()}
    want = _plain_components(texts)
    assert got == want


def test_similar_documents_without_ids_or_rows(make_docs):
    text = " ".join(f"w{i}" for i in range(100))
    docs = make_docs([(4, text), (None, text + " more"), (2, text + " more and"), (9, None), (9, None), (7, "x"), (7, "x")])
    got = sorted(similar_documents(docs).collect(), key=str)
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in got) == [(0, 2), (2, 2), (4, 2), (7, 7), (7, 7), (9, 9), (9, 9)]
    assert similar_documents(docs.limit(0)).count() == 0


def _plain_groups(counts, min_count, ratio):
    words = {w: n for w, n in counts.items() if n >= min_count}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    found = {w: sorted((-words[v], v) for v in words if near(w, v)) for w in words}
    form = {w: f[0][1] if f and -f[0][0] >= ratio * words[w] else None for w, f in found.items()}
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(found[w]), words.get(form[w])))
    return out


def test_spelling_groups_match_all_pairs(spark):
    rnd = random.Random(5)
    words = {"".join(rnd.choice("aabé") for _ in range(rnd.randint(1, 6))) for _ in range(400)} | {"letters", "leters", "lettters", "lettrs"}
    counts = {w: rnd.choice([1, 3, 4, 7, 20, 50, 200]) for w in sorted(words)}
    rows = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n int")
    got = spelling_groups(rows).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _plain_groups(counts, 3, 2)
    assert spelling_groups(rows.limit(0)).columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_words_are_counted_over_all_texts(odd_docs, texts):
    want = Counter(w for t in [*texts, "one", "no id"] for w in re.findall("[A-Za-zÀ-ÿ]+", _lower(t)) if len(w) >= 4)
    assert dict(map(tuple, count_words(odd_docs, min_length=4).collect())) == want
    assert count_words(odd_docs.filter(F.lit(False))).count() == 0
