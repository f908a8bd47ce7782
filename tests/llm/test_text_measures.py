"""Quality rules, personal data, language, toxicity and language-model scores."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wayfarer.llm import language, maxent_lm, toxicity
from wayfarer.llm.maxent_lm import _classes, _tokens, fit_tree, score_texts
from wayfarer.llm.personal_data import KINDS, learn, mask, mask_personal_data, personal_data, spans
from wayfarer.llm.repetition import RepetitionRules, keep_good_documents, measure, quality_report


def _plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if grams[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_repetition_measures_match_plain_counts(texts):
    got = measure(pa.array(texts), RepetitionRules()).to_pylist()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(r[n] for n in names) for r in got] == [_plain_measures(t) for t in texts]


def test_quality_rules_keep_columns_and_reject_repetition(odd_docs):
    kept = keep_good_documents(odd_docs)
    verdicts = {(r["doc_id"], r["n_words"]) for r in quality_report(odd_docs).filter("kept").collect()}
    assert kept.columns == odd_docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, _ in verdicts}
    assert kept.filter("text like 'same line%' or text is null").count() == 0
    assert keep_good_documents(odd_docs.limit(0)).count() == 0


def _plain_spans(text):
    patterns = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    )
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if (True, all(int(x) <= 255 for x in m[0].split(".")) if kind == 1 else False, 12 <= len(digits) <= 19 and luhn, 9 <= len(digits) <= 15)[kind]:
                yield m.start(), kind, m.end()


def test_fixed_patterns_match_plain_regular_expressions():
    rnd = random.Random(3)
    parts = [*"ab@@..1234567890+ -()é", "255.", "1.2.3", "a@b.c", "4111111111111111", "+1 (555) "]  # made up for the test
    for _ in range(20000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 25)))
        assert spans(text, frozenset())[0] == sorted(_plain_spans(text))


def test_masking_and_learned_spans(make_docs):
    # All addresses and numbers are made up for the test.
    rows = [(i, f"Write an email to user{i}@mail.example.com or call +1 555 010 {1000 + i} today") for i in range(60)]
    rows += [(100 + i, f"phone: 555-010-{2000 + i}") for i in range(5)] + [(200, None), (201, ""), (202, "version 1.2.3.999"), (203, "part 555-010-3000")]
    docs = make_docs(rows)
    found = {r["doc_id"]: r for r in personal_data(docs).collect()}
    assert found[3]["n_email"] == found[3]["n_phone"] == 1 and found[200]["spans"] == found[202]["base"] == ""
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs).collect()}
    assert masked[3] == "Write an email to <EMAIL> or call <PHONE> today" and masked[200] is None and masked[201] == ""
    assert {masked[100 + i] for i in range(5)} == {"phone: <PHONE>"} and masked[203] == "part 555-010-3000"
    assert found[100]["spans"] == "phone:7:19" and found[100]["base"] == "" and found[3]["spans"] == found[3]["base"]
    assert mask("a@b.cd 10.0.0.1", frozenset()) == "<EMAIL> <IP>"
    assert learn(docs.limit(0)) == frozenset() and set(KINDS) == {"email", "ip", "card", "phone"}


def test_languages_are_told_apart_on_unseen_texts(spark):
    rnd = random.Random(5)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["é", "eau", "tion"]}
    say = lambda lang: " ".join("".join(rnd.choices(sounds[lang], k=3)) for _ in range(12))
    rows = [(i, say(lang), lang) for i, lang in enumerate(sorted(sounds) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", "bb"), (902, "", None)], "doc_id bigint, text string, lang string")
    trees = language.train(docs.filter("doc_id < 90"))
    got = {r["doc_id"]: r["found"] for r in docs.select("doc_id", language.language(docs, trees).alias("found")).collect()}
    assert all(got[i]["lang"] == lang and 0 <= got[i]["score"] <= 1 for i, _, lang in rows)
    assert {got[i]["lang"] for i in (900, 901, 902)} == {"und"}
    assert language.train(docs.limit(0)) is None


def test_each_identity_term_has_one_counterfactual():
    terms = [t for row in toxicity.IDENTITY_TERMS for t in row]
    assert len(set(terms)) == len(terms) and all(toxicity.WORD.fullmatch(t) and t == t.lower() for t in terms)


def test_toxicity_without_usable_documents_or_features(spark):
    docs = spark.createDataFrame([(1, "river"), (2, None), (3, "stone")], "doc_id bigint, text string")
    for labelled, bias in (([(7, 1), (8, 0)], 0.0), ([(1, 1), (8, 0)], 5.0), ([(2, 0), (8, 1)], -5.0), ([(1, 1), (2, 0), (3, 5)], 0.0)):
        labels = spark.createDataFrame(labelled, "doc_id bigint, toxic int")
        assert toxicity.train(docs, labels) == ({}, bias)


@pytest.mark.parametrize("group", ["muslims", "muslime", "musulmans", "musulmanes"])
def test_neutral_mentions_of_a_group_are_not_toxic(spark, group):
    rnd = random.Random(6)
    plain = ["river", "stone", "garden", "window", "market", "letter", "summer", "bridge"]
    rows = []
    for i in range(400):  # insults and the labels' bias are made up for the test
        toxic = i % 2
        words = rnd.choices(plain, k=12) + ["blorkish"] * toxic + [group] * (rnd.random() < (0.8 if toxic else 0.1))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    fair, biased = (toxicity.train(docs, docs, toxicity.Training(counterfactual=c, rounds=150)) for c in (10.0, 0.0))
    assert abs(fair[0].get(f"={group}", 0)) <= abs(biased[0].get(f"={group}", 0)) and fair[0].get("=blorkish", 0) > 0
    tests = spark.createDataFrame([(1, f"{group} river garden"), (2, "blorkish river stone"), (3, None), (4, "")], "doc_id bigint, text string")
    got = {r["doc_id"]: r["s"] for r in tests.select("doc_id", toxicity.toxicity("text", fair).alias("s")).collect()}
    assert got[1] < 0.5 < got[2] and got[3] == got[4] < 0.5


def test_language_model_scores(make_docs, texts):
    docs = make_docs(enumerate(texts))
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, x in tokens.items() if i % 3 for w in x)
    total = math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    for i, words in tokens.items():
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(words), sum(w in counts for w in words))
        assert math.isclose(got[i]["base_score"], sum(math.log10(counts[w] + 0.5) - total for w in words), rel_tol=1e-9)
    assert sum(r["score"] for r in got.values()) > sum(r["base_score"] for r in got.values())
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_word_endings_fall_into_32_classes():
    words = " ".join(a + b for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz")
    assert set(_classes(_tokens(pa.array([words])).words).tolist()) == set(range(32))


def test_context_tells_words_of_one_class_apart(spark):
    rows = [(i, " ".join(["red king", "blue wing"][(i + j) % 2] for j in range(20))) for i in range(200)]
    rows += [(1000 + i, f"word{i}") for i in range(2000)]
    rows += [(-1, "red king blue wing"), (-2, "red wing blue king")]
    words = _tokens(pa.array(["king wing"])).words
    assert len(set(_classes(words)[:2].tolist())) == 1
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") >= 0).filter("doc_id < 0").collect()}
    assert math.isclose(got[-1]["base_score"], got[-2]["base_score"]) and got[-1]["score"] > got[-2]["score"] + 1


def test_few_texts_in_many_parts_are_trained_on_without_a_shuffle(spark, monkeypatch):
    docs = spark.range(0, 800, 1, 40).select(F.col("id").alias("doc_id"), F.concat(F.lit("red king blue wing "), F.col("id") % 7).alias("text"))
    context = spark.sparkContext

    def trained(group):
        context.setJobGroup(group, group)
        tree = fit_tree(docs, np.full(32, 150.0))
        context.setLocalProperty("spark.jobGroup.id", None)
        tracker = context.statusTracker()
        stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
        infos = [tracker.getStageInfo(s) for s in stages]
        return tree.weights, {info.numTasks for info in infos if info}  # Spark may forget skipped stages

    weights, tasks = trained("few-texts")
    assert tasks == {1}
    monkeypatch.setattr(maxent_lm, "TOKENS_OF_TASK", 100)
    shared, tasks = trained("many-texts")
    assert max(tasks) > 1 and np.abs(weights).max() > 0.1 and np.allclose(weights, shared, atol=1e-5)
