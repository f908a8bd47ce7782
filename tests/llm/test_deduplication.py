"""Exact and near-duplicates against brute-force versions."""

import re
import uuid

import pytest

from wayfarer.llm import simhash
from wayfarer.llm.components import connected_components
from wayfarer.llm.digest_index import deduplicate, keep_first_copies, passing_index


def test_exact_copies_match_a_plain_grouping(make_docs, texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    got = deduplicate(make_docs(enumerate(texts)), f"index_{uuid.uuid4().hex}", "first").collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in got} == want


def test_a_later_delivery_is_compared_with_the_index(spark, make_docs):
    table = f"index_{uuid.uuid4().hex}"
    deduplicate(make_docs([(5, "a b"), (6, "c")]), table, "first").count()
    got = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in deduplicate(make_docs([(1, "a  b"), (2, "new"), (3, "new")]), table, "second").collect()}
    assert got == {1: (5, False), 2: (2, True), 3: (2, False)}
    assert spark.table(table).count() == 3


def test_a_delivery_that_runs_again_keeps_the_same_rows(spark, make_docs):
    with passing_index(spark) as table:
        docs = make_docs([(1, "a  b"), (2, "ab"), (3, "new")])
        deduplicate(make_docs([(9, "new")]), table, "first").count()
        runs = [{tuple(r) for r in deduplicate(docs, table, "second").collect()} for _ in range(2)]
        assert runs[0] == runs[1] and {r[0] for r in runs[0] if r[3]} == {1}
        assert spark.table(table).count() == 2
        kept = keep_first_copies(docs, table, "second")
    assert [r["doc_id"] for r in kept.collect()] == [1] and not spark.catalog.tableExists(table)


def test_kept_rows_have_all_columns_and_repeated_rows_stay_once(odd_docs):
    kept = keep_first_copies(odd_docs, f"index_{uuid.uuid4().hex}", "first")
    assert kept.columns == odd_docs.columns
    rows = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert len(rows) == len(set(rows)) and (None, "no id") in rows and sum(t == "one" for _, t in rows) == 1


@pytest.mark.parametrize("largest_block", [256, 1])
def test_components_link_all_fingerprints_in_reach(make_docs, texts, monkeypatch, largest_block):
    monkeypatch.setattr(simhash, "PAIRWISE_BLOCK", largest_block)
    prints = [simhash.fingerprint(t, 3) for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            smallest[i] = min(smallest[j] for j, b in enumerate(prints) if ((a ^ b) % 2**64).bit_count() <= 2)
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.near_duplicates(make_docs(enumerate(texts))).collect()}
    assert got == {i: (p % 2**64, smallest[i]) for i, p in enumerate(prints)}


def test_different_texts_with_one_id_are_kept_apart(make_docs):
    one, two = (" ".join(f"{w}{i}" for i in range(300)) for w in ("left", "right"))
    docs = make_docs([(5, one), (5, two), (3, one), (9, two), (None, one)])
    kept = simhash.keep_one_of_each_component(docs).collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {(3, one), (5, two), (None, one)} and len(kept) == 3
    found = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(5, 3), (5, 5), (3, 3), (9, 5), (None, 3)}


def test_near_duplicates_of_an_empty_table(make_docs, spark):
    empty = make_docs([(1, "x")]).limit(0)
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_one_of_each_component(empty).columns == empty.columns


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1, i) for i in range(2, 50)] + [(None, 3), (7, 7)]
    found = connected_components(spark.createDataFrame(chain + star, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 50)}
