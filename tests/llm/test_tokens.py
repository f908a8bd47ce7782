"""Token files, packing and chunked encoding against the tokenizer libraries."""

import os
import random
from zlib import crc32

import numpy as np
import pytest

from wayfarer.llm.chunked_bpe import Chunks, decode, encode_texts, encoding
from wayfarer.llm.packing import Limits, Packer, Piece, pack
from wayfarer.llm.token_files import read_token_files, write_token_files
from wayfarer.llm.tokens import TokenEncoder, encoder


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def test_units_join_to_the_ids_of_whole_texts(tokenizer_file, monkeypatch):
    monkeypatch.setattr("wayfarer.llm.tokens.MOST_UNITS", 500)  # so that units are forgotten too
    found, rnd = TokenEncoder(tokenizer_file), random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "b'", "'s", "1", "é", "\xa0", "　", "\x1c", "漢", "<|endoftext|>"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 40))) for _ in range(3000)]
    want = [e.ids for e in found.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for i in range(0, 3000, 300) for x in found.encode(texts[i : i + 300])] == want


def test_token_files_hold_all_documents_in_order(spark, odd_docs, texts, tokenizer_file, tmp_path):
    write_token_files(odd_docs, f"file://{tmp_path}/out", tokenizer_file, end_id=0)
    got = read_token_files(spark, f"file://{tmp_path}/out").orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, 0, 1, 2, 3, 3, *range(4, len(texts))]
    assert [r["start"] for r in got] == np.cumsum([0] + [r["n_tokens"] for r in got])[:-1].tolist()
    ids = dict(enumerate(encoder(tokenizer_file).encode(texts)))
    assert all(r["ids_crc32"] == crc32(np.append(ids[r["doc_id"]], 0).astype("<u4")) for r in got if r["doc_id"] not in (None, 3))


def test_packed_pieces_cover_every_document_without_gaps(make_docs, texts, tokenizer_file):
    pieces = pack(make_docs(enumerate(texts)), tokenizer_file, end_id=1).collect()
    whole, lengths = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(whole.get(p["doc_id"], b"")) // 4
        whole[p["doc_id"]] = whole.get(p["doc_id"], b"") + p["ids"]
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == lengths.get(p["sequence_id"], 0)
        lengths[p["sequence_id"]] = p["offset"] + p["length"]
    want = encoder(tokenizer_file).encode(texts)
    assert whole == {i: np.append(x, 1).astype("<u4").tobytes() for i, x in enumerate(want)}
    assert all(n <= 2048 and n & (n - 1) == 0 for n in lengths.values())


@pytest.mark.parametrize("segments", [2048, 256])
@pytest.mark.parametrize("tokens", [1, 3, 5, 7, 12])
def test_short_texts_leave_no_padding(tokens, segments):
    packer, sequences = Packer(Limits(segments=segments)), []
    for i in range(5000):
        sequences += packer.add(Piece(i, np.arange(tokens), 0, tokens))
    sequences += packer.finish()
    sizes = [sum(len(p.ids) for p in s) for s in sequences]
    assert sum(sizes) == 5000 * tokens and all(n <= 2048 and n & (n - 1) == 0 for n in sizes)


def test_all_limits_hold_at_once():
    rnd, limits = random.Random(2), Limits(tokens=256, segments=4, loss_tokens=100)
    packer, sequences = Packer(limits), []
    for i in range(3000):
        n = rnd.randint(1, 300)
        sequences += packer.add(Piece(i, np.arange(n), rnd.randint(0, n), n))
    sequences += packer.finish()
    assert all(sum(len(p.ids) for p in s) <= 256 and len(s) <= 4 and sum(p.loss for p in s) <= 100 for s in sequences)
    assert len({p.doc_id for s in sequences for p in s}) == 3000


@pytest.mark.parametrize("chunks", [Chunks(), Chunks(200, 16), Chunks(40, 2)])
def test_chunked_encoding_equals_whole_texts_and_decodes_to_them(make_docs, texts, tokenizer_dir, chunks):
    ranks = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    some = [t for t in texts if len(t or "") < 10_000 or chunks == Chunks()]
    found = encode_texts(make_docs(enumerate(some)), ranks, chunks)
    got = {r["doc_id"]: (np.frombuffer(r["ids"], "<u4").tolist(), bytes(r["raw"])) for r in found.select("doc_id", "ids", decode("ids", ranks).alias("raw")).collect()}
    assert got == {i: (encoding(ranks).encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(some)}
