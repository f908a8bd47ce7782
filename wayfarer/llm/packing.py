"""Packs tokenised examples into training sequences under several limits at once.

Vector bin packing: an example asks for tokens, one segment and its loss-bearing
tokens; of the examples that fit, the one whose demand has the largest dot product with
what the sequence has left goes in. Examples longer than a sequence are cut, and when
nothing fits, the next example is cut to close the gap. Each task packs the examples it
reads, from a pool of bounded size, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.tokens import batches, encoder

POOL = 1024  # examples to choose from
PIECES = "doc_id bigint, start bigint, length bigint, loss_tokens bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. ``tokens`` is a power of two; by default it alone limits the segments."""

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Tokens ``start`` and after of a document; the first ``quiet`` of them bear no loss."""

    doc_id: int | None
    ids: np.ndarray
    quiet: int
    doc_tokens: int
    start: int = 0

    def cut(self, n: int) -> tuple[Piece, Piece]:
        rest = Piece(self.doc_id, self.ids[n:], max(0, self.quiet - n), self.doc_tokens, self.start + n)
        return Piece(self.doc_id, self.ids[:n], min(n, self.quiet), self.doc_tokens, self.start), rest

    @property
    def loss(self) -> int:
        return len(self.ids) - self.quiet


class Packer:
    """Collects pieces and yields sequences, each a list of pieces."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.most = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        self.demand = np.zeros((POOL, 3))
        self.pool: list[Piece | None] = [None] * POOL
        self.free = list(range(POOL))

    def _put(self, piece: Piece) -> None:
        i = self.free.pop()
        self.pool[i], self.demand[i] = piece, (len(piece.ids), 1, piece.loss)

    def _take(self, i: int) -> Piece:
        piece, self.pool[i] = self.pool[i], None
        self.demand[i] = 0
        self.free.append(i)
        return piece

    def _sequence(self) -> list[Piece]:
        left, out = self.most.copy(), []
        while True:
            fits = (self.demand <= left).all(axis=1) & (self.demand[:, 1] > 0)
            if fits.any():
                piece = self._take(int(np.argmax(np.where(fits, self.demand @ (left / self.most**2), -1))))
            elif len(self.free) < POOL and left[:2].min() >= 1:
                i = int(np.argmax(self.demand[:, 0]))  # nothing fits: cut the longest to close the gap
                size = int(min(left[0], self.pool[i].quiet + left[2], len(self.pool[i].ids) - 1))
                if size < 1:
                    return out
                piece, rest = self._take(i).cut(size)
                self._put(rest)
            else:
                return out
            out.append(piece)
            left -= (len(piece.ids), 1, piece.loss)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        whole = min(self.limits.tokens, self.limits.loss_tokens)
        while len(piece.ids) > whole:
            full, piece = piece.cut(whole)
            yield [full]
        self._put(piece)
        if len(self.free) < 2:  # a cut piece needs its place
            yield from self._without_padding(self._sequence())

    def finish(self) -> Iterator[list[Piece]]:
        """Sequences of all that is left."""
        while len(self.free) < POOL:
            yield from self._without_padding(self._sequence())

    def _without_padding(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        """The sequence if it is full; else its pieces, cut into sequences whose lengths are powers of two.

        Many short texts reach the limit of segments, or empty the pool, before they fill a sequence.
        """
        size = sum(len(p.ids) for p in pieces)
        if size == self.limits.tokens:
            yield pieces
            return
        pieces = pieces[::-1]
        while pieces:
            room, part = 1 << (size.bit_length() - 1), []
            size -= room
            while room:
                piece = pieces.pop()
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    pieces.append(rest)
                part.append(piece)
                room -= len(piece.ids)
            yield part


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, limits: Limits = Limits(), prompt_tokens: str | None = None) -> DataFrame:
    """One row for each piece of a document: its ids, sequence and offset there.

    Every document ends with ``end_id``, so a null or empty text has one token. The
    column ``prompt_tokens`` says how many leading tokens bear no loss; without it, or
    where it is null, all tokens do. Rows that share an id are packed each on its own.
    """
    quiet = F.lit(0) if prompt_tokens is None else F.greatest(F.coalesce(docs[prompt_tokens], F.lit(0)), F.lit(0))
    names = PIECES.replace(",", "").split()[::2]

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, end = Packer(limits), np.array([end_id], "<u4")
        sequence = TaskContext.get().partitionId() << 40

        def sequences() -> Iterator[list[Piece]]:
            for batch in rows:
                columns = [batch.column(c) for c in ("text", "doc_id", "quiet")]
                for group in batches(zip(*((x.as_py() for x in c) for c in columns))):
                    for (_, doc_id, prompt), found in zip(group, encoder(tokenizer_file).encode([g[0] for g in group])):
                        ids = np.append(found, end)
                        yield from packer.add(Piece(doc_id, ids, min(prompt, len(ids)), len(ids)))
            yield from packer.finish()

        out: list[tuple] = []
        for pieces in sequences():
            offset = 0
            for p in pieces:
                out.append((p.doc_id, p.start, len(p.ids), p.loss, p.ids.tobytes(), p.doc_tokens, sequence, offset))
                offset += len(p.ids)
            sequence += 1
            if len(out) >= 2000:
                yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int64()) for i, c in enumerate(zip(*out))], names=names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int64()) for i, c in enumerate(zip(*out))], names=names)

    return docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"], quiet.cast("bigint").alias("quiet")).mapInArrow(run, PIECES)
