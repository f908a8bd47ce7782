"""Byte-level BPE token ids of whole texts, with a memory for units that recur."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np

_UNSAFE = re.compile(r"\s \s")
_SAFE_SPACE = re.compile(r"(?<=\S) | (?=\S)")
MOST_UNITS = 690_000  # remembered at a time, about 110 MB
UNITS_AT_A_TIME = 4096


class _Numbered(dict):
    """Numbers its keys as they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class TokenEncoder:
    """Encodes texts by a tokenizer file of the ``tokenizers`` library.

    The split pattern of byte-level BPE always begins a new piece at a space that has
    other than white space on at least one side. Texts are cut there, each distinct unit
    is encoded once by the library, and the ids are joined: the result equals encoding
    the whole text. Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.n_bytes[i] = len(token)  # a character stands for a byte
        self.vocabulary_size = len(self.n_bytes)
        self._forget()

    def _forget(self) -> None:
        self.units, self.again = _Numbered(), np.zeros(0, bool)
        self.ids, self.starts, self.sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _keep_frequent(self) -> None:
        """Forgets units that no later texts had; all of them if those are few."""
        keys, kept = list(self.units), np.flatnonzero(self.again)
        if len(kept) > MOST_UNITS // 2:
            return self._forget()
        ids = self._joined(kept)
        sizes = self.sizes[kept]
        self._forget()
        for i in kept.tolist():
            self.units[keys[i]]
        self.ids, self.sizes, self.starts = ids, sizes, np.cumsum(sizes) - sizes
        self.again = np.zeros(len(kept), bool)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, units: list[str]) -> None:
        """Encodes new units, each after a space. Those that end in other than white space share a text."""
        alone = [i for i, u in enumerate(units) if not u or u[-1].isspace()]
        apart = set(alone)
        shared = [i for i in range(len(units)) if i not in apart] if alone else range(len(units))
        sizes, found = np.zeros(len(units), np.int64), self._ids([" " + units[i] for i in alone])
        order = [np.array(alone, np.int64)]
        sizes[order[0]] = [len(x) for x in found]
        for lo in range(0, len(shared), UNITS_AT_A_TIME):
            part = np.array(shared[lo : lo + UNITS_AT_A_TIME])
            text = "".join([" " + units[i] for i in part])
            data = np.frombuffer(text.encode(), np.uint8)
            characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            ends = characters[np.cumsum([len(units[i]) + 1 for i in part])]
            (ids,) = self._ids([text])
            last = np.searchsorted(np.cumsum(self.n_bytes[ids]), ends) + 1
            sizes[part] = np.diff(last, prepend=0)
            found.append(ids)
            order.append(part)
        at = np.concatenate(order)
        starts = np.zeros(len(units), np.int64)
        starts[at] = len(self.ids) + np.cumsum(sizes[at]) - sizes[at]
        self.ids = np.concatenate([self.ids, *found])
        self.starts, self.sizes = np.concatenate([self.starts, starts]), np.concatenate([self.sizes, sizes])

    def _joined(self, numbers: np.ndarray) -> np.ndarray:
        sizes = self.sizes[numbers]
        shift = self.starts[numbers] - (np.cumsum(sizes) - sizes)
        return self.ids[np.repeat(shift, sizes) + np.arange(sizes.sum())]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Each text's ids as unsigned 32-bit integers; null counts as empty."""
        if len(self.units) > MOST_UNITS:
            self._keep_frequent()
        split = [_SAFE_SPACE.split(t or "") if _UNSAFE.search(t or "") else (t or "").split(" ") for t in texts]
        heads = self._ids([x[0] for x in split])  # all others follow a space
        known = len(self.units)
        counts = np.array([len(x) - 1 for x in split], np.int64)
        number = self.units.__getitem__
        numbers = np.fromiter((i for x in split for i in map(number, islice(x, 1, None))), np.int64, counts.sum())
        self.again[numbers[numbers < known]] = True
        if len(self.units) > known:
            self._learn(list(islice(self.units, known, None)))
            self.again = np.append(self.again, np.zeros(len(self.units) - known, bool))
        ids = self._joined(numbers)
        ends = np.concatenate([[0], np.cumsum(self.sizes[numbers])])[np.cumsum(counts)]
        return [np.concatenate([head, ids[a:b]]) for head, a, b in zip(heads, np.append(0, ends[:-1]), ends)]


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """One encoder for each file and Python process."""
    return TokenEncoder(path)


def batches(rows, most_chars: int = 1 << 21):
    """Groups (text, ...) rows into lists of about ``most_chars`` characters."""
    group, size = [], 0
    for row in rows:
        group.append(row)
        size += len(row[0] or "")
        if size >= most_chars:
            yield group
            group, size = [], 0
    if group:
        yield group
