"""Distinct-chunk tables: segment each distinct word once, then put the ids
of all words back in text order.

A tokenizer whose pieces never cross the start of a word gives a text the
concatenated ids of its words.  Texts repeat their words many times, so a task
keeps one table of the words it has met and calls the tokenizer only for new
ones.  The table starts anew when it holds ``limit`` words, which bounds its
memory and changes no result.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def separator(texts: pa.Array) -> str:
    """A string that occurs in none of ``texts``."""
    sep = "\x1e\x1f"
    while pc.any(pc.match_substring(texts, sep)).as_py():
        sep += "\x1f"
    return sep


def replace_rows(values: pa.Array, mask: pa.Array, function: Callable[[str], str]) -> pa.Array:
    """``values`` with ``function`` applied where ``mask`` is true."""
    if not pc.any(mask).as_py():
        return values
    return pc.replace_with_mask(values, mask, pa.array([function(v) for v in values.filter(mask).to_pylist()], values.type))


def clean(texts: pa.Array) -> pa.Array:
    """Plain string array without nulls (a null text reads as empty)."""
    return pc.fill_null(texts.cast(pa.string()), "")


def spaced_chunks(texts: pa.Array) -> tuple[pa.Array, str]:
    """Texts with a separator before every space that a non-space follows.

    A byte-level pattern split always starts a new token there, so the chunks
    can be tokenized apart.  A space before other white space or at the end
    belongs to a longer run and stays inside its chunk.
    """
    sep = separator(texts)
    odd = pc.match_substring_regex(texts, r" ([\s\p{Z}\x{1c}-\x{1f}\x{85}\x0b]|$)")
    marked = pc.replace_substring(texts, " ", sep + " ")
    if not pc.any(odd).as_py():
        return marked, sep
    cut = re.compile(r"(?= \S)")
    return pc.if_else(odd, replace_rows(texts, odd, lambda t: sep.join(cut.split(t))), marked), sep


class WordTable:
    """Numbers the distinct chunks met so far; ``add`` keeps what a subclass
    computes for new ones."""

    def __init__(self, limit: int = 400_000):
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.code: dict[str, int] = {}

    def add(self, chunks: list[str]) -> None:
        raise NotImplementedError

    def codes(self, chunks: list[str]) -> np.ndarray:
        if len(self.code) > self.limit:
            self.clear()
        known = self.code
        new = [c for c in chunks if c not in known]
        if new:
            known.update(zip(new, range(len(known), len(known) + len(new))))
            self.add(new)
        return np.fromiter(map(known.__getitem__, chunks), np.int64, len(chunks))

    def read(self, marked: pa.Array, sep: str) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all chunks in text order; where each text's chunks begin,
        and the end of the last."""
        lists = pc.split_pattern(marked, sep)
        flat = lists.flatten().dictionary_encode()
        codes = self.codes(flat.dictionary.to_pylist())[flat.indices.to_numpy(zero_copy_only=False)]
        return codes, lists.offsets.to_numpy() - lists.offsets[0].as_py()


class ChunkTable(WordTable):
    """Ids of the distinct chunks; ``segment`` maps new chunks to their ids."""

    def __init__(self, segment: Callable[[list[str]], list[list[int]]], limit: int = 400_000):
        self.segment = segment
        super().__init__(limit)

    def clear(self) -> None:
        super().clear()
        self.ids, self.start = array("i"), array("q", [0])

    def add(self, chunks: list[str]) -> None:
        lists = self.segment(chunks)
        self.start.extend(islice(accumulate(map(len, lists), initial=len(self.ids)), 1, None))
        self.ids.extend(chain.from_iterable(lists))

    def encode(self, marked: pa.Array, sep: str) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and how many each text has."""
        codes, begins = self.read(marked, sep)
        start, ids = np.array(self.start), np.array(self.ids, dtype=np.int32)
        sizes = start[codes + 1] - start[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return ids[np.arange(ends[-1]) + np.repeat(start[codes] - ends[:-1], sizes)], np.diff(ends[begins])
