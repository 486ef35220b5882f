"""Benchmark passages in documents, found by edit distance over words.

A CGK random walk reads a text of words and stays on the current word or steps
to the next one by a random bit of (step, word).  Two texts a few edits apart
fall back into step soon, so their walks mostly show equal words: edit
distance becomes Hamming distance.  Sampling a few steps of the walk gives a
locality-sensitive hash, and repeating it with new bits finds a passage with
high probability.  Windows of item size start at every word of a document and
at several words of each item.  Each collision is verified by exact edit
distance between the whole item and the document around it.  Items of a few
words are found by the hash of all their words, without edits.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.arrow import map_column
from tradeflow.session import reuse

WORD = re.compile(r"\w+")
LEADING_BITS = 18
HITS = T.ArrayType(T.StructType([T.StructField("item", T.LongType()), T.StructField("word", T.LongType()), T.StructField("edits", T.IntegerType())]))


@dataclass(frozen=True)
class Radius:
    """Which passages count, and how hard the search looks for them.

    edits: word edits allowed per word of the item.  min_words: shorter items
    must occur word for word.  repeats: hashes per window, enough to
    find 99% of the passages that have all edits allowed, at each item size;
    samples: walk steps per hash; stride: words between an item's own windows.
    """

    edits: float = 0.2
    min_words: int = 8
    repeats: int = 10
    samples: int = 3
    stride: int = 2


def word_bits(words: np.ndarray, turn: int) -> np.ndarray:
    """64 random bits for each word, others in each ``turn``."""
    bits = words.astype(np.uint64) + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ bits >> np.uint64(shift)) * np.uint64(factor)
    return bits ^ bits >> np.uint64(31)


def walk_keys(bits: np.ndarray, starts: np.ndarray, chosen: dict[int, np.ndarray | slice], turn: int, samples: int) -> dict[int, np.ndarray]:
    """For each window size in ``chosen``, the hash of sampled steps of a walk
    from each of its share of ``starts``; bit ``step`` of a word's ``bits``
    tells whether the walk leaves it at that step.  All sizes share the walk."""
    sampled = {size: np.random.default_rng([size, turn]).choice(min(64, size), samples, replace=False) for size in chosen}
    keys = {size: np.full(len(starts[share]), turn + 1, dtype=np.uint64) for size, share in chosen.items()}
    at = starts.copy()
    for step in range(max(int(steps.max()) for steps in sampled.values()) + 1):
        seen = bits[at]
        for size, steps in sampled.items():
            if step in steps:
                mixed = (keys[size] ^ seen[chosen[size]]) * np.uint64(0x9E3779B97F4A7C15)
                keys[size] = mixed ^ mixed >> np.uint64(29)
        at += (seen >> np.uint64(step) & np.uint64(1)).view(np.int64)
    return keys


def sequence_keys(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each of ``starts``."""
    keys = np.zeros(len(starts), dtype=np.uint64)
    for i in range(size):
        keys = (keys ^ words[starts + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys


def edit_distances(item: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``texts``, the fewest edits between ``item`` and any
    part of the row, and where the best part ends."""
    columns = np.arange(texts.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(texts), texts.shape[1] + 1), dtype=np.int32)
    for i, word in enumerate(item, 1):
        below = np.full_like(row, i)
        np.minimum(row[:, :-1] + (texts != word), row[:, 1:] + 1, out=below[:, 1:])
        row = np.minimum.accumulate(below - columns, axis=1) + columns
    return row.min(axis=1), row.argmin(axis=1)


@dataclass(frozen=True)
class WindowTable:
    """Windows of items by hash: sorted keys, the item of each and its offset
    there, and which leading bits occur, since most keys of a text do not."""

    keys: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    leading: np.ndarray

    @staticmethod
    def of(keys: np.ndarray, owners: np.ndarray, offsets: np.ndarray) -> WindowTable:
        order = np.argsort(keys, kind="stable")
        leading = np.zeros(1 << LEADING_BITS, dtype=bool)
        leading[keys >> np.uint64(64 - LEADING_BITS)] = True
        return WindowTable(keys[order], owners[order], offsets[order], leading)

    def matches(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places: in ``seen`` and in this table, with equal keys."""
        likely = np.flatnonzero(self.leading[seen >> np.uint64(64 - LEADING_BITS)])
        low, high = np.searchsorted(self.keys, seen[likely]), np.searchsorted(self.keys, seen[likely], side="right")
        counts = high - low
        return np.repeat(likely, counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - low, counts)


class ItemIndex:
    """Hashes of the windows of all items, by window size."""

    def __init__(self, items: list[tuple[int, str]], radius: Radius):
        self.radius, self.words = radius, {}
        self.items = []
        for item, text in items:
            found = WORD.findall((text or "").lower())
            if found:
                self.items.append((item, np.array([self.words.setdefault(w, len(self.words) + 1) for w in found], dtype=np.int32)))
        self.sizes: dict[int, list[int]] = {}
        short: dict[int, list[int]] = {}
        size = None
        for k in sorted(range(len(self.items)), key=lambda k: len(self.items[k][1])):
            length = len(self.items[k][1])
            if length < radius.min_words:
                short.setdefault(length, []).append(k)
                continue
            if size is None or length > 1.25 * size:
                size = length
            self.sizes.setdefault(size, []).append(k)
        self.tables = {(size, turn): self.table(size, turn) for size in self.sizes for turn in range(radius.repeats)}
        self.short = {length: self.short_table(length, members) for length, members in short.items()}

    def allowed(self, k: int) -> int:
        """Word edits that a passage of item ``k`` may have."""
        size = len(self.items[k][1])
        return int(self.radius.edits * size) if size >= self.radius.min_words else 0

    def short_table(self, length: int, members: list[int]) -> WindowTable:
        """Like ``table``, for items of ``length`` words that allow no edits."""
        keys = sequence_keys(np.concatenate([self.items[k][1] for k in members]), np.arange(len(members)) * length, length)
        return WindowTable.of(keys, np.array(members), np.zeros(len(members), dtype=np.int64))

    def table(self, size: int, turn: int) -> WindowTable:
        """Hashes of the items' windows of one size."""
        members, padding = self.sizes[size], -np.arange(1, 65, dtype=np.int32)
        padded = [np.concatenate([self.items[k][1], padding]) for k in members]
        begins = np.cumsum([0, *map(len, padded[:-1])])
        offsets = np.arange(0, size // 4 + 1, self.radius.stride)
        starts = (begins[:, None] + offsets).ravel()
        keys = walk_keys(word_bits(np.concatenate(padded), turn), starts, {size: slice(None)}, turn, self.radius.samples)[size]
        return WindowTable.of(keys, np.repeat(members, len(offsets)), np.tile(offsets, len(members)))

    def segment(self, texts: list[str]) -> list[list[int]]:
        """Item words of each text by number; 0 for a word that no item has."""
        return [list(map(self.words.get, WORD.findall(text.lower()), repeat(0))) for text in texts]

    def search(self, words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(text, item, word, edits) of the passages in texts that lie one
        after another in ``words`` and end at ``ends``."""
        text_of = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        padded = np.concatenate([words, np.zeros(64, dtype=np.int32)])
        known = np.concatenate([[0], np.cumsum(padded > 0)])
        places = np.arange(len(words))
        found = []

        def collide(table: WindowTable, starts: np.ndarray, seen: np.ndarray) -> None:
            hit, entry = table.matches(seen)
            found.append(np.stack([table.owners[entry], text_of[starts[hit]], starts[hit] - table.offsets[entry]], axis=1))

        for length, table in self.short.items():
            starts = np.flatnonzero(known[places + length] - known[places] == length)
            collide(table, starts, sequence_keys(padded, starts, length))
        begins = {}
        for size, members in self.sizes.items():
            # The first ``size`` words of a passage hold all item words but the
            # edited ones; only windows near such a place are hashed.
            allowed = max(map(self.allowed, members))
            passage = known[places + min(size, 64)] - known[places] >= min(size, 64) - allowed
            passages = np.concatenate([[0], np.cumsum(passage)])
            begins[size] = passages[1:] > passages[np.maximum(places - size // 4 - allowed, 0)]
        if begins:
            starts = np.flatnonzero(np.logical_or.reduce(list(begins.values())))
            chosen = {size: np.flatnonzero(begins[size][starts]) for size in begins}
            for turn in range(self.radius.repeats):
                for size, seen in walk_keys(word_bits(padded, turn), starts, chosen, turn, self.radius.samples).items():
                    collide(self.tables[size, turn], starts[chosen[size]], seen)
        return self.verify(np.concatenate(found), padded, ends) if found else []

    def verify(self, found: np.ndarray, words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Whole items against the document around each collision."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        begins = np.concatenate([[0], ends[:-1]])
        for k in np.unique(found[:, 0]).tolist():
            item, words_of_item = self.items[k]
            size, allowed = len(words_of_item), self.allowed(k)
            near = found[found[:, 0] == k]
            near[:, 2] //= allowed + 1  # neighbouring collisions are verified together
            near = np.unique(near, axis=0)
            text = near[:, 1]
            first = near[:, 2] * (allowed + 1) - allowed
            for some in np.array_split(np.arange(len(near)), len(near) // 20_000 + 1):
                at = first[some, None] + np.arange(size + 3 * allowed + 1)
                inside = (at >= begins[text[some], None]) & (at < ends[text[some], None])
                edits, last = edit_distances(words_of_item, np.where(inside, words[np.clip(at, 0, len(words) - 1)], -1))
                for i in np.flatnonzero(edits <= allowed):
                    where = max(0, int(first[some[i]] + last[i] - size - begins[text[some[i]]]))
                    key = (int(text[some[i]]), item)
                    best[key] = min(best.get(key, (size, 0)), (int(edits[i]), where))
        return sorted((text, item, where, edits) for (text, item), (edits, where) in best.items())


def find_passages(df: DataFrame, items: DataFrame, keep: list[str], item_id: str = "item_id", text: str = "text",
                  out: str = "passages", radius: Radius = Radius(), block: int = 20_000) -> DataFrame:
    """``keep`` columns and ``out``: the items found in each text, with the
    word where the passage begins and its number of edits.

    Every row of ``df`` gives one row, however many items there are.  Case and
    punctuation do not count.  Null or wordless items and null texts match
    nothing; repeated items count once.  The list of items goes to every task
    in blocks of ``block`` items, and each block reads the documents.
    """
    listed = items.select(F.col(item_id).cast("long"), text).where(F.col(item_id).isNotNull() & F.col(text).isNotNull()).distinct()
    blocks: list[list[tuple[int, str]]] = [[]]
    for row in listed.orderBy(*listed.columns).toLocalIterator():
        if len(blocks[-1]) == block:
            blocks.append([])
        blocks[-1].append(tuple(row))

    def search(df: DataFrame, keep: list[str], part: list[tuple[int, str]]) -> DataFrame:
        def make():
            index = ItemIndex(part, radius)

            def compute(texts: pa.Array) -> pa.Array:
                found = index.segment(pc.fill_null(texts, "").to_pylist())
                ends = np.cumsum([len(words) for words in found])
                rows: list[list[dict]] = [[] for _ in found]
                for row, item, word, edits in index.search(np.fromiter(chain.from_iterable(found), np.int32, ends[-1]), ends):
                    rows[row].append({"item": item, "word": word, "edits": edits})
                return pa.array(rows, pa.list_(pa.struct([("item", pa.int64()), ("word", pa.int64()), ("edits", pa.int32())])))

            return compute

        return map_column(df, text, keep, out, HITS, make)

    if len(blocks) == 1:
        return search(df, keep, blocks[0])
    keep, row = [c for c in keep if c != out], "__row"
    rows = reuse(df.select(*dict.fromkeys([*keep, text])).withColumn(row, F.monotonically_increasing_id()), "searched-texts")
    hits = reduce(DataFrame.union, [search(rows, [row], part).where(F.size(out) > 0) for part in blocks])
    merged = hits.groupBy(row).agg(F.flatten(F.collect_list(out)).alias(out))
    return rows.select(row, *keep).join(merged, row, "left").select(*keep, F.coalesce(out, F.array().cast(HITS)).alias(out))
