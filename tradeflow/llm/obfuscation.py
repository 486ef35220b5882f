"""Plain spelling behind leetspeak, spacing and repetition.

A disguised word is a noisy copy of a plain one.  Its characters open into a
lattice: a digit or sign may stand for letters or for nothing, and a repeated
character may be a single one.  Viterbi decoding takes the path that is
likeliest under a character model of the corpus, less a cost for each change.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.arrow import slices

# Letters that a digit or sign may stand for.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": ""}
SIGNS = re.escape("".join(LEET))
# A letter and a stand-in in any order, or a letter twice in a row.
DISGUISED = re.compile(rf"[^\W\d_].*[{SIGNS}]|[{SIGNS}].*[^\W\d_]|([^\W\d_])\1", re.DOTALL)
OUTER = re.compile(rf"^[^\w{SIGNS}]+|[^\w{SIGNS}]+$")  # punctuation that stands for no letter
SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[ .*_-][^\W_]){3,}(?![^\W_])")
SPACED_RE2 = r"[\pL\pN][ .*_-][\pL\pN][ .*_-][\pL\pN][ .*_-][\pL\pN]([^\pL\pN]|$)"
STAND_IN, DROP, REPEAT = 1.0, 3.0, 0.5  # costs in nats

CLASSES = 28  # 0: no letter, 1 to 26: a to z, 27: any other letter
BYTE_CLASS = np.zeros(256, dtype=np.int64)
BYTE_CLASS[97:123] = np.arange(1, 27)
BYTE_CLASS[65:91] = np.arange(1, 27)
BYTE_CLASS[128:] = 27


def character_counts(df: DataFrame, text: str = "text") -> np.ndarray:
    """How often each three character classes follow one another in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 3, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                joined = b"\n\n".join((t or "").encode() for t in part.column(0).to_pylist())
                classes = BYTE_CLASS[np.frombuffer(b"\n\n" + joined + b"\n", dtype=np.uint8)]
                total += np.bincount((classes[:-2] * CLASSES + classes[1:-1]) * CLASSES + classes[2:], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["triple", "n"])

    counts = np.zeros(CLASSES ** 3)
    for row in df.select(text).mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).collect():
        counts[row["triple"]] = row["n"]
    return counts.reshape(CLASSES, CLASSES, CLASSES)


def character_class(character: str) -> int:
    return ord(character) - 96 if "a" <= character <= "z" else 27 if character.isalpha() else 0


class Restorer:
    """Restores words and texts under the character model of ``counts``."""

    def __init__(self, counts: np.ndarray):
        smoothed = counts + 0.5
        self.log_p = np.log(smoothed / smoothed.sum(axis=2, keepdims=True)).tolist()

    def decode(self, token: str, whole: bool = False) -> tuple[float, str]:
        """Best plain word behind ``token`` (lower case) and its log-probability.
        With ``whole``, every stand-in is read as a letter."""
        # The last two classes, and the best way to them.
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        before = ""
        for character in token:
            choices = [(character, 0.0)] if character.isalpha() else [(c, STAND_IN) for c in LEET.get(character, "")]
            skip = REPEAT if character == before else None if character.isalpha() else DROP
            if whole and choices and not character.isalpha():
                skip = None
            new: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (score, word) in paths.items():
                if skip is not None and score - skip > new.get((a, b), (-np.inf,))[0]:
                    new[a, b] = score - skip, word
                for letter, cost in choices:
                    c = character_class(letter)
                    better = score - cost + self.log_p[a][b][c]
                    if better > new.get((b, c), (-np.inf,))[0]:
                        new[b, c] = better, (word, letter)
            paths, before = new, character
        score, word = max(((s + self.log_p[a][b][0], w) for (a, b), (s, w) in paths.items()), key=lambda x: x[0])
        letters = []
        while word:
            word, letter = word
            letters.append(letter)
        return score, "".join(reversed(letters))

    def word(self, token: str) -> str:
        """``token`` without outer punctuation, in plain spelling."""
        token = OUTER.sub("", token)
        return self.decode(token)[1] if DISGUISED.search(token) else token

    def readings(self, token: str) -> set[str]:
        """``token`` as written and in plain spelling.  Short words are likelier
        than long ones, so one reading keeps a letter for every stand-in."""
        core = OUTER.sub("", token)
        if not DISGUISED.search(core):
            return {token}
        found = {token, self.word(core)}
        return found if core.isalpha() else found | {self.decode(core, whole=True)[1]}

    def join_spaced(self, text: str) -> str:
        """Letters written apart, joined where one word is likelier than many."""
        def joined(match: re.Match) -> str:
            letters = match[0][::2].lower()
            score, word = self.decode(letters)
            return word if score > sum(self.decode(c)[0] for c in letters) else match[0]

        return SPACED.sub(joined, text)
