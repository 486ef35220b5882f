"""Language identification by segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut it into
pieces, which a forward pass over its characters adds up.  Pieces do not cross
words, so a text's log-probability is the sum over its words, and a task
scores each distinct word once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.arrow import map_column
from tradeflow.llm.chunks import WordTable, clean
from tradeflow.llm.pieces import MARKER, default_model, encode, marked_words, processor

UNKNOWN = "und"
GUESS = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
STRANGE = -25.0  # log-probability of a character that is no piece, in any language
CODE_BITS = 21


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_p: np.ndarray  # pieces by languages


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", document: str = "doc_id", per_language: int = 400,
          smoothing: float = 0.1, model: str | None = None) -> LanguageModel:
    """Piece probabilities from ``per_language`` texts of each language, those
    whose ids have the smallest hashes.  Only piece counts reach the driver.
    A language most of whose rows repeat a few ids may get fewer texts.

    Rows without text or language are left out.
    """
    rows = labelled.select(F.col(document).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).where("text is not null and lang is not null")
    # Most hashes are too large to be among the smallest ones and need no ranking.
    sizes = F.broadcast(rows.groupBy("lang").count())  # one row a language
    place = F.xxhash64("id") / 2.0**64 + 0.5
    low = rows.select("id", "lang").join(sizes, "lang").where(place * F.col("count") < 4 * per_language)
    ranked = low.select("id", "lang", F.expr("row_number() over (partition by lang order by xxhash64(id), id)").alias("place"))
    chosen = ranked.where(F.col("place") <= per_language).select("id", "lang")  # per_language rows a language
    sample = rows.join(F.broadcast(chosen), ["id", "lang"], "left_semi")
    counts = encode(sample, ["lang"], model=model).select("lang", F.explode("ids").alias("piece")).groupBy("lang", "piece").count().collect()
    languages = tuple(sorted({r["lang"] for r in counts}))
    table = np.full((processor(model or default_model()).get_piece_size(), len(languages)), smoothing)
    for r in counts:
        table[r["piece"], languages.index(r["lang"])] += r["count"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)))


@lru_cache(maxsize=2)
def piece_tree(model: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The vocabulary as a tree: sorted keys (node, character), the node each
    leads to, the piece that ends at each node (-1: none), longest piece."""
    loaded = processor(model)
    steps: dict[int, int] = {}
    ends = {0: -1}
    longest = 1
    for number in range(loaded.get_piece_size()):
        if loaded.is_control(number) or loaded.is_unknown(number) or loaded.is_byte(number):
            continue
        node, piece = 0, loaded.id_to_piece(number)
        longest = max(longest, len(piece))
        for character in piece:
            node = steps.setdefault(node << CODE_BITS | ord(character), len(steps) + 1)
            ends.setdefault(node, -1)
        ends[node] = number
    keys = np.array(sorted(steps), dtype=np.int64)
    return keys, np.array([steps[k] for k in keys.tolist()]), np.array([ends[n] for n in range(len(ends))]), longest


class WordScores(WordTable):
    """Log-probability of each distinct word in every language."""

    BLOCK = 200_000  # characters scored together

    def __init__(self, trained: LanguageModel, model: str):
        self.tree = piece_tree(model)
        self.log_p = np.vstack([trained.log_p, np.full((1, trained.log_p.shape[1]), -np.inf), np.full((1, trained.log_p.shape[1]), STRANGE)])
        super().__init__()

    def clear(self) -> None:
        super().clear()
        self.scores = np.zeros((0, self.log_p.shape[1]))

    def add(self, chunks: list[str]) -> None:
        words = [MARKER + w if w != MARKER else w for w in chunks]
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        new = np.zeros((len(words), self.log_p.shape[1]))
        start = 0
        while start < len(order):
            stop = min(len(order), start + max(1, self.BLOCK // len(words[order[start]])))
            new[order[start:stop]] = self.forward([words[i] for i in order[start:stop]])
            start = stop
        self.scores = np.concatenate([self.scores, new])

    def forward(self, words: list[str]) -> np.ndarray:
        """Scores of ``words``, which come longest first."""
        keys, to, ends, longest = self.tree
        none, strange = len(self.log_p) - 2, len(self.log_p) - 1
        sizes = np.array([len(w) for w in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
        # pieces[k, i]: the piece of k + 1 characters that starts at character i
        pieces = np.full((min(longest, int(sizes[0])), len(codes)), none)
        at, node = np.arange(len(codes)), np.zeros(len(codes), dtype=np.int64)
        for k in range(len(pieces)):
            inside = left[at] > k
            at, node = at[inside], node[inside]
            key = node << CODE_BITS | codes[at + k]
            place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            found = keys[place] == key
            at, node = at[found], to[place[found]]
            pieces[k, at] = np.where(ends[node] >= 0, ends[node], none)
        pieces[0, pieces[0] == none] = strange
        begins = np.cumsum(sizes) - sizes
        total = np.full((int(sizes[0]) + 1, len(words), self.log_p.shape[1]), -np.inf)
        total[0] = 0
        for end in range(1, int(sizes[0]) + 1):
            n = int(np.searchsorted(-sizes, -end, side="right"))  # words that reach this far
            spans = np.arange(1, min(end, len(pieces)) + 1)
            ways = total[end - spans, :n] + self.log_p[pieces[spans[:, None] - 1, begins[None, :n] + end - spans[:, None]]]
            best = ways.max(axis=0)
            total[end, :n] = best + np.log(np.exp(ways - best).sum(axis=0))
        return total[sizes, np.arange(len(words))]


def identify(df: DataFrame, trained: LanguageModel, keep: list[str], text: str = "text", out: str = "guess", model: str | None = None) -> DataFrame:
    """``keep`` columns and ``out``: the likeliest language of ``text`` and its
    probability against the others, all held equally likely beforehand.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if no language was learned.  At a tie the first name wins.
    """
    path = model or default_model()

    def make():
        table = WordScores(trained, path) if trained.languages else None
        names = np.array([*trained.languages, UNKNOWN], dtype=object)

        def compute(texts: pa.Array) -> pa.Array:
            texts = clean(texts)
            letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            lang, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if table is not None and letters.any():
                codes, begins = table.read(*marked_words(texts))
                sums = np.add.reduceat(np.vstack([table.scores[codes], np.zeros((1, len(names) - 1))]), begins[:-1], axis=0)[letters]
                odds = np.exp(sums - sums.max(axis=1, keepdims=True))
                lang[letters], score[letters] = odds.argmax(axis=1), odds.max(axis=1) / odds.sum(axis=1)
            return pa.StructArray.from_arrays([pa.array(names[lang], pa.string()), pa.array(score)], ["lang", "score"])

        return compute

    return map_column(df, text, keep, out, GUESS, make)
