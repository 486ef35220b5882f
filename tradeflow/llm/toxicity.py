"""Toxicity scores of texts after their disguised words are restored.

A text's features are its words, as written and restored, and their first letters.  Those that
tell labelled toxic texts from others get weights by logistic regression; a
text scores by the features it holds, however long it is.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.arrow import map_column, ragged
from tradeflow.llm.chunks import ChunkTable, clean, replace_rows, separator
from tradeflow.llm.obfuscation import SPACED_RE2, Restorer, character_counts
from tradeflow.session import reuse

EDGES = re.compile(r"^[\W_]+|[\W_]+$")
STEMS = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    counts: np.ndarray  # of the character model
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float


def word_features(restorer: Restorer, chunk: str) -> list[int]:
    """Hashes of the words in ``chunk``, as written and restored, and of their stems."""
    found = set()
    for token in chunk.lower().split():
        for word in {EDGES.sub("", w) for w in restorer.readings(token)} - {""}:
            found.add("=" + word)
            found.update(word[:n] for n in STEMS if len(word) >= n)
    return [zlib.crc32(f.encode()) >> 1 for f in found]


def feature_lists(df: DataFrame, keep: list[str], counts: np.ndarray, text: str, out: str, only: np.ndarray | None = None) -> DataFrame:
    """``keep`` columns and ``out``, the distinct features of each text (those
    in ``only``, by position, if given)."""
    def make():
        restorer = Restorer(counts)
        known = None if only is None else {f: i for i, f in enumerate(only.tolist())}

        def segment(chunks: list[str]) -> list[list[int]]:
            lists = (word_features(restorer, c) for c in chunks)
            return list(lists) if known is None else [[known[f] for f in fs if f in known] for fs in lists]

        table = ChunkTable(segment)

        def compute(texts: pa.Array) -> pa.Array:
            texts = clean(texts)
            texts = replace_rows(texts, pc.match_substring_regex(texts, SPACED_RE2), restorer.join_spaced)
            sep = separator(texts)
            ids, sizes = table.encode(pc.replace_substring(texts, " ", sep), sep)
            own = [np.unique(x) for x in np.split(ids, np.cumsum(sizes)[:-1])]
            return ragged(np.concatenate(own), np.array([len(x) for x in own]), pa.int32())

        return compute

    return map_column(df, text, keep, out, T.ArrayType(T.IntegerType()), make)


def fit(rows: np.ndarray, labels: np.ndarray, penalty: float = 0.1, rounds: int = 15) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression, by Newton steps."""
    x = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
    return w[:-1], float(w[-1])


def train(documents: DataFrame, labels: DataFrame, text: str = "text", document: str = "doc_id", label: str = "toxic",
          sample: int = 8000, n_features: int = 800) -> ToxicityModel:
    """A model from the character counts of all ``documents`` and at most
    ``sample`` rows of ``labels`` (0 or 1), those with the smallest id hashes.

    Rows without text, id or label are left out.  Without toxic examples every
    text scores near 0.
    """
    counts = character_counts(documents, text)
    known = labels.select(F.col(document).alias("id"), F.col(label).cast("double").alias("label")).where("id is not null and label is not null")
    chosen = known.orderBy(F.xxhash64("id"), "label").limit(sample)  # at most ``sample`` small rows
    rows = documents.select(F.col(document).alias("id"), F.col(text).alias("text")).where("text is not null").join(F.broadcast(chosen), "id")
    listed = reuse(feature_lists(rows, ["label"], counts, "text", "features"), "toxicity-sample")
    total, toxic = listed.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    each = listed.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(F.count("*").alias("n"), F.sum("label").alias("t"))
    lift = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (total - toxic + 1))
    best = each.where("t >= 3").withColumn("lift", lift).where("lift > 1").orderBy(F.desc(F.col("t") * F.col("lift")), "feature").limit(n_features)
    features = np.array(sorted(r["feature"] for r in best.select("feature").collect()), dtype=np.int64)
    held = listed.select("label", F.array_intersect("features", F.lit(features.tolist()).cast("array<int>")).alias("features")).collect()
    x = np.zeros((len(held), len(features)), dtype=np.float32)
    for i, row in enumerate(held):
        x[i, np.searchsorted(features, row["features"])] = 1
    weights, bias = fit(x, np.array([r["label"] for r in held])) if held else (np.zeros(0), -10.0)
    return ToxicityModel(counts, features, weights, bias)


def score(df: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text", out: str = "score") -> DataFrame:
    """``keep`` columns and ``out``, the probability that ``text`` is toxic.
    A null or empty text has no features and scores by the bias alone."""
    lists = feature_lists(df, keep, model.counts, text, "__features", model.features)
    weights = F.lit(model.weights.tolist()).cast("array<double>")
    total = F.aggregate("__features", F.lit(model.bias), lambda s, f: s + F.get(weights, f))
    return lists.select(*[lists[c] for c in keep], (1 / (1 + F.exp(-total))).alias(out))
