"""SentencePiece encoding and decoding through a distinct-chunk table.

Pieces of the vocabulary hold the white-space marker only at their start, so
no piece crosses from one marked word to the next: each distinct marked word
is segmented once and its ids are joined back by position.  Ids equal those
of the ``sentencepiece`` library over the whole text.

A null text reads as empty; an empty text has the end id alone.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tradeflow.llm.arrow import map_column, ragged
from tradeflow.llm.chunks import ChunkTable, clean, replace_rows, separator

MARKER = "▁"
WORDS = re.compile(r" *[^ ]+| +$")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=2)
def processor(model: str):
    from sentencepiece import SentencePieceProcessor

    loaded = SentencePieceProcessor(model_file=model)
    crossing = [p for p in map(loaded.id_to_piece, range(loaded.get_piece_size())) if MARKER in p.lstrip(MARKER)]
    if crossing:
        raise ValueError(f"{model}: pieces cross white space, for example {crossing[0]!r}")
    return loaded


def marked_words(texts: pa.Array) -> tuple[pa.Array, str]:
    """Texts with a separator in place of each word's marker.

    The library puts a marker before a text, so a chunk stands for its word
    without the first marker.  Runs of spaces belong to the word after them;
    the chunk of a single closing marker is the marker itself.
    """
    sep = separator(texts)
    odd = pc.match_substring_regex(texts, f"^ |  | $|{MARKER}")

    def words(text: str) -> str:
        return sep.join(w[1:] or MARKER for w in WORDS.findall(" " + text.replace(MARKER, " ")))

    plain = pc.replace_substring(texts, " ", sep)
    return pc.if_else(odd, replace_rows(texts, odd, words), plain), sep


@lru_cache(maxsize=2)
def piece_table(model: str) -> ChunkTable:
    loaded = processor(model)
    marker = loaded.piece_to_id(MARKER)

    def segment(words: list[str]) -> list[list[int]]:
        return [[marker] if w == MARKER else ids for w, ids in zip(words, loaded.encode(words, num_threads=1))]

    return ChunkTable(segment)


def encode(df: DataFrame, keep: list[str], text: str = "text", out: str = "ids", model: str | None = None) -> DataFrame:
    """``keep`` columns and ``out``, the ids of ``text`` with the end id last."""
    model = model or default_model()

    def make():
        table, end = piece_table(model), processor(model).eos_id()

        def compute(texts: pa.Array) -> pa.Array:
            ids, counts = table.encode(*marked_words(clean(texts)))
            return ragged(np.insert(ids, np.cumsum(counts), end), counts + 1, pa.int32())

        return compute

    return map_column(df, text, keep, out, T.ArrayType(T.IntegerType()), make)


def decode(df: DataFrame, keep: list[str], ids: str = "ids", out: str = "decoded", model: str | None = None) -> DataFrame:
    """``keep`` columns and ``out``, the text that the library decodes from ``ids``."""
    model = model or default_model()

    def make():
        loaded = processor(model)
        return lambda lists: pa.array([loaded.decode(x) for x in pc.fill_null(lists, []).to_pylist()] if lists.null_count
                                      else loaded.decode(lists.to_pylist(), num_threads=1), pa.string())

    return map_column(df, ids, keep, out, T.StringType(), make)
