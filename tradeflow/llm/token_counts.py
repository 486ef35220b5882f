"""Token counts of sections, from one encoding of the whole document.

Tokens of a text cut into sections differ from the tokens of the whole text at
the cuts.  So the document is encoded once, each token gets the span of text
it stands for, and spans are joined to the sections that hold them.  A token
that crosses a boundary counts for the section with most of its bytes, and for
the earlier one at a tie; sections therefore add up to the document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.arrow import map_column, ragged
from tradeflow.llm.byte_pairs import default_tokenizer, id_bytes, id_table
from tradeflow.llm.chunks import clean, spaced_chunks


def line_ends(text: bytes) -> np.ndarray:
    """Ends of the lines of ``text``, each with its line break."""
    ends = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 10) + 1
    return ends if text.endswith(b"\n") or not text else np.append(ends, len(text))


def attribute(spans: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Section of each token.  ``spans`` has the tokens' ends and ``ends`` the
    sections' ends, both in ascending order and without gaps.

    A token longer than a section may cover several; it goes to the one with
    the largest part, and ``first`` to ``last`` are few.
    """
    starts = np.concatenate([[0], spans[:-1]])
    first, last = np.searchsorted(ends, starts, side="right"), np.searchsorted(ends, spans, side="left")
    best, most = first.copy(), np.minimum(ends[first], spans) - starts
    at = np.flatnonzero(last > first)
    section = first[at] + 1
    while len(at):
        part = np.minimum(ends[section], spans[at]) - ends[section - 1]
        better = part > most[at]
        best[at[better]], most[at[better]] = section[better], part[better]
        more = section < last[at]
        at, section = at[more], section[more] + 1
    return best


def section_tokens(df: DataFrame, keep: list[str], text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``keep`` columns, ``section`` (line number from 0) and ``n_tokens``,
    a row for each line of ``text``, blank lines included.

    A null or empty text has no lines and no rows.  Columns of ``keep`` named
    like the new ones are replaced.
    """
    path = tokenizer or default_tokenizer()
    keep = [c for c in keep if c not in ("section", "n_tokens")]

    def make():
        table, sizes = id_table(path), id_bytes(path)

        def compute(texts: pa.Array) -> pa.Array:
            texts = clean(texts)
            ids, counts = table.encode(*spaced_chunks(texts))
            found, lines, at = [], [], 0
            for value, count in zip(texts, counts):
                ends = line_ends(value.as_py().encode())
                spans = np.cumsum(sizes[ids[at:at + count]])
                found.append(np.bincount(attribute(spans, ends), minlength=len(ends)) if count else np.zeros(0, np.int64))
                lines.append(len(ends))
                at += count
            return ragged(np.concatenate([*found, np.zeros(0, np.int64)]), np.array(lines), pa.int64())

        return compute

    counted = map_column(df, text, keep, "__tokens", T.ArrayType(T.LongType()), make)
    return counted.select(*keep, F.posexplode("__tokens").alias("section", "n_tokens"))
