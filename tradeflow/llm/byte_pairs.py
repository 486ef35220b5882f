"""Ids of a byte-level BPE tokenizer through a distinct-chunk table."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

from tradeflow.llm.chunks import ChunkTable

SPACED_WORD = re.compile(r" \S")
TOGETHER = 500  # words tokenized as one text


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def tokenizer(path: str):
    """The tokenizer as the library loads it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def id_bytes(path: str) -> np.ndarray:
    """How many bytes of text each id stands for.

    A byte-level vocabulary writes each byte as one character; tokens added to
    it, such as the end of a text, are written as they are.
    """
    loaded = tokenizer(path)
    sizes = np.zeros(loaded.get_vocab_size() + 1, dtype=np.int64)
    for piece, number in loaded.get_vocab(with_added_tokens=False).items():
        sizes[number] = len(piece)
    for number, token in loaded.get_added_tokens_decoder().items():
        sizes[number] = len(token.content.encode())
    return sizes


@lru_cache(maxsize=2)
def id_table(path: str) -> ChunkTable:
    """Table from chunks (see ``spaced_chunks``) to the tokenizer's ids.

    A chunk that begins with a space and a word starts a token wherever it
    stands.  So many new ones are tokenized as one text, which costs less than
    a call for each, and their ids are told apart by bytes.
    """
    loaded, sizes = tokenizer(path), id_bytes(path)

    def segment(chunks: list[str]) -> list[list[int]]:
        spaced = [i for i, c in enumerate(chunks) if SPACED_WORD.match(c)]
        groups = [spaced[k:k + TOGETHER] for k in range(0, len(spaced), TOGETHER)]
        groups += [[i] for i in sorted(set(range(len(chunks))).difference(spaced))]
        lists: list[list[int]] = [[]] * len(chunks)
        for group, found in zip(groups, loaded.encode_batch_fast(["".join([chunks[i] for i in g]) for g in groups], add_special_tokens=False)):
            ids, start = found.ids, 0
            ends = np.cumsum([len(chunks[i].encode()) for i in group])
            for i, end in zip(group, np.searchsorted(np.cumsum(sizes[ids]), ends, side="right").tolist()):
                lists[i], start = ids[start:end], end
        return lists

    return ChunkTable(segment, limit=700_000)
