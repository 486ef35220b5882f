"""Writes feed tables as folders of part files split by offset range, so a
file stream replays them in log order over several micro-batches."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq

FEEDS = ("header_feed", "leg_feed", "txn_feed", "envelope_feed")


def shuffled_feeds(src_dir: str, dst_dir: str, parts: int, upto: int | None = None) -> None:
    """Like :func:`split_feeds`, but with the records dealt to the parts at random."""
    split_feeds(src_dir, dst_dir, parts, upto, order=lambda t: t.take(np.random.default_rng(5).permutation(t.num_rows)))


def split_feeds(src_dir: str, dst_dir: str, parts: int, upto: int | None = None, order=lambda t: t.sort_by("offset")) -> None:
    """Write part files 0..upto-1 of each feed (all when ``upto`` is None).

    Offsets of the header and leg feeds share one log, so part i of every
    feed covers the same offset range of its own feed's quantiles.
    """
    upto = parts if upto is None else upto
    for name in FEEDS:
        t = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
        t = order(t)
        out = os.path.join(dst_dir, f"{name}.parquet")
        os.makedirs(out, exist_ok=True)
        n = t.num_rows
        for i in range(upto):
            path = os.path.join(out, f"part-{i:04d}.parquet")
            if os.path.exists(path):
                continue
            pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), path)
            os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def row_count(path: str) -> int:
    return sum(pq.read_metadata(os.path.join(path, f)).num_rows for f in os.listdir(path))

