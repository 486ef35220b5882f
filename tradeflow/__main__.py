"""Command line: ``python -m tradeflow JOB DATA_DIR [OUT] [--master M]``.

Runs one named job over a data folder and writes the result as a parquet
table at OUT (replacing it), or prints the first rows when OUT is omitted.
"""

from __future__ import annotations

import argparse

from tradeflow.jobs import JOBS, PARTITIONED_OUTPUT
from tradeflow.session import build_session
from tradeflow.sources.sinks import write_table


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="tradeflow")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("data_dir")
    p.add_argument("out", nargs="?")
    p.add_argument("--master", default="local[*]")
    p.add_argument("--shuffle-partitions", type=int, default=8)
    a = p.parse_args(argv)
    spark = build_session(a.master, f"tradeflow-{a.job}", a.shuffle_partitions)
    df = JOBS[a.job](spark, a.data_dir)
    if a.out:
        part = PARTITIONED_OUTPUT.get(a.job)
        write_table(df, a.out, [part] if part else None)
    else:
        df.show(20, truncate=120)
    spark.stop()


if __name__ == "__main__":
    main()
