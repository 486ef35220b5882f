"""Folding child changes into ordered collections per parent.

The fold applies, in ``seq`` order, every child change to the collection of
the parent named in the change: a delete removes the child, any other change
inserts it or replaces it in place.  The result only depends on, per
(parent, child), the latest change and the first non-delete change after the
last delete (the child's place in the collection), so it is computed by
grouping instead of a sequential fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold_children(
    changes: DataFrame,
    parent: str,
    child: str,
    payload: Sequence[str],
    seq: str = "seq",
    op: str = "op",
) -> DataFrame:
    """Fold state per (parent, child).

    Returns ``parent, child, latest`` (struct of ``payload`` and ``op`` of the
    highest-``seq`` change) and ``pos``: the ``seq`` of the first non-delete
    change after the last delete, i.e. where the child sits in its parent's
    collection.  The child is live when ``latest.op != 'd'``; ``pos`` is then
    never null.

    One pass: the changes are shuffled once by (parent, child), so a parent
    holding a large share of all changes is spread over its children.  A
    running window in newest-first order marks the changes that come after
    the last delete (a streamed frame, nothing buffered per group), and a
    sort-based aggregate that reuses the window's ordering keeps the rest.
    Repeated deliveries are harmless: copies share every value.  A change
    that names no parent belongs to no collection and is left out.
    """
    is_delete = F.col(op).eqNullSafe("d")
    newest_first = (
        Window.partitionBy(parent, child)
        .orderBy(F.col(seq).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    marked = changes.where(F.col(parent).isNotNull()).withColumn("__deleted_later", F.max(is_delete.cast("int")).over(newest_first))
    return marked.groupBy(parent, child).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload], F.col(op).alias("op")), F.col(seq)).alias("latest"),
        F.min(F.when(F.col("__deleted_later") == 0, F.col(seq))).alias("pos"),
    )


def is_live(latest: str = "latest") -> Column:
    return ~F.col(f"{latest}.op").eqNullSafe("d")


def collect_live_children(
    folded: DataFrame,
    parent: str,
    child: str,
    document: Column,
    name: str = "children",
) -> DataFrame:
    """One row per parent with its live children as an array of ``document``,
    ordered by position then child id; ``[]`` when none is live.

    ``document`` is a column expression over the ``latest`` struct.  The
    per-parent array is built with a partial ``collect_list`` on the map side,
    so its size is bounded by the parent's live children, not its changes.
    """
    entry = F.when(is_live(), F.struct(F.col("pos").alias("p"), F.col(child).alias("c"), document.alias("d")))
    return folded.groupBy(parent).agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["d"]).alias(name)
    )


def retract_moved_children(changes: DataFrame, parent: str, child: str, op: str = "op", seq: str = "seq") -> DataFrame:
    """Re-aim child changes so that a child lives only in the parent named by
    its latest change.

    Each change gets ``parent`` set to the child's latest parent, and a change
    that is a delete or that named another parent becomes a delete there.
    Folding the result with :func:`fold_children` leaves a moved child only
    in its new parent, placed at the start of its latest unbroken run of
    changes naming that parent.
    """
    latest = changes.groupBy(child).agg(F.max_by(F.col(parent), F.col(seq)).alias("__latest_parent"))
    joined = changes.join(latest, child)
    breaks = (F.col(op).eqNullSafe("d")) | ~F.col(parent).eqNullSafe(F.col("__latest_parent"))
    return joined.withColumn(op, F.when(breaks, F.lit("d")).otherwise(F.col(op))).withColumn(
        parent, F.col("__latest_parent")
    ).drop("__latest_parent")
