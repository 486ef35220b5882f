"""Audits of exported tables and feeds: constraint checks the loader or the
broker did not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.json import is_json_object, text, unwrapped_object

VIOLATION_COLUMNS = ["table_name", "kind", "column_name", "key_value", "rows"]


def constraint_violations(df: DataFrame, table: str, key: str, not_null: Sequence[str]) -> DataFrame:
    """Repeated primary keys and nulls in NOT NULL columns of one table.

    One aggregation per table keyed by the primary key: ``duplicate_key`` per
    key held by two or more rows (exact copies included) and ``null`` per
    (column, key) with a null there, ``rows`` counting the rows concerned.
    """
    per_key = df.groupBy(F.col(key).alias("key_value")).agg(
        F.count("*").alias("n"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null]
    )
    entries = [F.struct(F.lit("duplicate_key").alias("kind"), F.lit(key).alias("column_name"), F.col("n").alias("rows"))]
    entries += [
        F.struct(F.lit("null").alias("kind"), F.lit(c).alias("column_name"), F.col(f"null_{c}").alias("rows"))
        for c in not_null
    ]
    exploded = per_key.select("key_value", "n", F.explode(F.array(*entries)).alias("v"))
    keep = F.when(F.col("v.kind") == "duplicate_key", F.col("n") > 1).otherwise(F.col("v.rows") > 0)
    return exploded.where(keep).select(
        F.lit(table).alias("table_name"),
        F.col("v.kind").alias("kind"),
        F.col("v.column_name").alias("column_name"),
        F.col("key_value").cast("bigint").alias("key_value"),
        F.col("v.rows").cast("bigint").alias("rows"),
    )


def orphans(child: DataFrame, table: str, key: str, parents: dict[str, tuple[DataFrame, bool]]) -> DataFrame:
    """Non-null references of ``child`` that name no row of their parent,
    counted per (column, child key, referenced value).

    ``parents`` has, by referencing column, the parent's keys (one column) and
    whether the parent is a lookup.  All columns are checked in one pass over
    the child.  Spark broadcasts a lookup by its measured size.  Against a
    growing parent the child is first reduced to its distinct references, so a
    value on a large share of the rows is one row per task; the pass then
    looks for the few that are missing.
    """
    rows, missing = child.select(key, *parents), []
    for i, (column, (keys, lookup)) in enumerate(parents.items()):
        name = f"__ref{i}"
        side = keys.toDF(name).distinct()
        if not lookup:
            side = child.select(F.col(column).alias(name)).distinct().join(side, name, "left_anti")
        rows = rows.join(side, F.col(column) == F.col(name), "left")
        lost = F.col(column).isNotNull() & F.col(name).isNull() if lookup else F.col(name).isNotNull()
        missing.append(F.when(lost, F.struct(F.lit(column).alias("column_name"), F.col(column).cast("bigint").alias("ref_value"))))
    found = rows.select(F.col(key).cast("bigint").alias("key_value"), F.explode(F.array_compact(F.array(*missing))).alias("ref"))
    counted = found.select("key_value", "ref.*").groupBy("column_name", "key_value", "ref_value").agg(F.count("*").alias("rows"))
    return counted.select(F.lit(table).alias("table_name"), "column_name", "key_value", "ref_value", "rows")


def duplicate_deliveries(feeds: DataFrame) -> DataFrame:
    """Log positions delivered more than once, with whether all copies are
    identical in key, value (null equal to null) and timestamp."""
    rec = F.struct("key", "value", "timestamp")
    per_pos = feeds.groupBy("topic", "partition", "offset").agg(
        F.count("*").alias("copies"), F.min(rec).alias("lo"), F.max(rec).alias("hi")
    )
    return per_pos.where(F.col("copies") > 1).select(
        "topic", "partition", "offset", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")
    )


def key_partition_consistency(feeds: DataFrame) -> DataFrame:
    """(topic, key) pairs seen in more than one partition, which breaks the
    per-key order of changes.  Keys compare as bytes."""
    per_key = feeds.groupBy("topic", "key").agg(
        F.array_sort(F.collect_set("partition")).alias("partitions"), F.count("*").alias("records")
    )
    return per_key.where(F.size("partitions") > 1)


def topics_matching(feeds: DataFrame, pattern: str) -> DataFrame:
    """Feed rows whose topic matches ``pattern`` over the whole name."""
    return feeds.where(F.col("topic").rlike(f"^(?:{pattern})$"))


def unknown_fields(changes_raw: DataFrame, known: Sequence[str]) -> DataFrame:
    """Per (topic, field) outside ``known``: values carrying it, those where it
    is not null, and the first offset carrying it.  ``changes_raw`` holds one
    row per distinct position with a non-null JSON value."""
    as_map = F.from_json(unwrapped_object(text("value")), "map<string,string>")
    known_arr = F.array(*[F.lit(k) for k in known])
    extra = F.map_filter(as_map, lambda k, v: ~F.array_contains(known_arr, k))
    rows = changes_raw.select("topic", "offset", F.explode(extra).alias("field", "v"))
    return rows.groupBy("topic", "field").agg(
        F.count("*").alias("records"),
        F.count("v").alias("non_null"),
        F.min("offset").alias("first_seq"),
    )


# Validation reasons, each a bit of a mask so that one fixed-width
# aggregation per position can carry them.
REASONS = ["null_value", "repeated", "malformed", "key_mismatch", "unknown_field", "bad_op"]
_BIT = {r: 1 << i for i, r in enumerate(REASONS)}
VALID_OPS = ["r", "c", "u", "d"]


def _is_long_token(obj: Column, field: str) -> Column:
    raw = F.get_json_object(obj, f"$.{field}")
    return raw.isNotNull() & raw.rlike(r"^-?[0-9]+$") & obj.rlike(rf'"{field}"\s*:\s*-?[0-9]')


def _is_string_token(obj: Column, field: str) -> Column:
    return F.get_json_object(obj, f"$.{field}").isNotNull() & obj.rlike(rf'"{field}"\s*:\s*"')


def validation_masks(feed: DataFrame, key_field: str, columns: Sequence[str], metadata: Sequence[str]) -> DataFrame:
    """Per feed row its position and a bit mask of the reasons that apply to
    the row itself (all but ``repeated``).  The primary key is ``key_field``."""
    value = text("value")
    obj = unwrapped_object(value)
    keys = F.json_object_keys(obj)
    is_object = is_json_object(value)
    well_typed = (
        _is_long_token(obj, key_field) & _is_string_token(obj, "__op") & _is_long_token(obj, "__source_txId")
    )
    known = F.array(*[F.lit(c) for c in list(columns) + list(metadata)])
    has_unknown = F.exists(keys, lambda k: ~F.array_contains(known, k))
    key_id = F.get_json_object(text("key"), f"$.{key_field}")
    value_id = F.get_json_object(obj, f"$.{key_field}")
    op = F.get_json_object(obj, "$.__op")
    not_null = F.col("value").isNotNull()
    mask = (
        F.when(~not_null, F.lit(_BIT["null_value"])).otherwise(F.lit(0))
        + F.when(not_null & ~(is_object & well_typed), F.lit(_BIT["malformed"])).otherwise(F.lit(0))
        + F.when(not_null & is_object & _is_long_token(obj, key_field) & (key_id != value_id), F.lit(_BIT["key_mismatch"])).otherwise(F.lit(0))
        + F.when(not_null & is_object & F.coalesce(has_unknown, F.lit(False)), F.lit(_BIT["unknown_field"])).otherwise(F.lit(0))
        + F.when(not_null & op.isNotNull() & ~op.isin(*VALID_OPS), F.lit(_BIT["bad_op"])).otherwise(F.lit(0))
    )
    return feed.select("topic", "partition", "offset", mask.alias("mask"))


def masks_per_position(masks: DataFrame) -> DataFrame:
    """Rows per position and the union of their reason bits; a fixed-width
    hash aggregation with map-side combine."""
    return masks.groupBy("topic", "partition", "offset").agg(F.count("*").alias("records"), F.bit_or("mask").alias("mask"))


def reasons_of_positions(per_pos: DataFrame) -> DataFrame:
    """Expand position masks into one row per (position, reason)."""
    full = per_pos.withColumn(
        "mask", F.col("mask").bitwiseOR(F.when(F.col("records") > 1, F.lit(_BIT["repeated"])).otherwise(F.lit(0)))
    ).where(F.col("mask") != 0)
    names = F.array(*[F.when(F.col("mask").bitwiseAND(F.lit(b)) != 0, F.lit(r)) for r, b in _BIT.items()])
    return full.select(
        "topic", "partition", "offset", F.explode(F.filter(names, lambda x: x.isNotNull())).alias("reason"), "records"
    )


def validation_reasons(feed: DataFrame, key_field: str, columns: Sequence[str], metadata: Sequence[str]) -> DataFrame:
    """One row per (topic, partition, offset, reason) for a feed whose primary
    key is ``key_field``; ``records`` counts the rows at that position."""
    return reasons_of_positions(masks_per_position(validation_masks(feed, key_field, columns, metadata)))
