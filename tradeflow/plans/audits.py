"""Audit jobs over the exported trade tables and the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import audit
from tradeflow.plans.changes import ALL_FEEDS, HEADER_FEED, LEG_FEED
from tradeflow.schemas import (
    HEADER_COLUMNS,
    HEADER_EXPORT_NOT_NULL,
    LEG_COLUMNS,
    LEG_EXPORT_NOT_NULL,
    METADATA_NAMES,
)
from tradeflow.sources.feeds import read_feed, read_feeds, read_table

HEADER_EXPORT = "trade_header_export"
LEG_EXPORT = "trade_leg_export"
TOPIC_PATTERN = r"etrm\.public\..*"

# (child table, its key, referencing column, parent table, parent key, parent is a lookup)
FOREIGN_KEYS = [
    (HEADER_EXPORT, "trade_id", "trade_type_id", "trade_type", "trade_type_id", True),
    (LEG_EXPORT, "trade_leg_id", "trade_id", HEADER_EXPORT, "trade_id", False),
    (LEG_EXPORT, "trade_leg_id", "payer_id", "legal_entity", "legal_entity_id", True),
    (LEG_EXPORT, "trade_leg_id", "receiver_id", "legal_entity", "legal_entity_id", True),
    (LEG_EXPORT, "trade_leg_id", "commodity_id", "commodity", "commodity_id", True),
    (LEG_EXPORT, "trade_leg_id", "location_id", "delivery_location", "location_id", True),
    (LEG_EXPORT, "trade_leg_id", "price_currency_id", "currency", "currency_id", True),
    (LEG_EXPORT, "trade_leg_id", "quantity_uom_id", "uom", "uom_id", True),
]


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated primary keys and nulls in NOT NULL columns of both exports."""
    h = audit.constraint_violations(read_table(spark, data_dir, HEADER_EXPORT), HEADER_EXPORT, "trade_id", HEADER_EXPORT_NOT_NULL)
    legs = audit.constraint_violations(read_table(spark, data_dir, LEG_EXPORT), LEG_EXPORT, "trade_leg_id", LEG_EXPORT_NOT_NULL)
    return h.unionByName(legs)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the exports whose non-null references point at missing rows."""
    def missing(child: str, key: str) -> DataFrame:
        parents = {column: (read_table(spark, data_dir, parent).select(parent_key), lookup)
                   for table, _, column, parent, parent_key, lookup in FOREIGN_KEYS if table == child}
        return audit.orphans(read_table(spark, data_dir, child), child, key, parents)

    return missing(HEADER_EXPORT, "trade_id").unionByName(missing(LEG_EXPORT, "trade_leg_id"))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions delivered more than once in any feed."""
    return audit.duplicate_deliveries(read_feeds(spark, data_dir, ALL_FEEDS))


def key_partition_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys found in more than one partition of a topic."""
    return audit.key_partition_consistency(read_feeds(spark, data_dir, ALL_FEEDS))


def scan_topics_by_pattern(spark: SparkSession, data_dir: str, pattern: str = TOPIC_PATTERN) -> DataFrame:
    """All feed records whose topic matches ``pattern`` over the whole name."""
    return audit.topics_matching(read_feeds(spark, data_dir, ALL_FEEDS), pattern)


def _distinct_valued(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("value").isNotNull()).dropDuplicates(["topic", "partition", "offset"])


def unknown_fields_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields in change values that the declared schemas do not know."""
    h = audit.unknown_fields(_distinct_valued(read_feed(spark, data_dir, HEADER_FEED)), HEADER_COLUMNS + METADATA_NAMES)
    legs = audit.unknown_fields(_distinct_valued(read_feed(spark, data_dir, LEG_FEED)), LEG_COLUMNS + METADATA_NAMES)
    return h.unionByName(legs)


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and leg records a decoder must not apply blindly, with reasons."""
    h = audit.validation_reasons(read_feed(spark, data_dir, HEADER_FEED), "trade_id", HEADER_COLUMNS, METADATA_NAMES)
    legs = audit.validation_reasons(read_feed(spark, data_dir, LEG_FEED), "trade_leg_id", LEG_COLUMNS, METADATA_NAMES)
    return h.unionByName(legs)


# Reference SQL (DuckDB) stating what the jobs above return.
def _violations_sql(table: str, key: str, not_null: list[str]) -> str:
    nulls = " UNION ALL ".join(
        f"SELECT '{table}', 'null', '{c}', {key}, count(*) FROM {table} WHERE {c} IS NULL GROUP BY {key}"
        for c in not_null
    )
    dup = f"SELECT '{table}', 'duplicate_key', '{key}', {key}, count(*) FROM {table} GROUP BY {key} HAVING count(*) > 1"
    return f"{dup} UNION ALL {nulls}"


CONSTRAINT_VIOLATIONS_SQL = (
    "SELECT col0 AS table_name, col1 AS kind, col2 AS column_name, CAST(col3 AS BIGINT) AS key_value, "
    "CAST(col4 AS BIGINT) AS rows FROM ("
    + _violations_sql(HEADER_EXPORT, "trade_id", HEADER_EXPORT_NOT_NULL)
    + " UNION ALL "
    + _violations_sql(LEG_EXPORT, "trade_leg_id", LEG_EXPORT_NOT_NULL)
    + ") AS v(col0, col1, col2, col3, col4)"
)

FOREIGN_KEY_ORPHANS_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS table_name, '{column}' AS column_name, CAST(c.{key} AS BIGINT) AS key_value, "
    f"CAST(c.{column} AS BIGINT) AS ref_value, count(*) AS rows FROM {child} c "
    f"WHERE c.{column} IS NOT NULL AND c.{column} NOT IN (SELECT {parent_key} FROM {parent} "
    f"WHERE {parent_key} IS NOT NULL) GROUP BY c.{key}, c.{column}"
    for child, key, column, parent, parent_key, _ in FOREIGN_KEYS
)

_ALL_FEEDS_SQL = " UNION ALL ".join(f"SELECT * FROM {f}" for f in ALL_FEEDS)

DUPLICATE_DELIVERIES_SQL = f"""SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT struct_pack(k := key, v := value, t := "timestamp")) = 1 AS identical
FROM ({_ALL_FEEDS_SQL}) GROUP BY topic, "partition", "offset" HAVING count(*) > 1"""

KEY_PARTITION_CONSISTENCY_SQL = f"""SELECT topic, key, list(DISTINCT "partition" ORDER BY "partition") AS partitions,
       count(*) AS records
FROM ({_ALL_FEEDS_SQL}) GROUP BY topic, key HAVING count(DISTINCT "partition") > 1"""

SCAN_TOPICS_BY_PATTERN_SQL = f"""SELECT key, value, topic, "partition", "offset", "timestamp"
FROM ({_ALL_FEEDS_SQL}) WHERE regexp_full_match(topic, '{TOPIC_PATTERN}')"""


def _unknown_fields_sql(feed: str, known: list[str]) -> str:
    names = ", ".join(f"'{k}'" for k in known)
    return f"""SELECT topic, field, count(*) AS records,
       count(*) FILTER (WHERE json_type(r, '$."' || field || '"') <> 'NULL') AS non_null, min(seq) AS first_seq
FROM (SELECT topic, seq, r, unnest(json_keys(r)) AS field FROM (
        SELECT DISTINCT ON (topic, "partition", "offset") topic, "offset" AS seq,
               CASE WHEN json_type(decode(value)::JSON, '$.payload') = 'OBJECT'
                    THEN json_extract(decode(value)::JSON, '$.payload') ELSE decode(value)::JSON END AS r
        FROM {feed} WHERE value IS NOT NULL AND json_valid(decode(value))))
WHERE field NOT IN ({names})
GROUP BY topic, field"""


UNKNOWN_FIELDS_REPORT_SQL = (
    _unknown_fields_sql(HEADER_FEED, HEADER_COLUMNS + METADATA_NAMES)
    + " UNION ALL "
    + _unknown_fields_sql(LEG_FEED, LEG_COLUMNS + METADATA_NAMES)
)
