"""Named jobs of the library, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradeflow.plans import amendments, audits, envelopes, increment, positions, replica, reporting, schema_history, settlement, trades, transactions, versions
from tradeflow.streaming import checks, documents, merge, named_trades, publish, references, saved_state, tables, topics
from tradeflow.streaming import transactions as stream_transactions

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Trade documents and their history.
    "current_trades": trades.current_trades,
    "trade_changelog": trades.trade_changelog,
    "trade_versions": versions.trade_versions,
    "compact_trade_changelog": versions.compact_trade_changelog,
    "current_trade_legs": trades.current_trade_legs,
    "trades_as_of": trades.trades_as_of,
    "changed_trades_between": trades.changed_trades_between,
    "merge_trade_increment": increment.merge_trade_increment,
    "current_trades_retracting_moves": trades.current_trades_retracting_moves,
    "trade_legs_with_names": reporting.trade_legs_with_names,
    "trade_amendments": amendments.trade_amendments,
    "settlement_balances": settlement.settlement_balances,
    "delivery_positions": positions.delivery_positions,
    "balance_history": positions.balance_history,
    "decode_by_schema_history": schema_history.decode_by_schema_history,
    "latest_headers": trades.latest_headers,
    "latest_legs": trades.latest_legs,
    "trade_leg_collections": trades.trade_leg_collections,
    "last_known_parent": trades.last_known_parent,
    "deleted_trades": trades.deleted_trades,
    "waiting_legs": trades.waiting_legs,
    "headers_without_output": trades.headers_without_output,
    "moved_legs": trades.moved_legs,
    "header_validity_ranges": trades.header_validity_ranges,
    "leg_validity_ranges": trades.leg_validity_ranges,
    "decode_header_feed": trades.decode_header_feed,
    "decode_leg_feed": trades.decode_leg_feed,
    "strict_decode_feeds": trades.strict_decode_feeds,
    # Transactions.
    "decode_marker_feed": transactions.decode_marker_feed,
    "completed_transactions": transactions.completed_transactions,
    "transaction_markers": transactions.transaction_markers,
    "transaction_completeness": transactions.transaction_completeness,
    "whole_transaction_trades": transactions.whole_transaction_trades,
    "stage_counts": transactions.stage_counts,
    # Audits.
    "constraint_violations": audits.constraint_violations,
    "foreign_key_orphans": audits.foreign_key_orphans,
    "duplicate_deliveries": audits.duplicate_deliveries,
    "key_partition_consistency": audits.key_partition_consistency,
    "scan_topics_by_pattern": audits.scan_topics_by_pattern,
    "unknown_fields_report": audits.unknown_fields_report,
    "feed_validation": audits.feed_validation,
    # Envelopes and encodings.
    "unwrap_envelopes": envelopes.unwrap_envelopes,
    "envelope_quarantine": envelopes.envelope_quarantine,
    "envelope_transaction_markers": envelopes.envelope_transaction_markers,
    "route_changes": envelopes.route_changes,
    "replicate_captured_tables": replica.replicate_captured_tables,
    "snapshot_changes": envelopes.snapshot_changes,
    "encode_changes": envelopes.encode_changes,
    # Streaming.
    "stream_trade_documents": documents.stream_trade_documents,
    "stream_publish_trades": publish.stream_publish_trades,
    "stream_trade_versions": documents.stream_trade_versions,
    "stream_merge_trade_table": merge.stream_merge_trade_table,
    "stream_trades_from_state": saved_state.stream_trades_from_state,
    "stream_broken_references": references.stream_broken_references,
    "stream_named_trades": named_trades.stream_named_trades,
    "stream_topics_by_pattern": topics.stream_topics_by_pattern,
    "audit_stream_state": saved_state.audit_stream_state,
    "stream_leg_collections": documents.stream_leg_collections,
    "stream_moved_legs": documents.stream_moved_legs,
    "stream_latest_headers": tables.stream_latest_headers,
    "stream_latest_legs": tables.stream_latest_legs,
    "stream_completed_transactions": tables.stream_completed_transactions,
    "stream_transaction_markers": tables.stream_transaction_markers,
    "stream_transaction_completeness": stream_transactions.stream_transaction_completeness,
    "stream_whole_transaction_trades": stream_transactions.stream_whole_transaction_trades,
    "stream_feed_validation": checks.stream_feed_validation,
    "stream_route_changes": checks.stream_route_changes,
    "stream_unwrap_envelopes": checks.stream_unwrap_envelopes,
}

# Jobs whose output is split into one folder per value of a column.
PARTITIONED_OUTPUT = {"route_changes": "topic", "stream_route_changes": "topic", "unwrap_envelopes": "source_table",
                      "stream_unwrap_envelopes": "source_table", "snapshot_changes": "topic",
                      "replicate_captured_tables": "table_name"}
