"""Spark jobs for a lake of RSVP replies delivered as JSON messages.

Messages from a log (Kafka, or files landed by a relay) are archived unparsed in a
date-partitioned raw table, compacted, parsed into a flat 24-column processed table,
and aggregated per day for dashboards. Batch backfills, daily jobs and streaming
ingest share the same DataFrame transforms and are safe to retry.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
