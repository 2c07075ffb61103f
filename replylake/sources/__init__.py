"""Sources and sinks: the message log (Kafka or landed envelope files), the lake's
date-partitioned Parquet tables, and relay feed files."""
