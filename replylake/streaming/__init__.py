"""Structured Streaming jobs. Each micro-batch is written under its own
``batch=<sink id>-<batch id>`` partition with dynamic overwrite, so a retried batch
replaces its own output and a restart on the checkpoint continues where it stopped."""
