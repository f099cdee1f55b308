"""Incremental jobs that process only the files that have arrived since their last run.

Rows can arrive months late and must not be dropped, so no stream uses a watermark. When new rows must be
combined with earlier ones, that history is kept either in Spark's state store, where a batch reads only its
own keys, or in time-partitioned stored tables. Every micro-batch is applied idempotently. Together with
checkpointing, which replays an interrupted batch, this gives exactly-once processing regardless of arrival
order, batching or restarts.
"""
