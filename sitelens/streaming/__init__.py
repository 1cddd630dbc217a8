"""Structured Streaming versions of the ingest and location jobs.

Every stream keeps its progress and its state (repeated-delivery keys, the
newest details per place, running counts) in a checkpoint folder, and every
micro-batch writes only to its own ``batch_id=<n>`` folder with overwrite.
A batch that is replayed after a failure therefore replaces its own output
instead of adding to it, which together with the checkpoint gives
exactly-once results across stops and restarts.

Tables written this way are logs of per-batch outputs; their readers reduce
the log to the current table (latest row per key), so a late row only has to
be appended, never merged in place.
"""
