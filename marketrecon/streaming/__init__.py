"""Structured Streaming versions of ingest, rollups, quarantine and reconciliation.

Streams read the exports as files landing in folders, in any order; no watermark is
set, because no row may be dropped for lateness. Deduplication across the whole
stream therefore keeps every distinct row in the state store, which is on local disk
(see ``state``). Results go to exactly-once sinks: the file sink for
appended rows, and per-epoch changelog folders, rewritten whole when an epoch is
replayed, for keyed results that are revised as rows arrive.
"""
