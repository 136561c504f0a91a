"""Structured Streaming jobs over the raw rating feed.

One streaming query reads the feed and, per micro-batch, writes quarantined
lines, first deliveries of each submission, late lines and per-pair rating
changes into folders named by batch id; a replayed batch overwrites its own
folders, so output is exactly-once across restarts.  Later streams read the
de-duplicated submissions: an event-time window aggregate with a watermark,
and scoring against a fixed model.
"""
