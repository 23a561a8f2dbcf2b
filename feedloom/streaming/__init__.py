"""Structured Streaming jobs that incrementally update warehouse tables.

Source rows can arrive days late and must not be dropped. Hourly windows are aggregated in Spark's state store
until the watermark closes them, and late rows are merged into the stored windows. Jobs whose keys never expire,
such as tracking an article's latest version, use the target tables as their only state. Every merge is either
idempotent or commits its micro-batch ID with the data, so a restart neither loses nor duplicates rows.

Each job returns a `DataStreamWriter`; the caller chooses the trigger and starts it.
"""
