"""Structured Streaming jobs that update tables as files, sales and listing updates arrive.

Each job takes a streaming DataFrame, for example from `sources.raw.stream_raw`, and returns a
`DataStreamWriter`; the caller chooses a trigger and starts it. Checkpoints are stored under the lakehouse
root, so rebuilding the same job on the same lakehouse resumes it without data loss or duplicates.
"""
