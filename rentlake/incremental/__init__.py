"""Incrementally update stored tables from change records and new deliveries, without a full rebuild."""
