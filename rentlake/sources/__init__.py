"""Readers for the raw tables, the landing zone, CSV files and workbooks."""
