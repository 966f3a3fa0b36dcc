"""Data quality: source profiling and reports on dropped rows and unmatched names."""
