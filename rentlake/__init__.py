"""Property investment analytics on Spark: builds bronze, silver and gold tables from landing files."""

__version__ = "0.1.0"
