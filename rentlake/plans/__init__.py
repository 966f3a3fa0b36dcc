"""The medallion plan: transformations and build order for the bronze, silver and gold tables."""
