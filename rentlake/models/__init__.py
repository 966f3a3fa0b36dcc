"""Models trained on the cleaned tables. Each is saved to the lakehouse `models` schema and loaded for inference."""
