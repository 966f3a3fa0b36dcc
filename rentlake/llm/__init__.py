"""Text corpus preparation for language model training. Nothing else in rentlake depends on this package."""
