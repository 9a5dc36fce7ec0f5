"""Directory change history. A *load* is the set of raw rows with the same ingestion timestamp."""
