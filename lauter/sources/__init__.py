"""I/O for the API, snapshots, published tables, the catalog and scratch storage."""
