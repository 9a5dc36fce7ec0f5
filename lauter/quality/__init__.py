"""Data quality reports that identify and locate issues in the feeds, raw table and layers."""
