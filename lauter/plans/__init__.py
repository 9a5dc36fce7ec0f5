"""Batch jobs that extract, load, build, validate and refresh the brewery directory's layers."""
