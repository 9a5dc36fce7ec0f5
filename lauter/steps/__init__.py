"""Individual steps of the daily job, for running in isolation or tracing a metric to its source."""
