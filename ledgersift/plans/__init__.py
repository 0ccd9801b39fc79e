"""Batch jobs that maintain files and stored tables, and can be rerun or resumed after a failure."""
