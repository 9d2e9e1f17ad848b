"""Batch jobs that take input and output locations and can be rerun after a failure."""
