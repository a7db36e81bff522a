"""Batch jobs that read and write the given paths and can be rerun after a failure."""
