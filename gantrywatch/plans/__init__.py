"""Batch jobs that combine sources, operators and stored tables into pipelines."""
