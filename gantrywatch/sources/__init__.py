"""Readers and writers for the warehouse, text files, relational databases and result tables."""
