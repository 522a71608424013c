"""Readers: Parquet tables, relational databases, JSON documents, delimited text."""
